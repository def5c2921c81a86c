-- uses: transplants
SELECT v.patient_id, v.center, v.organ, document_id, field_value, event_date AS visit_date, tx_date,
    CASE
        WHEN field_value IS NULL THEN 'empty'
        WHEN event_date IS NULL THEN 'unreadable'
        WHEN tx_date IS NULL THEN 'no_transplant'
        WHEN event_date < tx_date THEN 'before_transplant'
        WHEN event_date > min(export_date) THEN 'after_export'
    END AS problem
FROM dated_events v
LEFT JOIN transplants t ON t.enrolment IS NOT DISTINCT FROM v.enrolment
WHERE event_kind = 'DateFU'
GROUP BY v.patient_id, v.center, v.organ, document_id, field_value, event_date, tx_date
HAVING problem IS NOT NULL
