-- uses: transplants
SELECT t.*, v.visit_date
FROM transplants t
LEFT JOIN (
    SELECT DISTINCT enrolment, event_date AS visit_date FROM dated_events
    WHERE event_kind = 'DateFU' AND event_date IS NOT NULL
) v ON v.enrolment IS NOT DISTINCT FROM t.enrolment
WHERE tx_date IS NOT NULL
