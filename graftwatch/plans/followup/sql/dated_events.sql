-- uses: form_dates
SELECT f.*, (patient_id, center, organ) AS enrolment,
    CASE WHEN contains(field_name, 'TxDate') THEN 'TxDate' ELSE 'DateFU' END AS event_kind, read_date AS event_date
FROM form_facts f
LEFT JOIN form_dates ON date_text = field_value
WHERE status > 0 AND regexp_matches(file_path, 'General|Recipient') AND regexp_matches(field_name, 'TxDate|DateFU')
