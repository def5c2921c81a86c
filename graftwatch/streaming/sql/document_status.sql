SELECT patient_id, center, organ, document_id,
    first(status ORDER BY export_date DESC NULLS LAST, status DESC) AS status,
    min(export_date) AS first_export, max(export_date) AS last_export,
    count(DISTINCT export_date) + bool_or(export_date IS NULL)::INT AS n_deliveries
FROM form_facts
GROUP BY ALL
