WITH newest AS (
    SELECT * FROM form_facts
    QUALIFY rank() OVER (PARTITION BY patient_id, center, organ, document_id ORDER BY export_date DESC NULLS LAST) = 1
),
fields AS (
    SELECT patient_id, center, organ, document_id, export_date, field_name,
        bool_and(coalesce(entry_code, '3') = '3') AS is_open
    FROM newest
    WHERE status = 2 AND mandatory = 'Ja'
    GROUP BY ALL
)
SELECT patient_id, center, organ, document_id, export_date, count(*) AS n_mandatory,
    count(*) FILTER (is_open) AS n_open,
    string_agg(field_name, '|' ORDER BY field_name) FILTER (is_open) AS open_fields
FROM fields
GROUP BY ALL
HAVING n_open > 0
