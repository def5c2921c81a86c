WITH delivered AS (
    SELECT patient_id, center, organ, document_id, field_name, export_date, max(field_value) AS field_value
    FROM form_facts
    WHERE export_date IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM delivered
    WINDOW cell AS (PARTITION BY patient_id, center, organ, document_id, field_name ORDER BY export_date)
    QUALIFY row_number() OVER cell = 1 OR field_value IS DISTINCT FROM lag(field_value) OVER cell
)
SELECT patient_id, center, organ, document_id, field_name, (row_number() OVER cell)::INT AS version_no, field_value,
    export_date AS valid_from, lead(export_date) OVER cell AS valid_to
FROM changes
WINDOW cell AS (PARTITION BY patient_id, center, organ, document_id, field_name ORDER BY export_date)
