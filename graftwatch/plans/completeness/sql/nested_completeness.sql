-- uses: document_paths
WITH fields AS (
    SELECT patient_id, document_id, field_name, bool_and(coalesce(entry_code, '3') = '3') AS gap
    FROM form_facts
    WHERE status = 2 AND mandatory = 'Ja'
    GROUP BY ALL
),
own AS (
    SELECT patient_id, any_value(path) AS path, count(gap) AS n_fields, count(*) FILTER (gap) AS n_missing
    FROM (SELECT * FROM document_paths UNION ALL BY NAME SELECT * FROM fields)
    GROUP BY patient_id, document_id
)
SELECT patient_id, document_id, count(*) AS n_documents, sum(n_fields)::BIGINT AS n_fields,
    sum(n_missing)::BIGINT AS n_missing
FROM (SELECT *, unnest(path) AS document_id FROM own)
GROUP BY patient_id, document_id
