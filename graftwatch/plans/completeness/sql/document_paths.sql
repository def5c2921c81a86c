WITH RECURSIVE documents AS MATERIALIZED (
    SELECT patient_id, dense_rank() OVER (ORDER BY patient_id) AS patient_no, document_id,
        max(container_id) AS container
    FROM form_facts
    WHERE document_id IS NOT NULL
    GROUP BY patient_id, document_id
),
descent AS (
    SELECT patient_no, document_id, [document_id] AS path, coalesce(container, '0') = '0' AS is_top
    FROM documents d
    ANTI JOIN documents p ON p.patient_no = d.patient_no AND p.document_id = d.container
    UNION ALL
    SELECT d.patient_no, d.document_id, list_append(path, d.document_id), is_top
    FROM descent p
    JOIN documents d ON p.patient_no = d.patient_no AND p.document_id = d.container
)
SELECT patient_id, document_id, path, is_top
FROM documents
LEFT JOIN descent USING (patient_no, document_id)
