-- uses: document_paths
SELECT patient_id, document_id, path[1] AS root_id, len(path)::INT - 1 AS depth,
    CASE WHEN is_top THEN 'top' WHEN NOT is_top THEN 'broken' ELSE 'cycle' END AS outcome
FROM document_paths
