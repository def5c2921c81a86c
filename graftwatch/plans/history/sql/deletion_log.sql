-- uses: file_records
WITH latest AS (
    SELECT (patient_id, center, organ, document_id) AS document, status
    FROM file_records
    WHERE clinical AND usable AND file_role = 'values' AND status IS NOT NULL AND document_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY patient_id, center, organ, document_id ORDER BY arrived_at DESC) = 1
)
SELECT patient_id, center, organ, document_id, count(*) AS n_deleted
FROM form_facts
SEMI JOIN (SELECT document FROM latest GROUP BY document HAVING max(status) < 0)
    ON document IS NOT DISTINCT FROM (patient_id, center, organ, document_id)
GROUP BY ALL
