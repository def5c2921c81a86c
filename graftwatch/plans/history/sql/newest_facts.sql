-- uses: imported_facts
SELECT *
FROM (SELECT * FROM form_facts UNION BY NAME SELECT * EXCLUDE (export_dir) FROM imported_facts)
QUALIFY rank() OVER (PARTITION BY patient_id, center, organ, document_id ORDER BY export_date DESC NULLS LAST) = 1
