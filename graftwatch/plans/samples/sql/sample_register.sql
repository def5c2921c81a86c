-- uses: stacked_samples, sample_types
SELECT DISTINCT s.kind, s.patient_id, document_id, container_id, recorded_on, status, id_sample, id_parent, type_code,
    center, organ, meaning AS sample_type
FROM stacked_samples s
LEFT JOIN (SELECT DISTINCT patient_id, center, organ FROM form_facts) r
    ON r.patient_id IS NOT DISTINCT FROM s.patient_id
LEFT JOIN sample_types t ON t.kind = s.kind AND t.code IS NOT DISTINCT FROM s.type_code
WHERE status >= 0
