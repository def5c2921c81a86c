-- uses: stacked_samples
SELECT kind, id_sample, patient_id, type_code, status,
    count(DISTINCT file_id) OVER (PARTITION BY kind, id_sample) AS n_deliveries
FROM stacked_samples
JOIN export_files USING (file_id)
WHERE id_sample IS NOT NULL AND status IS NOT NULL
QUALIFY status >= 0 AND row_number() OVER (
    PARTITION BY kind, id_sample ORDER BY arrived_at DESC, status, patient_id NULLS LAST, type_code NULLS LAST
) = 1
