-- uses: stacked_samples
WITH known AS (
    SELECT patient_id, bool_or(center IS NOT NULL AND organ IS NOT NULL) AS placed FROM form_facts GROUP BY ALL
),
looked_up AS (
    SELECT s.*, placed,
        (SELECT min(z.patient_id) FROM known z WHERE ltrim(z.patient_id, '0') = ltrim(s.patient_id, '0')) AS alike
    FROM (SELECT kind, patient_id, count(*) AS n_rows FROM stacked_samples WHERE status = 2 GROUP BY ALL) s
    LEFT JOIN known k ON k.patient_id IS NOT DISTINCT FROM s.patient_id
)
SELECT kind, patient_id, n_rows,
    CASE WHEN NOT placed THEN 'no_center_or_organ' WHEN alike IS NOT NULL THEN 'leading_zeros'
        ELSE 'unknown_patient' END AS reason,
    CASE WHEN reason = 'leading_zeros' THEN alike END AS suggested_id
FROM looked_up
WHERE placed IS NOT TRUE
