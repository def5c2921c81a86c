WITH RECURSIVE tubes AS (
    SELECT id_sample, min(patient_id) AS patient_id, min(id_parent) AS id_parent
    FROM blood_samples
    WHERE id_sample IS NOT NULL
    GROUP BY ALL
),
descent AS (
    SELECT id_sample, id_sample AS root_sample, patient_id AS root_patient, 0 AS depth,
        CASE WHEN id_parent IS NULL THEN 'primary' ELSE 'broken' END AS outcome
    FROM tubes t
    ANTI JOIN tubes p ON p.id_sample = t.id_parent
    UNION ALL
    SELECT t.id_sample, root_sample, root_patient, depth + 1, outcome FROM descent d JOIN tubes t
        ON t.id_parent = d.id_sample
)
SELECT id_sample, patient_id, root_sample, depth, coalesce(outcome, 'cycle') AS outcome,
    patient_id = root_patient AS same_patient
FROM tubes
LEFT JOIN descent USING (id_sample)
