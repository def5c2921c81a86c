-- uses: stacked_samples
WITH RECURSIVE links AS (
    SELECT DISTINCT a.patient_id AS near, b.patient_id AS far
    FROM stacked_samples a
    JOIN stacked_samples b USING (kind, id_sample)
    WHERE a.patient_id <> b.patient_id
),
reach AS (
    SELECT DISTINCT patient_id AS origin, patient_id FROM stacked_samples WHERE patient_id IS NOT NULL
    UNION
    SELECT origin, far FROM reach JOIN links ON near = patient_id AND far > origin
)
SELECT patient_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY patient_id
