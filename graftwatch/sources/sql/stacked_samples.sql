SELECT * REPLACE (CASE WHEN regexp_full_match(status, '-?\d+') THEN try_cast(status AS INT) END AS status)
FROM (
    SELECT 'Blut' AS kind, * FROM blood_samples
    UNION ALL BY NAME
    SELECT 'Bio' AS kind, * FROM other_samples
)
