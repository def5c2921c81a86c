WITH measured AS (
    SELECT DISTINCT patient_id, center, organ, document_id, field_name, field_value,
        try_cast(replace(field_value, ',', '.') AS DECIMAL(30, 12)) AS x
    FROM form_facts
    WHERE field_name IN (SELECT field_name FROM field_metadata WHERE field_type = 'Zahl')
        AND regexp_full_match(field_value, '-?\d+([.,]\d+)?')
),
quartiles AS (
    SELECT field_name, list(x ORDER BY x)[(count(*) + 3) // 4] AS lo, list(x ORDER BY x)[(3 * count(*) + 3) // 4] AS hi
    FROM measured
    GROUP BY field_name
)
SELECT measured.* EXCLUDE (x), lo::VARCHAR::DOUBLE AS q1, hi::VARCHAR::DOUBLE AS q3,
    CASE WHEN x < lo THEN 'low' ELSE 'high' END AS side
FROM measured
JOIN quartiles USING (field_name)
WHERE x NOT BETWEEN lo - 3 * (hi - lo) AND hi + 3 * (hi - lo)
