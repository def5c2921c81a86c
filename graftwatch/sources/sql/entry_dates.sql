WITH parts AS (
    SELECT DISTINCT recorded_on, regexp_extract(recorded_on, '^(\d\d?)\.(\d\d?)\.(\d{4})', ['d', 'm', 'y']) AS p
    FROM form_facts
)
SELECT recorded_on, try_cast(p.y || '-' || p.m || '-' || p.d AS DATE) AS entered,
    entered - dayofweek(entered)::INT AS entry_week
FROM parts
WHERE p.y NOT IN ('', '0000')
