WITH texts AS (
    SELECT field_value AS date_text FROM form_facts
    UNION SELECT taken_on FROM blood_samples
    UNION SELECT taken_on FROM other_samples
),
parts AS (
    SELECT date_text, regexp_extract(
        regexp_replace(trim(date_text, ' '), '^(\d\d)(\d\d)(\d{4})$', '\1.\2.\3'),
        '^(\d\d?)[./ -](\d\d?)[./ -](\d{4}|\d\d)$', ['d', 'm', 'y']
    ) AS p
    FROM texts
),
years AS (
    SELECT *, CASE WHEN length(p.y) = 4 THEN p.y WHEN p.y >= '69' THEN '19' || p.y ELSE '20' || p.y END AS y
    FROM parts
    WHERE p.y NOT IN ('', '0000')
)
SELECT date_text, try_cast(y || '-' || p.m || '-' || p.d AS DATE) AS read_date
FROM years
