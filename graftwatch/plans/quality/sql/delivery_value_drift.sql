-- uses: imported_facts, path_forms
WITH numbers AS (
    SELECT DISTINCT is_new, patient_id, center, organ, document_id, CASE WHEN is_new THEN export_date END AS export_date,
        form, field_name, try_cast(replace(field_value, ',', '.') AS DOUBLE) AS x
    FROM (SELECT *, true AS is_new FROM imported_facts UNION ALL BY NAME SELECT *, false AS is_new FROM form_facts)
    LEFT JOIN path_forms USING (file_path)
    WHERE field_name IN (SELECT field_name FROM field_metadata WHERE field_type = 'Zahl')
        AND regexp_full_match(field_value, '-?\d+([.,]\d+)?')
),
sides AS (
    SELECT is_new, center, export_date, form, field_name, count(*) AS n, list(x ORDER BY x) AS xs FROM numbers GROUP BY ALL
),
pairs AS (
    SELECT a.*, (a.center, a.export_date, a.form, a.field_name) AS delivery, b.n AS m, b.xs AS ys
    FROM sides a
    LEFT JOIN sides b
        ON NOT b.is_new AND (a.center, a.form, a.field_name) IS NOT DISTINCT FROM (b.center, b.form, b.field_name)
    WHERE a.is_new
),
gaps AS (
    SELECT delivery, abs(sum(share) OVER (PARTITION BY delivery ORDER BY x)) AS gap
    FROM (SELECT delivery, unnest(xs) AS x, 1 / n AS share FROM pairs WHERE m > 0
          UNION ALL SELECT delivery, unnest(ys), -1 / m FROM pairs)
)
SELECT center, export_date, form, field_name, n AS n_new, coalesce(m, 0) AS n_stored, xs[(n + 1) // 2] AS median_new,
    ys[(m + 1) // 2] AS median_stored, distance, distance * sqrt(n * m / (n + m)) AS score
FROM pairs p
LEFT JOIN (SELECT delivery, max(gap) AS distance FROM gaps GROUP BY ALL) g ON g.delivery IS NOT DISTINCT FROM p.delivery
