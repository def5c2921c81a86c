-- uses: required_facts
WITH counts AS (
    SELECT center, form, field_name, count(*) AS n_facts, count(*) FILTER (missing) AS n_missing FROM required_facts
    GROUP BY ALL
)
SELECT center,
    row_number() OVER (PARTITION BY center ORDER BY n_missing DESC, form NULLS LAST, field_name)::INT AS rank_no,
    form, field_name, n_missing, 100 * n_missing / n_facts AS missing_pct,
    (
        SELECT 100 * sum(o.n_missing) / sum(o.n_facts)
        FROM counts o
        WHERE o.form IS NOT DISTINCT FROM c.form AND o.field_name = c.field_name AND o.center IS DISTINCT FROM c.center
    ) AS others_pct
FROM counts c
WHERE n_missing > 0
QUALIFY rank_no <= 10
