-- uses: required_facts
SELECT center, organ, form,
    grouping(center) = 1 AS all_centers, grouping(organ) = 1 AS all_organs, grouping(form) = 1 AS all_forms,
    count(*) FILTER (NOT missing) AS n_ok, count(*) FILTER (missing) AS n_missing,
    100 * n_missing / count(*) AS missing_pct
FROM required_facts
GROUP BY CUBE (center, organ, form)
HAVING count(*) > 0
