-- uses: required_facts
SELECT center, organ, 'facts_' || strftime(min(export_date), '%Y') AS snapshot_name,
    count(*) FILTER (NOT missing) AS n_ok, count(*) FILTER (missing) AS n_missing,
    100 * n_missing / count(*) AS missing_pct
FROM required_facts
WHERE year(export_date) = (SELECT max(year(export_date)) FROM form_facts)
GROUP BY center, organ
