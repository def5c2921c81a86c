-- uses: required_facts
SELECT center, organ, file_path, field_name,
    CASE
        WHEN contains(spaced, 'AntiInf') THEN 'Antinfectiouse prophylaxis'
        WHEN contains(spaced, 'Bacteri') THEN 'Bacterial complications'
        WHEN contains(spaced, 'Parasi') THEN 'Parasite complications'
        ELSE spaced
    END AS form_label,
    count(*) FILTER (NOT missing) AS n_ok, count(*) FILTER (missing) AS n_missing,
    100 * n_missing / count(*) AS missing_pct
FROM (SELECT *, replace(replace(file_path, '_Reci', 'Reci'), '_', ' ') AS spaced FROM required_facts)
GROUP BY center, organ, file_path, field_name, spaced
