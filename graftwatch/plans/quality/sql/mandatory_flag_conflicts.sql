-- uses: required_facts
SELECT p.form, f.field_name, center, mandatory, count(*) AS n_facts,
    count(*) FILTER (coalesce(entry_code, '3') = '3') AS n_missing, n_mandatory_elsewhere
FROM form_facts f
LEFT JOIN path_forms p USING (file_path)
JOIN (SELECT form, field_name, count(*) AS n_mandatory_elsewhere FROM required_facts GROUP BY ALL) m
    ON m.form IS NOT DISTINCT FROM p.form AND m.field_name = f.field_name
WHERE status = 2 AND mandatory <> 'Ja'
GROUP BY ALL
