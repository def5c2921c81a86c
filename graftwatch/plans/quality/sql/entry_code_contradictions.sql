-- uses: path_forms
SELECT center, form, field_name, count(*) AS n_facts,
    count(*) FILTER (has_value AND entry_code = '3') AS n_value_but_missing,
    count(*) FILTER (has_value IS NOT TRUE AND entry_code <> '3') AS n_empty_but_filled,
    count(*) FILTER (entry_code IS NULL) AS n_uncoded,
    count(entry_code) FILTER (entry_label IS NULL) AS n_unlabelled
FROM (SELECT *, regexp_matches(field_value, '[^ ]') AS has_value FROM form_facts)
LEFT JOIN path_forms USING (file_path)
GROUP BY ALL
