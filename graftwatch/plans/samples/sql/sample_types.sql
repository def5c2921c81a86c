SELECT DISTINCT CASE WHEN ends_with(file_path, 'BloodSample(C).csv') THEN 'Blut' ELSE 'Bio' END AS kind, code, meaning
FROM code_lists
JOIN export_files USING (file_id)
WHERE contains(field_name, 'Probenart') AND regexp_matches(file_path, '(Blood|Other)Sample\(C\)\.csv$')
