-- uses: form_names
SELECT file_path, form, clinical, ending
FROM (SELECT file_path FROM form_facts UNION SELECT file_path FROM export_files)
JOIN (SELECT *, unnest(['.csv', '(E).csv', '(M).csv', '(C).csv']) AS ending FROM form_names)
    ON ends_with(file_path, spelling || ending)
