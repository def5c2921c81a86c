-- uses: path_forms
SELECT f.*, form, entry_code IS NULL OR entry_code = '3' AS missing
FROM form_facts f
LEFT JOIN path_forms USING (file_path)
WHERE status = 2 AND mandatory = 'Ja'
