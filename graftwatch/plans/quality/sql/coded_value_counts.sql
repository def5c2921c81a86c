-- uses: path_forms
WITH lists AS (
    SELECT form, field_name, code, min(meaning) AS meaning
    FROM code_lists JOIN export_files USING (file_id) JOIN path_forms USING (file_path)
    WHERE code IS NOT NULL
    GROUP BY ALL
),
answers AS (
    SELECT form, field_name, field_value AS code, count(*) AS n_facts, count(DISTINCT patient_id) AS n_patients
    FROM form_facts JOIN path_forms USING (file_path) SEMI JOIN lists USING (form, field_name)
    WHERE status = 2 AND field_value IS NOT NULL
    GROUP BY ALL
)
SELECT form, field_name, answers.code, lists.code IS NOT NULL AS listed, meaning, n_facts, n_patients
FROM answers
LEFT JOIN lists USING (form, field_name, code)
