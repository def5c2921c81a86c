-- uses: enrolments, path_forms
WITH held AS (
    SELECT (patient_id, center, organ) AS enrolment, form, bool_or(status = 2) AS is_final
    FROM form_facts JOIN path_forms USING (file_path)
    GROUP BY ALL
)
SELECT center, organ, f.form, count(*) AS n_enrolments, count(is_final) AS n_with_form,
    count(*) FILTER (is_final) AS n_final,
    100 * n_with_form / n_enrolments AS coverage_pct
FROM enrolments
JOIN (SELECT DISTINCT form FROM form_names WHERE clinical) f ON true
LEFT JOIN held h ON h.enrolment IS NOT DISTINCT FROM (patient_id, center, organ) AND h.form = f.form
GROUP BY center, organ, f.form
