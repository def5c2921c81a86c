-- uses: visit_gaps, path_forms, form_dates
WITH newest AS (
    SELECT * FROM form_facts
    QUALIFY rank() OVER (PARTITION BY patient_id, center, organ, document_id ORDER BY export_date DESC NULLS LAST) = 1
)
SELECT DISTINCT (g.patient_id, g.center, g.organ) AS enrolment, form, read_date - tx_date AS day_no
FROM newest f
JOIN path_forms USING (file_path)
JOIN form_dates ON date_text = field_value
JOIN visit_gaps g ON (g.patient_id, g.center, g.organ) IS NOT DISTINCT FROM (f.patient_id, f.center, f.organ)
WHERE status > 0 AND field_name = 'OnsetDate' AND ends_with(form, '_complications')
    AND read_date BETWEEN tx_date AND last_contact
