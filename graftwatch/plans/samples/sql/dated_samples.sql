-- uses: stacked_samples, form_dates
SELECT DISTINCT kind, id_sample, patient_id, read_date AS taken_date
FROM stacked_samples
JOIN form_dates ON date_text = taken_on
WHERE status = 2 AND patient_id IS NOT NULL AND read_date IS NOT NULL
