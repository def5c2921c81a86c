-- uses: person_attributes
WITH newest AS (
    SELECT * FROM person_attributes
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, field_name ORDER BY field_value IS NULL, export_date DESC NULLS LAST, field_value DESC
    ) = 1
)
SELECT patient_id,
    max(field_value) FILTER (field_name = 'Geschlecht') AS sex,
    max(field_value) FILTER (field_name = 'Geburtsjahr') AS birth_year,
    max(field_value) FILTER (field_name = 'PLZ-Bereich') AS postal_area,
    max(field_value) FILTER (field_name = 'Einwilligung') AS consent,
    max(field_value) FILTER (field_name = 'Studienarm') AS study_arm,
    EXISTS (FROM form_facts f WHERE f.patient_id = newest.patient_id AND contains(f.file_path, 'General')) AS in_cohort
FROM newest
GROUP BY patient_id
