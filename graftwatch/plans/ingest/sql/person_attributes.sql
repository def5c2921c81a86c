-- uses: imported_facts
SELECT patient_id, field_name, field_value, 'Personenvariablen' AS source_file, export_dir, export_date
FROM (
    SELECT *, unnest(names) AS field_name, unnest(cells) AS field_value
    FROM file_records
    WHERE contains(base_name, 'Personenvariablen.csv') AND NOT contains(file_path, 'LabBio')
        AND one_patient AND well_formed AND export_dir IN (SELECT export_dir FROM imported_facts)
)
WHERE field_name NOT IN (patient_names[1], 'Erfassungsdatum')
