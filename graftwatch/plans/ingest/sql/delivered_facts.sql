-- uses: file_records, entry_state_dictionary
WITH spread AS (
    SELECT *, coalesce(parent_path, file_path) AS values_path, unnest(names) AS field_name, unnest(cells) AS field_value
    FROM file_records
    WHERE clinical AND usable AND status >= 0
),
listed AS (
    SELECT s.* EXCLUDE (cells, names, record_text, header_text), m.mandatory
    FROM spread s
    JOIN described_files f ON f.export_dir = s.export_dir AND f.parent_path = s.values_path AND f.file_role = 'metadata'
    JOIN field_metadata m ON m.file_id = f.file_id AND m.field_name = s.field_name AND m.mandatory IS NOT NULL
    WHERE s.field_name NOT IN (s.patient_names[1], 'Dokument', 'Container', 'Erfassungsdatum', 'Status')
),
coded AS (
    SELECT v.*, e.field_value AS entry_code, count(*) OVER (PARTITION BY v.export_dir) AS n_in_export
    FROM listed v
    LEFT JOIN (SELECT * FROM listed WHERE file_role = 'entries') e
        ON e.export_dir = v.export_dir AND e.values_path = v.file_path AND e.field_name = v.field_name
        AND e.patient_id IS NOT DISTINCT FROM v.patient_id AND e.document_id IS NOT DISTINCT FROM v.document_id
    WHERE v.file_role = 'values'
)
SELECT c.export_dir, patient_id, document_id, container_id, recorded_on, status, c.file_path, center, organ,
    field_name, field_value, mandatory, entry_code, export_date, entry_label, n_in_export
FROM coded c
LEFT JOIN entry_state_dictionary d ON d.export_dir = c.export_dir AND d.code IS NOT DISTINCT FROM c.entry_code
