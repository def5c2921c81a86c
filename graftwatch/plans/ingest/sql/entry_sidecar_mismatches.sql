-- uses: file_records
SELECT f.export_dir, f.file_path, patient_id, document_id,
    count(*) FILTER (r.file_role = 'values') AS n_values,
    count(*) FILTER (r.file_role = 'entries') AS n_entries,
    CASE WHEN n_entries = 0 THEN 'no_entry' WHEN n_values = 0 THEN 'no_value' ELSE 'repeated' END AS problem
FROM described_files f
JOIN file_records r ON r.export_dir = f.export_dir AND coalesce(r.parent_path, r.file_path) = f.file_path
WHERE f.clinical AND f.usable AND f.file_role = 'values' AND r.usable AND r.file_role IN ('values', 'entries')
    AND status >= 0
GROUP BY f.export_dir, f.file_path, patient_id, document_id
HAVING n_values <> 1 OR n_entries <> 1
