-- uses: file_records
SELECT record_id, export_dir, file_path, row_number() OVER (PARTITION BY file_id ORDER BY record_id) AS record_no,
    CASE WHEN NOT well_formed THEN 'malformed' WHEN status IS NULL THEN 'bad_status' END AS reason, record_text
FROM file_records
WHERE clinical AND usable AND file_role IN ('values', 'entries')
QUALIFY reason IS NOT NULL
