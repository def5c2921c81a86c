-- uses: imported_facts
SELECT f.export_dir, f.file_path,
    count(record_id) AS n_records,
    count(*) FILTER (NOT r.usable) AS n_unusable,
    count(*) FILTER (r.usable AND NOT well_formed) AS n_malformed,
    count(*) FILTER (r.usable AND well_formed AND status IS NULL) AS n_bad_status,
    count(*) FILTER (r.usable AND status < 0) AS n_discarded,
    count(*) FILTER (r.usable AND status >= 0) AS n_kept,
    (SELECT count(*) FROM imported_facts i WHERE i.export_dir = f.export_dir AND i.file_path = f.file_path) AS n_facts
FROM described_files f
LEFT JOIN file_records r USING (file_id)
WHERE f.clinical AND f.file_role = 'values'
GROUP BY f.export_dir, f.file_path
