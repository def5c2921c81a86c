SELECT export_dir, file_path, description, code, meaning AS entry_label
FROM (
    SELECT * FROM export_files
    WHERE contains(split_part(file_path, '/', -1), 'EntryStates')
    QUALIFY rank() OVER (PARTITION BY export_dir ORDER BY file_path) = 1
)
JOIN entry_states USING (file_id)
WHERE contains(description, 'Zustand')
