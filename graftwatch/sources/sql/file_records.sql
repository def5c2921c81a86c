-- uses: described_files
SELECT f.*, record_id, record_text, s.cells,
    coalesce(len(s.cells) = len(names), false) AS well_formed,
    s.cells[list_position(names, patient_names[1])] AS patient_id,
    s.cells[list_position(names, 'Dokument')] AS document_id,
    s.cells[list_position(names, 'Container')] AS container_id,
    s.cells[list_position(names, 'Erfassungsdatum')] AS recorded_on,
    s.cells[list_position(names, 'Status')] AS status_text,
    CASE WHEN well_formed AND regexp_full_match(status_text, '-?\d+') THEN try_cast(status_text AS INT) END AS status
FROM export_records
JOIN described_files f USING (file_id)
LEFT JOIN split_texts s ON NOT s.is_header AND s.raw_text = record_text
