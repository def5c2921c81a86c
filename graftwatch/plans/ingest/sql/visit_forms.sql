-- uses: file_records
SELECT export_dir, file_path, patient_id, document_id, container_id, recorded_on, status_text AS status,
    cells[list_position(names, [n FOR n IN names IF contains(n, 'DateFU')][1])] AS date_fu,
    cells[list_position(names, 'Weight')] AS weight,
    cells[list_position(names, 'Creatinine')] AS creatinine,
    cells[list_position(names, 'CRP')] AS crp,
    cells[list_position(names, 'Leuko.count')] AS leuko_count,
    cells[list_position(names, 'GraftFunction')] AS graft_function,
    cells[list_position(names, 'VisitMode')] AS visit_mode,
    cells[list_position(names, 'Comment')] AS comment_text
FROM file_records
WHERE form = 'Recipient_Information' AND file_role = 'values' AND usable AND well_formed
