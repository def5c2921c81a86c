-- uses: path_forms, split_texts
SELECT f.*,
    [c FOR c IN ['HD', 'KUM', 'MRI', 'TUE', 'MHH'] IF contains(export_dir, c)][1] AS center,
    replace(
        [o FOR o IN ['Niere', 'Herz', 'Stamm', 'Pankreas', 'Lunge', 'Leber'] IF contains(f.file_path, o)][1],
        'Stamm', 'Stammzellen'
    ) AS organ,
    regexp_extract(export_dir, '\d+') AS digits,
    CASE WHEN length(digits) = 8 AND digits NOT LIKE '0000%'
        THEN try_cast(digits[1:4] || '-' || digits[5:6] || '-' || digits[7:8] AS DATE)
    END AS export_date,
    form,
    coalesce(clinical, false) AS clinical,
    split_part(f.file_path, '/', -1) AS base_name,
    CASE
        WHEN ending = '(E).csv' THEN 'entries'
        WHEN ending = '(M).csv' THEN 'metadata'
        WHEN ending = '(C).csv' THEN 'codes'
        WHEN ending = '.csv' THEN 'values'
        WHEN contains(base_name, 'EntryStates') THEN 'entry_states'
        WHEN contains(base_name, 'Personenvariablen.csv') AND NOT contains(f.file_path, 'LabBio') THEN 'persons'
        ELSE 'other'
    END AS file_role,
    CASE WHEN ending <> '.csv' THEN f.file_path[:-8] || '.csv' END AS parent_path,
    cells AS names,
    [n FOR n IN cells IF lower(n) LIKE 'patient%'] AS patient_names,
    coalesce(len(patient_names) = 1 AND list_unique(cells) = len(cells), false) AS one_patient,
    one_patient AND list_has_all(cells, ['Dokument', 'Container', 'Status']) AS usable
FROM export_files f
LEFT JOIN path_forms p ON p.file_path = f.file_path
LEFT JOIN split_texts ON is_header AND raw_text = header_text
