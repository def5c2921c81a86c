WITH texts AS (
    SELECT record_text AS raw_text, false AS is_header, record_text AS body FROM export_records
    UNION
    SELECT header_text, true, regexp_replace(header_text, '^\x{FEFF}', '') FROM export_files
)
SELECT raw_text, is_header, [
    nullif(nullif(CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE trim(cell, ' ') END, ''), 'NA')
    FOR cell IN regexp_extract_all(body || ';', '("(?:[^"]|"")*"|[^";\r\n]*);', 1)
] AS cells
FROM texts
WHERE regexp_full_match(body || ';', '(("([^"]|"")*"|[^";\r\n]*);)+')
