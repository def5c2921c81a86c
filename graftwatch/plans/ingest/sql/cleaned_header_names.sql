-- uses: described_files
WITH RECURSIVE spread AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS raw_name FROM described_files
),
cleaned AS (
    SELECT *,
        (coalesce(raw_name, '')).strip_accents().replace('ß', 'ss').regexp_replace('["'']', '', 'g')
            .replace('%', '_percent_').replace('#', '_number_')
            .regexp_replace('([a-z])([A-Z])', '\1_\2', 'g').regexp_replace('([A-Z])([A-Z][a-z])', '\1_\2', 'g')
            .lower().regexp_replace('[^a-z0-9]+', '_', 'g').trim('_') AS words,
        CASE WHEN words = '' OR words[1] BETWEEN '0' AND '9' THEN 'x' || words ELSE words END AS stem
    FROM spread
),
numbered AS (
    SELECT file_id, list(stem ORDER BY column_no) AS stems FROM cleaned GROUP BY file_id
    UNION ALL
    SELECT file_id, list_transform(stems, lambda stem, place:
        concat_ws('_', stem, nullif(len(list_filter(stems[:place], lambda other: other = stem)), 1)))
    FROM numbered WHERE list_unique(stems) < len(stems)
)
SELECT file_id, column_no, raw_name, stems[column_no] AS clean_name
FROM spread JOIN numbered USING (file_id)
WHERE list_unique(stems) = len(stems)
