-- uses: file_records
WITH spread AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name, unnest(cells) AS cell
    FROM file_records
    WHERE well_formed
)
SELECT file_id, column_no, column_name,
    CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '-?\d+') AND try_cast(cell AS INT) IS NOT NULL)
            FILTER (cell IS NOT NULL) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) AND bool_or(contains(cell, '.')) THEN 'decimal'
        ELSE 'text'
    END AS inferred_type,
    count(cell) AS n_cells,
    CASE WHEN inferred_type = 'text' THEN 0
        ELSE count(*) FILTER (regexp_matches(cell, '^-?0\d|\.\d*0$')) END AS n_altered
FROM spread
GROUP BY file_id, column_no, column_name
