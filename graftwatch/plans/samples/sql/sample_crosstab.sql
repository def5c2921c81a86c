-- uses: sample_register
SELECT kind, coalesce(label, 'Total') AS sample_type, grouping(label) = 1 AS is_total,
    count(*) FILTER (organ = 'Herz') AS herz,
    count(*) FILTER (organ = 'Leber') AS leber,
    count(*) FILTER (organ = 'Lunge') AS lunge,
    count(*) FILTER (organ = 'Niere') AS niere,
    count(*) FILTER (organ = 'Pankreas') AS pankreas,
    count(*) FILTER (organ = 'Stammzellen') AS stammzellen,
    count(*) - herz - leber - lunge - niere - pankreas - stammzellen AS unknown_organ,
    count(*) AS total
FROM (
    SELECT kind, organ, coalesce(sample_type, 'keine Angabe') AS label
    FROM sample_register
    WHERE status = 2 AND center IS NOT NULL AND organ IS NOT NULL
)
GROUP BY kind, ROLLUP (label)
