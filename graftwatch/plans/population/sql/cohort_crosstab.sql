-- uses: enrolments
SELECT CASE WHEN grouping(e.center) = 1 THEN 'Total' ELSE e.center END AS center, grouping(e.center) = 1 AS is_total,
    count(*) FILTER (organ = 'Herz') AS herz,
    count(*) FILTER (organ = 'Leber') AS leber,
    count(*) FILTER (organ = 'Lunge') AS lunge,
    count(*) FILTER (organ = 'Niere') AS niere,
    count(*) FILTER (organ = 'Pankreas') AS pankreas,
    count(*) FILTER (organ = 'Stammzellen') AS stammzellen,
    count(*) - herz - leber - lunge - niere - pankreas - stammzellen AS unknown_organ,
    count(*) AS total
FROM enrolments e
GROUP BY ROLLUP (e.center)
