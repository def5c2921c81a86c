-- uses: sample_register
SELECT kind, center, organ, coalesce(sample_type, 'keine Angabe') AS sample_type, count(*) AS n
FROM sample_register
WHERE status = 2
GROUP BY ALL
