-- uses: sample_register
SELECT k.kind, count(r.kind) AS n
FROM unnest(['Blut', 'Bio']) k(kind)
LEFT JOIN sample_register r ON r.kind = k.kind AND status = 2 AND center IS NOT NULL AND organ IS NOT NULL
GROUP BY ALL
