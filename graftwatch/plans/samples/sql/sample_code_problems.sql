-- uses: stacked_samples, sample_types
SELECT s.kind, type_code, count(meaning) AS n_meanings, string_agg(meaning, '|' ORDER BY meaning) AS meanings, n_rows
FROM (SELECT kind, type_code, count(*) AS n_rows FROM stacked_samples WHERE status >= 0 GROUP BY ALL) s
LEFT JOIN sample_types t ON t.kind = s.kind AND t.code IS NOT DISTINCT FROM s.type_code
GROUP BY ALL
HAVING n_meanings <> 1
