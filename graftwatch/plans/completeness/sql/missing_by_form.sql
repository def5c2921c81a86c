-- uses: missing_by_field
SELECT *, 100 * n_missing / (n_ok + n_missing) AS missing_pct, round_even(missing_pct, 0)::INT || '%' AS pct_label
FROM (
    SELECT center, organ, file_path, form_label, sum(n_ok)::BIGINT AS n_ok, sum(n_missing)::BIGINT AS n_missing
    FROM missing_by_field
    GROUP BY ALL
)
