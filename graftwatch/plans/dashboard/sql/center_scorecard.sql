-- uses: cohort_counts, sample_marginals, followup_report, missing_by_form
WITH figures AS (
    SELECT center,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM cohort_counts t
            WHERE t.center IS NOT DISTINCT FROM c.center) AS enrolments,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM sample_marginals
            WHERE dimension = 'Zentrum' AND member = c.center) AS samples,
        (
            SELECT 100 * sum(actual) / nullif(sum(expected), 0) FROM followup_report t
            WHERE t.center IS NOT DISTINCT FROM c.center
        ) AS adherence_pct,
        (
            SELECT 100 * sum(n_missing) / sum(n_ok + n_missing) FROM missing_by_form t
            WHERE t.center IS NOT DISTINCT FROM c.center
        ) AS missing_pct
    FROM (SELECT DISTINCT center FROM form_facts) c
)
SELECT *,
    CASE WHEN adherence_pct IS NOT NULL THEN rank() OVER (ORDER BY adherence_pct DESC NULLS LAST)::INT END
        AS adherence_rank,
    CASE WHEN missing_pct IS NOT NULL THEN rank() OVER (ORDER BY missing_pct NULLS LAST)::INT END AS completeness_rank
FROM figures
