-- uses: followup_report
WITH scored AS (
    SELECT *, (performance - min(performance) OVER peers)
        / nullif(max(performance) OVER peers - min(performance) OVER peers, 0) AS score
    FROM followup_report
    WINDOW peers AS (PARTITION BY organ, milestone)
)
SELECT organ, center,
    m[1].actual AS actual_3, m[1].expected AS expected_3, m[1].performance AS performance_3, m[1].score AS score_3,
    m[2].actual AS actual_6, m[2].expected AS expected_6, m[2].performance AS performance_6, m[2].score AS score_6,
    m[3].actual AS actual_9, m[3].expected AS expected_9, m[3].performance AS performance_9, m[3].score AS score_9,
    m[4].actual AS actual_12, m[4].expected AS expected_12, m[4].performance AS performance_12, m[4].score AS score_12
FROM (SELECT organ, center, list(scored ORDER BY milestone) AS m FROM scored GROUP BY organ, center)
