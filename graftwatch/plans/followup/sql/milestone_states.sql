-- uses: transplant_visits
SELECT patient_id, center, organ, milestone, target_date,
    count(visit_date) > 0 AS seen,
    coalesce(bool_or(visit_date BETWEEN target_date - 28 AND target_date + 28), false) AS on_time,
    target_date + 28 <= DATE '2024-06-30' AS due,
    first(visit_date ORDER BY abs(visit_date - target_date), visit_date) AS nearest_visit
FROM (
    SELECT *, (tx_date + to_months(milestone))::DATE AS target_date
    FROM (SELECT *, unnest([3, 6, 9, 12]) AS milestone FROM transplant_visits)
)
GROUP BY patient_id, center, organ, milestone, target_date
