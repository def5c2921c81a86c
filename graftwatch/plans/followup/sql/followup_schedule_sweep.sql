-- uses: transplant_visits
WITH windows AS (
    SELECT *, (tx_date + to_months(milestone))::DATE AS target_date, unnest([7, 14, 28, 56]) AS tolerance_days
    FROM (SELECT *, unnest([1, 3, 6, 9, 12, 18, 24]) AS milestone FROM transplant_visits WHERE visit_date IS NOT NULL)
),
flags AS (
    SELECT patient_id, center, organ, milestone, tolerance_days,
        bool_or(abs(visit_date - target_date) <= tolerance_days) AS on_time,
        bool_or(target_date - tolerance_days >= tx_date AND target_date + tolerance_days <= DATE '2024-06-30') AS due
    FROM windows
    GROUP BY ALL
)
SELECT center, organ, milestone, tolerance_days, count(*) FILTER (on_time) AS actual, count(*) FILTER (due) AS expected,
    round_even(10000 * actual / nullif(expected, 0), 0) / 100 AS performance
FROM flags
GROUP BY center, organ, milestone, tolerance_days
