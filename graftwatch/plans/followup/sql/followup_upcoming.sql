-- uses: milestone_states
SELECT patient_id, center, organ, milestone, target_date - 28 AS window_start, target_date + 28 AS window_end,
    (window_end - DATE '2024-06-30')::INT AS days_left, last_visit
FROM milestone_states
LEFT JOIN (SELECT enrolment, max(visit_date) AS last_visit FROM transplant_visits WHERE visit_date <= '2024-06-30'
    GROUP BY ALL)
    ON enrolment IS NOT DISTINCT FROM (patient_id, center, organ)
WHERE NOT due AND NOT on_time AND window_start <= DATE '2024-07-28'
