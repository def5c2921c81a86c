-- uses: milestone_states
SELECT center, organ, milestone, count(*) FILTER (on_time) AS actual, count(*) FILTER (due) AS expected,
    round_even(10000 * actual / nullif(expected, 0), 0) / 100 AS performance
FROM milestone_states
WHERE seen
GROUP BY center, organ, milestone
