-- uses: dated_samples, milestone_states
SELECT center, organ, milestone, count(*) AS n_due, count(*) FILTER (blood) AS n_blood,
    count(*) FILTER (other) AS n_other,
    count(*) FILTER (blood AND other) AS n_both
FROM (
    SELECT m.patient_id, center, organ, milestone, bool_or(kind = 'Blut') AS blood, bool_or(kind = 'Bio') AS other
    FROM milestone_states m
    LEFT JOIN dated_samples s
        ON s.patient_id = m.patient_id AND taken_date BETWEEN target_date - 28 AND target_date + 28
    WHERE due
    GROUP BY ALL
)
GROUP BY ALL
