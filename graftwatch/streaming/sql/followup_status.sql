-- uses: milestone_states
WITH flags AS (
    SELECT (patient_id, center, organ) AS enrolment, list(on_time ORDER BY milestone) AS on_time
    FROM milestone_states
    GROUP BY ALL
)
SELECT patient_id, center, organ,
    min(event_date) FILTER (event_kind = 'TxDate') AS tx_date,
    max(event_date) FILTER (event_kind = 'DateFU') AS last_visit,
    count(DISTINCT event_date) FILTER (event_kind = 'DateFU') AS n_visit_dates,
    on_time[1] AS on_time_3, on_time[2] AS on_time_6, on_time[3] AS on_time_9, on_time[4] AS on_time_12
FROM dated_events e
LEFT JOIN flags f ON f.enrolment IS NOT DISTINCT FROM e.enrolment
WHERE event_date IS NOT NULL
GROUP BY ALL
