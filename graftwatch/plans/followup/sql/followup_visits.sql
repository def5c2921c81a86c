-- uses: transplants
WITH numbered AS (
    SELECT enrolment, event_date AS visit_date, row_number() OVER (
        PARTITION BY patient_id ORDER BY event_date NULLS LAST, center NULLS LAST, organ NULLS LAST
    )::INT AS visit_no
    FROM dated_events
    WHERE event_kind = 'DateFU'
)
SELECT patient_id, center, organ, visit_no, milestone, tx_date, visit_date,
    (DATE '2024-06-30' - tx_date)::INT AS days_since_tx,
    (DATE '2024-06-30' - visit_date)::INT AS days_since_visit,
    (tx_date + to_months(milestone))::DATE - 28 AS window_start,
    window_start + 56 AS window_end,
    visit_date BETWEEN window_start AND window_end AS in_window,
    window_end <= DATE '2024-06-30' AS due,
    CASE WHEN in_window = due THEN 'ok' WHEN in_window > due THEN 'not needed'
        WHEN in_window < due THEN 'not done' END AS verdict
FROM (SELECT *, unnest([3, 6, 9, 12]) AS milestone FROM transplants) t
LEFT JOIN numbered n ON n.enrolment IS NOT DISTINCT FROM t.enrolment
