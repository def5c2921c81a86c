-- uses: dated_events
WITH known AS (
    SELECT DISTINCT as_of, enrolment, center, organ, event_kind, event_date
    FROM (SELECT last_day(m) AS as_of FROM generate_series(DATE '2019-03-01', DATE '2024-06-01', INTERVAL 3 MONTH) t(m))
    JOIN dated_events ON export_date <= as_of AND event_date IS NOT NULL
),
targets AS (
    SELECT *, (tx_date + to_months(milestone))::DATE AS target_date
    FROM (
        SELECT as_of, enrolment, min(event_date) AS tx_date, unnest([3, 6, 9, 12]) AS milestone
        FROM known
        WHERE event_kind = 'TxDate'
        GROUP BY as_of, enrolment
    )
),
flags AS (
    SELECT t.as_of, t.enrolment, center, organ, milestone,
        bool_or(abs(event_date - target_date) <= 28) AS on_time, bool_or(target_date + 28 <= t.as_of) AS due
    FROM targets t
    JOIN known v ON v.as_of = t.as_of AND v.enrolment IS NOT DISTINCT FROM t.enrolment AND event_kind = 'DateFU'
    GROUP BY ALL
)
SELECT as_of, center, organ, milestone, count(*) FILTER (on_time) AS actual, count(*) FILTER (due) AS expected,
    round_even(10000 * actual / nullif(expected, 0), 0) / 100 AS performance
FROM flags
GROUP BY as_of, center, organ, milestone
