-- uses: infection_days
WITH ends AS (
    SELECT organ, last_contact - tx_date AS last_day,
        (SELECT min(day_no) FROM infection_days
         WHERE enrolment IS NOT DISTINCT FROM (g.patient_id, g.center, g.organ)) AS infected
    FROM visit_gaps g
    WHERE year(tx_date) >= 2000
),
per_day AS (
    SELECT organ, coalesce(infected, last_day)::INT AS day_no, count(infected) AS n_events,
        count(*) - count(infected) AS n_censored
    FROM ends
    GROUP BY ALL
),
at_risk AS (
    SELECT *, sum(n_events + n_censored) OVER (PARTITION BY organ ORDER BY day_no DESC)::BIGINT AS n_at_risk FROM per_day
)
SELECT organ, day_no, n_at_risk, n_events, n_censored, product(1 - n_events / n_at_risk) OVER so_far AS survival,
    nullif(survival, 0) * sqrt(sum(n_events / nullif(n_at_risk * (n_at_risk - n_events), 0)) OVER so_far) AS std_error
FROM at_risk
WINDOW so_far AS (PARTITION BY organ ORDER BY day_no)
