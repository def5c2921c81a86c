-- uses: infection_days
WITH observed AS (
    SELECT center, organ, form, first_day, least(last_contact - tx_date, last_day) - first_day + 1 AS n_days,
        (SELECT count(*) FROM infection_days i
         WHERE enrolment IS NOT DISTINCT FROM (g.patient_id, g.center, g.organ)
            AND i.form = forms.form AND day_no BETWEEN first_day AND last_day) AS n
    FROM visit_gaps g,
        (VALUES (0, 30), (31, 180), (181, 365), (366, 9999999)) periods(first_day, last_day),
        (SELECT DISTINCT form FROM form_names WHERE ends_with(form, '_complications')) forms
    WHERE year(tx_date) >= 2000 AND last_contact - tx_date >= first_day
)
SELECT center, organ, form, first_day, count(*) AS n_enrolments, sum(n_days)::BIGINT AS patient_days,
    sum(n)::BIGINT AS n_infections, 1000 * sum(n) / sum(n_days) AS rate
FROM observed
GROUP BY center, organ, form, first_day
