-- uses: enrolments
SELECT organs, count(*) AS n_patients, row_number() OVER (ORDER BY count(*) DESC, organs)::INT AS rank_no
FROM (
    SELECT string_agg(coalesce(organ, 'NA'), '+' ORDER BY coalesce(organ, 'NA')) AS organs
    FROM enrolments
    GROUP BY patient_id, center
)
GROUP BY organs
