-- uses: enrolments
SELECT center, organ, count(*) AS n FROM enrolments GROUP BY ALL
