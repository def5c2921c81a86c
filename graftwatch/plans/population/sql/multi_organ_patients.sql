-- uses: enrolments
SELECT patient_id, center, count(*) AS n_organs FROM enrolments GROUP BY ALL HAVING n_organs = 2
