-- uses: entry_dates
SELECT center, organ, entry_week AS week_start, count(*) AS n
FROM (SELECT DISTINCT patient_id, organ, center, recorded_on FROM form_facts WHERE contains(file_path, 'General'))
LEFT JOIN entry_dates USING (recorded_on)
GROUP BY ALL
