-- uses: entry_dates
SELECT center, first_export AS export_date, count(*) AS n_new, count(*) FILTER (waited > 120) AS n_late,
    avg(waited) AS mean_days, max(waited)::INT AS max_days
FROM (
    SELECT center, min(export_date) AS first_export, first_export - min(entered) AS waited
    FROM form_facts LEFT JOIN entry_dates USING (recorded_on)
    WHERE export_date IS NOT NULL
    GROUP BY patient_id, center, organ, document_id
)
GROUP BY center, first_export
