WITH deliveries AS (
    SELECT patient_id, center, organ, document_id, export_date, bool_or(status = 2) AS is_final
    FROM form_facts
    WHERE export_date IS NOT NULL
    GROUP BY ALL
),
documents AS (
    SELECT center, organ, min(export_date) FILTER (is_final) - min(export_date) AS n_days,
        string_agg(is_final::INT, '' ORDER BY export_date) AS course
    FROM deliveries
    GROUP BY patient_id, center, organ, document_id
)
SELECT center, organ, count(*) AS n_documents,
    count(*) FILTER (course LIKE '1%') AS n_final_at_once,
    count(*) FILTER (course LIKE '0%1%') AS n_final_later,
    count(*) FILTER (course NOT LIKE '%1%') AS n_never_final,
    count(*) FILTER (course LIKE '%10%') AS n_reopened,
    avg(n_days) FILTER (course LIKE '0%1%') AS mean_days_to_final
FROM documents
GROUP BY ALL
