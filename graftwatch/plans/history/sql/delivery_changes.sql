WITH contents AS (
    SELECT patient_id, center, organ, document_id, export_date,
        list_sort(list(DISTINCT (status, field_name, field_value, entry_code))) AS content
    FROM form_facts
    WHERE export_date IS NOT NULL
    GROUP BY ALL
)
SELECT center, export_date, count(*) AS n_documents, count(*) FILTER (earlier IS NULL) AS n_new,
    count(earlier) FILTER (content IS DISTINCT FROM earlier) AS n_changed,
    count(*) FILTER (content IS NOT DISTINCT FROM earlier) AS n_unchanged
FROM (
    SELECT *, lag(content) OVER (PARTITION BY patient_id, center, organ, document_id ORDER BY export_date) AS earlier
    FROM contents
)
GROUP BY ALL
