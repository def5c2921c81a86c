WITH known AS (
    SELECT *
    FROM (SELECT make_date(y, 6, 30) AS as_of FROM range(2020, 2025) t(y))
    JOIN form_facts ON export_date <= as_of
    QUALIFY rank() OVER (PARTITION BY as_of, patient_id, center, organ, document_id ORDER BY export_date DESC) = 1
),
fields AS (
    SELECT as_of, center, organ, (patient_id, document_id) AS document, field_name,
        bool_or(coalesce(entry_code, '3') <> '3') AS ok
    FROM known
    WHERE status = 2 AND mandatory = 'Ja'
    GROUP BY ALL
)
SELECT as_of, center, organ, count(DISTINCT document) AS n_documents,
    count(*) FILTER (ok) AS n_ok, count(*) FILTER (NOT ok) AS n_missing, 100 * n_missing / count(*) AS missing_pct
FROM fields
GROUP BY as_of, center, organ
