-- uses: required_facts
WITH fields AS (
    SELECT (patient_id, center, organ, document_id, export_date, form) AS sheet, form, field_name,
        bool_and(missing) AS gap
    FROM required_facts
    GROUP BY ALL
)
SELECT a.form, a.field_name AS field_a, b.field_name AS field_b, count(*) AS n_sheets,
    count(*) FILTER (a.gap) AS n_a, count(*) FILTER (b.gap) AS n_b, count(*) FILTER (a.gap AND b.gap) AS n_both,
    n_both * n_sheets / nullif(n_a * n_b, 0) AS lift
FROM fields a
JOIN fields b ON a.sheet IS NOT DISTINCT FROM b.sheet AND a.field_name < b.field_name
GROUP BY a.form, a.field_name, b.field_name
