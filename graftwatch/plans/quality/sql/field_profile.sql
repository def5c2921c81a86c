-- uses: path_forms, form_dates
WITH read_values AS (
    SELECT form, field_name, field_value, read_date,
        CASE WHEN regexp_full_match(field_value, '-?\d+([.,]\d+)?') THEN replace(field_value, ',',
            '.')::DOUBLE END AS amount,
        count(field_value) OVER (PARTITION BY form, field_name, field_value) AS frequency
    FROM form_facts
    LEFT JOIN path_forms USING (file_path)
    LEFT JOIN form_dates ON date_text = field_value
)
SELECT form, field_name, count(*) AS n_facts, count(*) - count(field_value) AS n_null,
    count(DISTINCT field_value) AS n_distinct,
    count(amount) AS n_numbers, min(amount) AS min_number, max(amount) AS max_number,
    count(read_date) AS n_dates, min(read_date) AS min_date, max(read_date) AS max_date,
    max(length(field_value))::INT AS max_length, first(field_value ORDER BY frequency DESC, field_value) AS top_value
FROM read_values
GROUP BY ALL
