WITH numbers AS (
    SELECT patient_id, document_id,
        CASE WHEN regexp_full_match(field_value, '-?\d+([.,]\d+)?') THEN replace(field_value, ',',
            '.')::DOUBLE END AS x,
        CASE WHEN field_name = 'Sex' AND x BETWEEN 1 AND 2 THEN x END AS sex,
        CASE WHEN field_name = 'BirthYear' AND x BETWEEN 1900 AND 2100 THEN floor(x)::INT END AS born
    FROM form_facts
    WHERE contains(file_path, 'General') AND field_name IN ('Sex', 'BirthYear') AND patient_id IS NOT NULL
)
SELECT patient_id, count(DISTINCT document_id) AS n_documents, count(DISTINCT sex)::INT AS n_sexes,
    count(DISTINCT born)::INT AS n_birth_years, min(born) AS first_birth_year, max(born) AS last_birth_year
FROM numbers
GROUP BY patient_id
HAVING n_sexes > 1 OR n_birth_years > 1
