WITH found AS (
    SELECT patient_id, center, organ, document_id, export_date, [list_distinct(texts) FOR texts IN [
        list(field_value) FILTER (contains(field_name, 'TxDate')),
        list(field_value) FILTER (field_name = 'Sex'),
        list(field_value) FILTER (field_name = 'BirthYear'),
        list(field_value) FILTER (field_name = 'Height'),
        list(field_value) FILTER (field_name = 'Weight'),
        list(field_value) FILTER (field_name = 'BloodGroup'),
        list(field_value) FILTER (field_name = 'Distance_km')
    ]] AS choices
    FROM form_facts
    WHERE contains(file_path, 'General')
    GROUP BY patient_id, center, organ, document_id, export_date
)
SELECT * EXCLUDE (choices, v), v[1] AS tx_date_text, v[2] AS sex, v[3] AS birth_year, v[4] AS height, v[5] AS weight,
    v[6] AS blood_group, v[7] AS distance_km, len([c FOR c IN choices IF len(c) > 1]) > 0 AS has_conflict
FROM (SELECT *, [CASE WHEN len(c) = 1 THEN c[1] END FOR c IN choices] AS v FROM found)
