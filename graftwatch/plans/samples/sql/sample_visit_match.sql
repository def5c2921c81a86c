-- uses: dated_samples, dated_events
SELECT s.*, event_date AS visit_date, (taken_date - event_date)::INT AS days_apart
FROM dated_samples s
LEFT JOIN (SELECT DISTINCT patient_id, event_date FROM dated_events WHERE event_kind = 'DateFU') v
    ON v.patient_id = s.patient_id AND event_date BETWEEN taken_date - 28 AND taken_date + 28
WHERE id_sample IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY kind, id_sample, s.patient_id, taken_date ORDER BY abs(taken_date - event_date), event_date
) = 1
