-- uses: dated_events
SELECT patient_id, center, organ, count(DISTINCT event_date) AS n_dates, min(event_date) AS earliest,
    max(event_date) AS latest, (latest - earliest)::INT AS spread_days
FROM dated_events
WHERE event_kind = 'TxDate'
GROUP BY patient_id, center, organ
HAVING n_dates >= 2
