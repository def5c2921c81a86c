-- uses: dated_events
SELECT enrolment, patient_id, center, organ, min(event_date) AS tx_date
FROM dated_events
WHERE event_kind = 'TxDate'
GROUP BY ALL
