-- uses: dated_events
SELECT patient_id, center, organ, event_kind, field_value, event_date FROM dated_events
