-- uses: milestone_states
SELECT patient_id, center, organ, milestone, on_time::INT AS actual, due::INT AS expected FROM milestone_states
WHERE seen
