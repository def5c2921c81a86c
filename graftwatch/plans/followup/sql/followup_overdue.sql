-- uses: milestone_states
SELECT patient_id, center, organ, milestone, target_date, (DATE '2024-06-30' - target_date - 28)::INT AS days_overdue,
    nearest_visit, (nearest_visit - target_date)::INT AS days_off
FROM milestone_states
WHERE due AND NOT on_time
