-- uses: transplant_visits
WITH contacts AS (
    SELECT DISTINCT patient_id, center, organ, tx_date, unnest([tx_date, visit_date]) AS contact FROM transplant_visits
),
gaps AS (
    SELECT *, lead(contact) OVER (PARTITION BY patient_id, center, organ ORDER BY contact) - contact AS gap
    FROM contacts
    WHERE contact BETWEEN tx_date AND DATE '2024-06-30'
)
SELECT patient_id, center, organ, tx_date, count(*) - 1 AS n_visits, max(contact) AS last_contact,
    (DATE '2024-06-30' - max(contact))::INT AS days_silent, max(gap)::INT AS longest_gap_days,
    first(contact ORDER BY gap DESC, contact) FILTER (gap IS NOT NULL) AS gap_start
FROM gaps
GROUP BY ALL
