-- uses: delivered_facts
SELECT * EXCLUDE (n_in_export) FROM delivered_facts WHERE n_in_export >= 2
