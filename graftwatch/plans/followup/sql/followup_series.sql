-- uses: followup_report
SELECT center, organ, 'SOLL' AS indicator, milestone, 1 AS indicator_rank, expected AS patients FROM followup_report
UNION ALL
SELECT center, organ, 'IST', milestone, 2, actual FROM followup_report
