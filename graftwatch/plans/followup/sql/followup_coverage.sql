-- uses: followup_report
SELECT organ, count(*) AS n_centers, row_number() OVER (ORDER BY organ NULLS LAST)::INT AS page_no,
    'Organ: ' || coalesce(organ, 'NA') AS title
FROM followup_report
WHERE milestone = 3
GROUP BY organ
