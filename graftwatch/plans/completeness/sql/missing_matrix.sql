-- uses: required_facts
SELECT organ, form,
    avg(pct) FILTER (center = 'HD') AS hd,
    avg(pct) FILTER (center = 'KUM') AS kum,
    avg(pct) FILTER (center = 'MHH') AS mhh,
    avg(pct) FILTER (center = 'MRI') AS mri,
    avg(pct) FILTER (center = 'TUE') AS tue,
    avg(pct) FILTER (center IS NULL OR center NOT IN ('HD', 'KUM', 'MHH', 'MRI', 'TUE')) AS unknown_center
FROM (SELECT *, 100 * missing::INT AS pct FROM required_facts)
GROUP BY ALL
