-- uses: described_files
WITH delivered AS (
    SELECT center, organ, form, export_date, list_distinct(flatten(list(names))) AS now
    FROM described_files
    WHERE clinical AND file_role = 'values' AND names IS NOT NULL AND export_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(now) OVER series AS earlier, lag(export_date) OVER series AS previous_date
    FROM delivered
    WINDOW series AS (PARTITION BY center, organ, form ORDER BY export_date)
    QUALIFY previous_date IS NOT NULL
)
SELECT center, organ, form, export_date, column_name, previous_date,
    CASE WHEN list_contains(now, column_name) THEN 'added' ELSE 'removed' END AS change_kind
FROM (SELECT *, unnest(now || earlier) AS column_name FROM compared)
WHERE list_contains(now, column_name) <> list_contains(earlier, column_name)
