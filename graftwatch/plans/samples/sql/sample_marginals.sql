-- uses: sample_inventory
SELECT kind, sample_type, dimension, member, sum(n)::BIGINT AS n
FROM (
    SELECT *, unnest(['Zentrum', 'Organ']) AS dimension, unnest([center, organ]) AS member
    FROM sample_inventory
    WHERE center IS NOT NULL AND organ IS NOT NULL
)
GROUP BY ALL
