-- uses: clean
, c AS (SELECT 'location' AS column_name, location AS value, count(*) AS n FROM clean GROUP BY location
        UNION ALL
        SELECT 'season', season, count(*) FROM clean GROUP BY season)
SELECT column_name, value, CAST(n AS BIGINT) AS count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "binary") - 1 AS INTEGER) AS idx
FROM c
