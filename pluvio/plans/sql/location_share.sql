-- uses: clean
, c AS (SELECT location, count(*) AS n FROM clean GROUP BY location)
SELECT location, CAST(n AS BIGINT) AS count,
       CAST(round(CAST(n * 100.0 / (SELECT sum(n) FROM c) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS pct
FROM c ORDER BY count DESC, location
