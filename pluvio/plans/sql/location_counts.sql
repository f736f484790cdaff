-- uses: clean
SELECT location, CAST(count(*) AS BIGINT) AS count FROM clean GROUP BY location ORDER BY count DESC, location
