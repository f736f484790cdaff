-- uses: clean
SELECT location, CAST(count(DISTINCT date) AS BIGINT) AS approx_days FROM clean GROUP BY location
