-- uses: clean
SELECT location, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT date) AS BIGINT) AS days_observed,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS days_missing,
       CAST(count(*) AS BIGINT) AS readings
FROM clean GROUP BY location
