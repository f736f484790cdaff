-- uses: clean
SELECT location, strftime(date, '%Y-%m') AS year_month, avg(rainfall_mm) AS avg_rainfall,
       CAST(count(*) AS BIGINT) AS n_obs
FROM clean GROUP BY 1, 2
