-- uses: clean
SELECT location, CAST(year(date) AS INTEGER) AS year,
       CAST(count(*) FILTER (WHERE rainfall_mm >= 30) AS BIGINT) AS heavy_readings,
       CAST(count(DISTINCT date) FILTER (WHERE rainfall_mm >= 30) AS BIGINT) AS heavy_days
FROM clean GROUP BY 1, 2
