-- uses: clean
SELECT CAST(count(rainfall_mm) AS BIGINT) AS count, avg(rainfall_mm) AS mean, stddev_samp(rainfall_mm) AS stddev,
       min(rainfall_mm) AS min, max(rainfall_mm) AS max
FROM clean
