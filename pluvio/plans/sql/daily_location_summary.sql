-- uses: clean
SELECT location, date, CAST(count(*) AS BIGINT) AS readings, avg(rainfall_mm) AS mean_rain,
       max(rainfall_mm) AS max_rain, min(temperature_c) AS min_temp, max(temperature_c) AS max_temp,
       avg(humidity_pct) AS mean_humidity
FROM clean GROUP BY location, date
