-- uses: typed
, ontime AS (
  SELECT DISTINCT date, location, rainfall_mm, temperature_c, humidity_pct, wind_speed_kmh, pressure_hpa, rain_category
  FROM typed
  WHERE date IS NOT NULL AND CAST(timezone('UTC', received_at) AS DATE) <= date + 7
    AND location IS NOT NULL AND rainfall_mm IS NOT NULL AND temperature_c IS NOT NULL
    AND humidity_pct IS NOT NULL AND wind_speed_kmh IS NOT NULL AND pressure_hpa IS NOT NULL
    AND rain_category IS NOT NULL
    AND pressure_hpa > 950 AND pressure_hpa < 1050 AND wind_speed_kmh < 60
    AND rainfall_mm >= 0 AND rainfall_mm <= 200)
SELECT location, date, CAST(count(*) AS BIGINT) AS readings, avg(rainfall_mm) AS mean_rain,
       max(rainfall_mm) AS max_rain, min(temperature_c) AS min_temp, max(temperature_c) AS max_temp,
       avg(humidity_pct) AS mean_humidity
FROM ontime GROUP BY location, date
