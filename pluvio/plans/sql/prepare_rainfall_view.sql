-- Typed re-delivered observations with date parts and season, rows with any null or NaN removed.
-- (NaN is tested on its text form: some stored NaN payloads are not recognised by isnan.)
SELECT date, location, rainfall_mm, temperature_c, humidity_pct, wind_speed_kmh, pressure_hpa, rain_category,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day,
       CASE WHEN month(date) IN (3, 4, 5) THEN 'spring' WHEN month(date) IN (6, 7, 8) THEN 'summer'
            WHEN month(date) IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END AS season
FROM fixed_observations
WHERE date IS NOT NULL AND location IS NOT NULL AND rain_category IS NOT NULL
  AND rainfall_mm IS NOT NULL AND lower(CAST(rainfall_mm AS VARCHAR)) NOT LIKE '%nan%' AND temperature_c IS NOT NULL AND lower(CAST(temperature_c AS VARCHAR)) NOT LIKE '%nan%'
  AND humidity_pct IS NOT NULL AND lower(CAST(humidity_pct AS VARCHAR)) NOT LIKE '%nan%' AND wind_speed_kmh IS NOT NULL
  AND lower(CAST(wind_speed_kmh AS VARCHAR)) NOT LIKE '%nan%' AND pressure_hpa IS NOT NULL AND lower(CAST(pressure_hpa AS VARCHAR)) NOT LIKE '%nan%'
