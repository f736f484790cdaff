-- Clean observation table: typed, normalised, complete, in range, distinct.
-- uses: typed
SELECT DISTINCT date, location, rainfall_mm, temperature_c, humidity_pct, wind_speed_kmh,
       pressure_hpa, rain_category, CAST(month(date) AS INTEGER) AS month,
       CASE WHEN month(date) IN (3, 4, 5) THEN 'spring' WHEN month(date) IN (6, 7, 8) THEN 'summer'
            WHEN month(date) IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END AS season
FROM typed
WHERE date IS NOT NULL AND location IS NOT NULL AND rainfall_mm IS NOT NULL
  AND temperature_c IS NOT NULL AND humidity_pct IS NOT NULL AND wind_speed_kmh IS NOT NULL
  AND pressure_hpa IS NOT NULL AND rain_category IS NOT NULL
  AND pressure_hpa > 950 AND pressure_hpa < 1050 AND wind_speed_kmh < 60
  AND rainfall_mm >= 0 AND rainfall_mm <= 200
