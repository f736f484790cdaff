-- uses: typed
SELECT location, date, received_at, rainfall_mm, temperature_c, humidity_pct, wind_speed_kmh, pressure_hpa, rain_category
FROM typed
WHERE date IS NOT NULL AND location IS NOT NULL AND rainfall_mm BETWEEN 0 AND 200 AND temperature_c IS NOT NULL
  AND humidity_pct IS NOT NULL AND wind_speed_kmh < 60 AND pressure_hpa > 950 AND pressure_hpa < 1050
  AND rain_category IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY location
  ORDER BY date DESC, received_at DESC, rainfall_mm DESC, temperature_c DESC, humidity_pct DESC, wind_speed_kmh DESC,
           pressure_hpa DESC, rain_category DESC) = 1
