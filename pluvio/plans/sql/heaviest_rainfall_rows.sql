-- uses: clean
SELECT CAST(row_number() OVER (ORDER BY rainfall_mm DESC, date, location, temperature_c, humidity_pct,
                                        wind_speed_kmh, pressure_hpa, rain_category) AS INTEGER) AS rank,
       date, location, rainfall_mm, temperature_c, humidity_pct, wind_speed_kmh, pressure_hpa, rain_category
FROM clean
ORDER BY rainfall_mm DESC, date, location, temperature_c, humidity_pct, wind_speed_kmh, pressure_hpa, rain_category
LIMIT 20
