-- uses: clean
SELECT location, month, CAST(count(*) AS BIGINT) AS n_obs, avg(rainfall_mm) AS avg_rain,
       avg(temperature_c) AS avg_temp, avg(humidity_pct) AS avg_humidity, avg(wind_speed_kmh) AS avg_wind,
       avg(pressure_hpa) AS avg_pressure
FROM clean GROUP BY location, month
