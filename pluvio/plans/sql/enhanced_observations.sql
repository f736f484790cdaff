-- uses: clean
, p AS (SELECT location, avg(pressure_hpa) AS avg_pressure_by_location FROM clean GROUP BY location)
SELECT clean.*, temperature_c - (100 - humidity_pct) / 5 AS dew_point,
       temperature_c * humidity_pct AS temp_humidity_interaction,
       wind_speed_kmh * (humidity_pct / 100) AS wind_humidity_effect,
       CAST(CASE WHEN lower(clean.location) IN ('hue', 'danang') AND month BETWEEN 9 AND 12 THEN 1
                 WHEN lower(clean.location) = 'hcmc' AND month BETWEEN 5 AND 10 THEN 1
                 WHEN lower(clean.location) = 'hanoi' AND month BETWEEN 5 AND 9 THEN 1 ELSE 0 END AS INTEGER)
           AS is_rainy_season,
       p.avg_pressure_by_location, pressure_hpa - p.avg_pressure_by_location AS pressure_deviation
FROM clean JOIN p ON clean.location = p.location
