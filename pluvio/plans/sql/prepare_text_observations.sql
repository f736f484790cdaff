SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CASE WHEN month(date) IN (3, 4, 5) THEN 'spring' WHEN month(date) IN (6, 7, 8) THEN 'summer'
            WHEN month(date) IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END AS season
FROM (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         location,
         TRY_CAST(nullif(regexp_extract(rainfall_mm, '^-?[0-9]+(\.[0-9]+)?$'), '') AS DOUBLE) AS rainfall_mm,
         TRY_CAST(nullif(regexp_extract(temperature_c, '^-?[0-9]+(\.[0-9]+)?$'), '') AS DOUBLE) AS temperature_c,
         TRY_CAST(nullif(regexp_extract(humidity_pct, '^-?[0-9]+(\.[0-9]+)?$'), '') AS DOUBLE) AS humidity_pct,
         TRY_CAST(nullif(regexp_extract(wind_speed_kmh, '^-?[0-9]+(\.[0-9]+)?$'), '') AS DOUBLE) AS wind_speed_kmh,
         TRY_CAST(nullif(regexp_extract(pressure_hpa, '^-?[0-9]+(\.[0-9]+)?$'), '') AS DOUBLE) AS pressure_hpa,
         rain_category
  FROM observations)
WHERE date IS NOT NULL AND location IS NOT NULL AND rainfall_mm IS NOT NULL AND temperature_c IS NOT NULL
  AND humidity_pct IS NOT NULL AND wind_speed_kmh IS NOT NULL AND pressure_hpa IS NOT NULL AND rain_category IS NOT NULL
