-- uses: typed
, j AS (
  SELECT *, CASE WHEN date IS NULL OR location IS NULL OR rainfall_mm IS NULL OR temperature_c IS NULL
                   OR humidity_pct IS NULL OR wind_speed_kmh IS NULL OR pressure_hpa IS NULL
                   OR rain_category IS NULL THEN 'missing'
                 WHEN NOT (pressure_hpa > 950 AND pressure_hpa < 1050 AND wind_speed_kmh < 60
                           AND rainfall_mm >= 0 AND rainfall_mm <= 200) THEN 'out_of_range' END AS reason
  FROM typed),
g AS (SELECT location, 'duplicate' AS reason, count(*) - 1 AS n
      FROM j WHERE reason IS NULL
      GROUP BY date, location, rainfall_mm, temperature_c, humidity_pct, wind_speed_kmh, pressure_hpa, rain_category
      UNION ALL
      SELECT location, reason, count(*) FROM j WHERE reason IS NOT NULL GROUP BY location, reason)
SELECT location, reason, CAST(sum(n) AS BIGINT) AS rows FROM g GROUP BY location, reason HAVING sum(n) > 0
