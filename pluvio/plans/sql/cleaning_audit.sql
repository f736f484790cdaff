-- uses: typed
, j AS (
  SELECT *, CASE WHEN date IS NULL OR location IS NULL OR rainfall_mm IS NULL OR temperature_c IS NULL
                   OR humidity_pct IS NULL OR wind_speed_kmh IS NULL OR pressure_hpa IS NULL
                   OR rain_category IS NULL THEN 'missing'
                 WHEN NOT (pressure_hpa > 950 AND pressure_hpa < 1050 AND wind_speed_kmh < 60
                           AND rainfall_mm >= 0 AND rainfall_mm <= 200) THEN 'out_of_range' END AS reason
  FROM typed),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT date, location, rainfall_mm, temperature_c, humidity_pct,
                                        wind_speed_kmh, pressure_hpa, rain_category FROM j WHERE reason IS NULL))
SELECT CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE reason = 'missing') AS BIGINT) AS removed_missing,
       CAST(count(*) FILTER (WHERE reason = 'out_of_range') AS BIGINT) AS removed_out_of_range,
       CAST(count(*) FILTER (WHERE reason IS NULL) - (SELECT n FROM d) AS BIGINT) AS removed_duplicates,
       CAST((SELECT n FROM d) AS BIGINT) AS rows_out
FROM j
