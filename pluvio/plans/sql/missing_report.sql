-- Missing values per raw column: null, or text that is empty once spaces are trimmed.
WITH m AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE date IS NULL OR trim(date, ' ') = '') AS date,
         count(*) FILTER (WHERE location IS NULL OR trim(location, ' ') = '') AS location,
         count(*) FILTER (WHERE rainfall_mm IS NULL OR trim(rainfall_mm, ' ') = '') AS rainfall_mm,
         count(*) FILTER (WHERE temperature_c IS NULL OR trim(temperature_c, ' ') = '') AS temperature_c,
         count(*) FILTER (WHERE humidity_pct IS NULL OR trim(humidity_pct, ' ') = '') AS humidity_pct,
         count(*) FILTER (WHERE wind_speed_kmh IS NULL OR trim(wind_speed_kmh, ' ') = '') AS wind_speed_kmh,
         count(*) FILTER (WHERE pressure_hpa IS NULL OR trim(pressure_hpa, ' ') = '') AS pressure_hpa,
         count(*) FILTER (WHERE rain_category IS NULL OR trim(rain_category, ' ') = '') AS rain_category,
         count(*) FILTER (WHERE received_at IS NULL) AS received_at
  FROM observations),
u AS (UNPIVOT m ON date, location, rainfall_mm, temperature_c, humidity_pct, wind_speed_kmh, pressure_hpa,
                  rain_category, received_at INTO NAME column_name VALUE missing_count)
SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count,
       CAST(round(CAST(missing_count * 100.0 / n AS DECIMAL(38, 10)), 2) AS DOUBLE) AS missing_pct
FROM u WHERE missing_count > 0
