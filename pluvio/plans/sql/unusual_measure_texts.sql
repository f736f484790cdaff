-- Measure texts that are not plain decimal numbers, and whether they are numbers in a wider sense.
WITH texts AS (
  UNPIVOT (SELECT rainfall_mm, temperature_c, humidity_pct, wind_speed_kmh, pressure_hpa FROM observations)
  ON rainfall_mm, temperature_c, humidity_pct, wind_speed_kmh, pressure_hpa INTO NAME column_name VALUE text)
SELECT column_name, trim(text, ' ') AS value, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'),
                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE)), false) AS is_number
FROM texts
WHERE trim(text, ' ') <> '' AND NOT regexp_full_match(trim(text, ' '), '-?[0-9]+(\.[0-9]+)?')
GROUP BY ALL
