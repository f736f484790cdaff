-- uses: clean
, long AS (
  SELECT name AS column_name, v AS value
  FROM clean, LATERAL (VALUES ('rainfall_mm', rainfall_mm), ('temperature_c', temperature_c),
                              ('humidity_pct', humidity_pct), ('wind_speed_kmh', wind_speed_kmh),
                              ('pressure_hpa', pressure_hpa), ('month', CAST(month AS DOUBLE))) t(name, v)),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY 1)
SELECT column_name, value FROM long JOIN q USING (column_name)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
