-- uses: clean
, long AS (
  SELECT name AS column_name, v AS value
  FROM clean, LATERAL (VALUES ('rainfall_mm', rainfall_mm), ('temperature_c', temperature_c),
                              ('humidity_pct', humidity_pct), ('wind_speed_kmh', wind_speed_kmh),
                              ('pressure_hpa', pressure_hpa), ('month', CAST(month AS DOUBLE))) t(name, v)),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, f.q1, f.median, f.q3,
       least(min(value) FILTER (WHERE value >= lo), f.q1) AS lower_whisker,
       greatest(max(value) FILTER (WHERE value <= hi), f.q3) AS upper_whisker,
       CAST(count(*) FILTER (WHERE value < lo OR value > hi) AS BIGINT) AS n_outliers
FROM long JOIN f USING (column_name) GROUP BY f.column_name, f.q1, f.median, f.q3
