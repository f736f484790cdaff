-- uses: clean
, long AS (
  SELECT name AS column_name, v AS value
  FROM clean, LATERAL (VALUES ('rainfall_mm', rainfall_mm), ('temperature_c', temperature_c),
                              ('humidity_pct', humidity_pct), ('wind_speed_kmh', wind_speed_kmh),
                              ('pressure_hpa', pressure_hpa), ('month', CAST(month AS DOUBLE))) t(name, v)),
modes AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY 1, 2),
mode AS (SELECT column_name, min(value) FILTER (WHERE n = maxn) AS mode
         FROM (SELECT *, max(n) OVER (PARTITION BY column_name) AS maxn FROM modes) GROUP BY 1)
SELECT l.column_name, min(value) AS min, max(value) AS max, avg(value) AS mean,
       quantile_cont(value, 0.5) AS median, any_value(mode.mode) AS mode,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3,
       quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
       var_samp(value) AS variance, stddev_samp(value) AS std
FROM long l JOIN mode USING (column_name) GROUP BY l.column_name
