-- uses: clean
, long AS (
  SELECT x.name AS col_x, y.name AS col_y, x.v AS xv, y.v AS yv
  FROM (SELECT row_number() OVER () AS rid, * FROM clean) c,
       LATERAL (VALUES ('rainfall_mm', c.rainfall_mm), ('temperature_c', c.temperature_c),
                       ('humidity_pct', c.humidity_pct), ('wind_speed_kmh', c.wind_speed_kmh),
                       ('pressure_hpa', c.pressure_hpa)) x(name, v),
       LATERAL (VALUES ('rainfall_mm', c.rainfall_mm), ('temperature_c', c.temperature_c),
                       ('humidity_pct', c.humidity_pct), ('wind_speed_kmh', c.wind_speed_kmh),
                       ('pressure_hpa', c.pressure_hpa)) y(name, v))
SELECT col_x, col_y,
       CASE WHEN col_x = col_y THEN CASE WHEN var_pop(xv) > 0 THEN 1.0 END
            WHEN var_pop(xv) > 0 AND var_pop(yv) > 0 THEN corr(yv, xv) END AS corr
FROM long GROUP BY col_x, col_y
