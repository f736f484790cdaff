-- uses: clean, redelivered
, o AS (SELECT * EXCLUDE (month, season) FROM clean),
a AS (SELECT location, year(date) AS year, count(*) AS n, avg(rainfall_mm) AS rain FROM o GROUP BY ALL),
b AS (SELECT location, year(date) AS year, count(*) AS n, avg(rainfall_mm) AS rain FROM redelivered GROUP BY ALL),
m AS (SELECT location, year(date) AS year, count(*) AS n FROM (SELECT * FROM o INTERSECT SELECT * FROM redelivered) GROUP BY ALL)
SELECT location, CAST(year AS INTEGER) AS year, CAST(coalesce(a.n, 0) AS BIGINT) AS n_original,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n_fixed, CAST(coalesce(m.n, 0) AS BIGINT) AS n_matched,
       a.rain AS avg_rain_original, b.rain AS avg_rain_fixed, b.rain - a.rain AS avg_change
FROM a FULL JOIN b USING (location, year) LEFT JOIN m USING (location, year)
