-- uses: clean
, t AS (SELECT location, CAST(year(date) AS INTEGER) AS year, sum(rainfall_mm) AS total_rain FROM clean GROUP BY 1, 2)
SELECT t.location, t.year, t.total_rain, p.total_rain AS prev_total, t.total_rain - p.total_rain AS change,
       CASE WHEN p.total_rain <> 0 THEN 100.0 * (t.total_rain - p.total_rain) / p.total_rain END AS pct_change
FROM t LEFT JOIN t p ON p.location = t.location AND p.year = t.year - 1
