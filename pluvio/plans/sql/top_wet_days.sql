-- uses: clean
, d AS (SELECT location, date, sum(rainfall_mm) AS day_total FROM clean GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY day_total DESC, date) AS k FROM d)
SELECT location, CAST(k AS INTEGER) AS day_rank, date, day_total FROM r WHERE k <= 3
