-- uses: clean
, d AS (SELECT location, date, bool_and(rainfall_mm = 0) AS dry FROM clean GROUP BY 1, 2),
i AS (SELECT location, date,
             date - CAST(row_number() OVER (PARTITION BY location ORDER BY date) AS INTEGER) AS island
      FROM d WHERE dry),
r AS (SELECT location, CAST(count(*) AS INTEGER) AS len, min(date) AS start_date, max(date) AS end_date
      FROM i GROUP BY location, island),
b AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY len DESC, start_date) AS k FROM r)
SELECT l.location, coalesce(b.len, 0) AS longest_dry_days, b.start_date, b.end_date
FROM (SELECT DISTINCT location FROM clean) l LEFT JOIN b ON b.location = l.location AND b.k = 1
