-- uses: clean
, days AS (SELECT location, date, avg(rainfall_mm) AS rain FROM clean GROUP BY ALL),
runs AS (
  SELECT a.location, year(a.date) AS year, n, a.date - (n - 1) AS start, sum(b.rain) AS total
  FROM days a CROSS JOIN (SELECT unnest([1, 3, 7, 30]) AS n)
  JOIN days b ON b.location = a.location AND b.date BETWEEN a.date - (n - 1) AND a.date
  GROUP BY a.location, a.date, n HAVING count(*) = n),
best AS (SELECT location, year, n, count(*) AS n_windows, max(total) AS most FROM runs GROUP BY ALL)
SELECT y.location, CAST(y.year AS INTEGER) AS year, CAST(y.n AS INTEGER) AS duration_days,
       CAST(coalesce(n_windows, 0) AS BIGINT) AS n_windows, most AS max_total_mm,
       (SELECT min(start) FROM runs r WHERE r.location = y.location AND r.year = y.year AND r.n = y.n
          AND most - total < 0.000001) AS start_date
FROM (SELECT DISTINCT location, year(date) AS year, unnest([1, 3, 7, 30]) AS n FROM days) y
LEFT JOIN best USING (location, year, n)
