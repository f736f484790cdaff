-- uses: clean
, days AS (SELECT location, date, count(*) AS n, avg(rainfall_mm) AS mean FROM clean GROUP BY ALL),
calendar AS (
  SELECT location, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM days GROUP BY location),
near AS (
  SELECT c.location, c.date, d.n, d.mean,
         (SELECT max(b.date) FROM days b WHERE b.location = c.location AND b.date <= c.date) AS d0,
         (SELECT min(a.date) FROM days a WHERE a.location = c.location AND a.date >= c.date) AS d1
  FROM calendar c LEFT JOIN days d USING (location, date)),
filled AS (
  SELECT near.location, near.date, coalesce(near.n, 0) AS readings, near.n IS NULL AS is_filled,
         CASE WHEN near.n IS NOT NULL THEN near.mean
              ELSE b.mean + (a.mean - b.mean) * date_diff('day', d0, near.date) / date_diff('day', d0, d1) END AS rain_mm
  FROM near JOIN days b ON b.location = near.location AND b.date = d0 JOIN days a ON a.location = near.location AND a.date = d1)
SELECT location, date, CAST(readings AS BIGINT) AS readings, rain_mm, is_filled,
       avg(rain_mm) OVER (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS avg_7_days
FROM filled
