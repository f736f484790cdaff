-- uses: clean
, d AS (SELECT location, date, sum(rainfall_mm) AS day_total FROM clean GROUP BY 1, 2)
SELECT location, date, day_total,
       sum(day_total) OVER (PARTITION BY location, year(date) ORDER BY date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_total
FROM d
