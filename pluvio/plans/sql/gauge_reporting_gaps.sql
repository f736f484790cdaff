-- uses: clean
, d AS (SELECT DISTINCT location, date FROM clean),
n AS (SELECT location, date, lead(date) OVER (PARTITION BY location ORDER BY date) AS next_date FROM d)
SELECT location, CAST(date + 1 AS DATE) AS gap_start, CAST(next_date - 1 AS DATE) AS gap_end,
       CAST(date_diff('day', date, next_date) - 1 AS INTEGER) AS gap_days
FROM n WHERE date_diff('day', date, next_date) - 1 >= 7
