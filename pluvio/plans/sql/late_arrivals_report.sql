-- uses: typed
, r AS (SELECT location, date, CAST(timezone('UTC', received_at) AS DATE) AS arrived
        FROM typed WHERE location IS NOT NULL AND date IS NOT NULL)
SELECT location, strftime(date, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date_diff('day', date, arrived) >= 3) AS BIGINT) AS late_rows,
       CAST(max(date_diff('day', date, arrived)) AS INTEGER) AS max_delay_days
FROM r GROUP BY 1, 2
