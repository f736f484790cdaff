-- uses: clean
, c AS (SELECT location, row_number() OVER (ORDER BY count(*) DESC, location COLLATE "binary") - 1 AS code
        FROM clean GROUP BY location),
k AS (SELECT min(year(date) * 12 + month(date)) AS first_month FROM clean)
SELECT clean.date, CAST(year(clean.date) * 12 + month(clean.date) - k.first_month AS INTEGER) AS month_index,
       CAST(c.code AS INTEGER) AS location, rainfall_mm AS rain, temperature_c AS temp, humidity_pct AS humidity,
       wind_speed_kmh AS wind, pressure_hpa AS pressure
FROM clean JOIN c ON clean.location = c.location CROSS JOIN k
