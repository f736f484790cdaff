-- uses: clean
, cells AS (SELECT location, strftime(date, '%Y-%m') AS ym, avg(rainfall_mm) AS avg_rainfall FROM clean GROUP BY 1, 2),
places AS (SELECT DISTINCT location FROM cells),
months AS (SELECT DISTINCT ym FROM cells)
SELECT location, list(ym ORDER BY ym) AS months, list(avg_rainfall ORDER BY ym) AS avg_rainfall
FROM places CROSS JOIN months LEFT JOIN cells USING (location, ym)
GROUP BY location
