-- uses: clean
, k AS (SELECT year(date) * 12 + month(date) AS mk, rainfall_mm FROM clean)
SELECT CAST(mk - (SELECT min(mk) FROM k) AS INTEGER) AS month_index, avg(rainfall_mm) AS avg_rain
FROM k GROUP BY 1 ORDER BY 1
