-- uses: clean, redelivered
SELECT *, 'original' AS source FROM clean
WHERE NOT EXISTS (SELECT 1 FROM redelivered r WHERE r.location = clean.location AND r.date = clean.date)
UNION ALL
SELECT *, CAST(month(date) AS INTEGER),
       CASE WHEN month(date) IN (3, 4, 5) THEN 'spring' WHEN month(date) IN (6, 7, 8) THEN 'summer'
            WHEN month(date) IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END, 'fixed'
FROM redelivered
