-- uses: clean
SELECT rain_category,
       CASE WHEN rainfall_mm = 0 THEN 'No Rain' WHEN rainfall_mm < 10 THEN 'Light Rain'
            WHEN rainfall_mm < 30 THEN 'Moderate Rain' ELSE 'Heavy Rain' END AS rain_level,
       CAST(count(*) AS BIGINT) AS n
FROM clean GROUP BY 1, 2
