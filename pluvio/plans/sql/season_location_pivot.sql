-- uses: clean
SELECT location,
       avg(rainfall_mm) FILTER (WHERE season = 'spring') AS spring,
       avg(rainfall_mm) FILTER (WHERE season = 'summer') AS summer,
       avg(rainfall_mm) FILTER (WHERE season = 'autumn') AS autumn,
       avg(rainfall_mm) FILTER (WHERE season = 'winter') AS winter
FROM clean GROUP BY location
