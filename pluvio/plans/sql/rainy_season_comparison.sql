-- uses: clean
, r AS (SELECT location, rainfall_mm,
               CASE lower(location) WHEN 'hue' THEN month BETWEEN 9 AND 12
                                    WHEN 'danang' THEN month BETWEEN 9 AND 12
                                    WHEN 'hcmc' THEN month BETWEEN 5 AND 10
                                    WHEN 'hanoi' THEN month BETWEEN 5 AND 9 END AS inside
        FROM clean WHERE lower(location) IN ('hue', 'danang', 'hcmc', 'hanoi')),
s AS (SELECT location, avg(rainfall_mm) FILTER (WHERE inside) AS in_season_avg,
             avg(rainfall_mm) FILTER (WHERE NOT inside) AS off_season_avg
      FROM r GROUP BY location)
SELECT location, in_season_avg, off_season_avg,
       CASE WHEN off_season_avg <> 0 THEN in_season_avg / off_season_avg END AS ratio
FROM s
