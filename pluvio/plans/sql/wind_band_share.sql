-- uses: clean
, bands(wind_band, ord) AS (VALUES ('0–10 km/h', 0), ('10–20 km/h', 1), ('20–30 km/h', 2), ('>30 km/h', 3)),
b AS (SELECT CASE WHEN wind_speed_kmh >= 0 AND wind_speed_kmh <= 10 THEN '0–10 km/h'
                  WHEN wind_speed_kmh > 10 AND wind_speed_kmh <= 20 THEN '10–20 km/h'
                  WHEN wind_speed_kmh > 20 AND wind_speed_kmh <= 30 THEN '20–30 km/h'
                  WHEN wind_speed_kmh > 30 AND wind_speed_kmh <= 100 THEN '>30 km/h' END AS wind_band
      FROM clean),
c AS (SELECT wind_band, count(*) AS n FROM b WHERE wind_band IS NOT NULL GROUP BY wind_band),
j AS (SELECT bands.wind_band, bands.ord, coalesce(c.n, 0) AS n FROM bands LEFT JOIN c USING (wind_band))
SELECT wind_band, CAST(n AS BIGINT) AS count,
       CASE WHEN (SELECT sum(n) FROM j) > 0
            THEN CAST(round(CAST(n * 100.0 / (SELECT sum(n) FROM j) AS DECIMAL(38, 10)), 1) AS DOUBLE)
            ELSE 0.0 END AS pct
FROM j ORDER BY count DESC, ord
