-- Columns of the raw observation table as Spark names their types, with the table's size.
SELECT c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type,
       CAST((SELECT count(*) FROM observations) AS BIGINT) AS row_count, CAST(9 AS INTEGER) AS column_count
FROM (VALUES ('date', 1, 'string'), ('location', 2, 'string'), ('rainfall_mm', 3, 'string'),
             ('temperature_c', 4, 'string'), ('humidity_pct', 5, 'string'), ('wind_speed_kmh', 6, 'string'),
             ('pressure_hpa', 7, 'string'), ('rain_category', 8, 'string'), ('received_at', 9, 'timestamp'))
     c(column_name, position, data_type)
