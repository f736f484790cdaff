-- uses: places
SELECT location, CAST(n_rows AS BIGINT) AS n_rows,
       first_value(location) OVER (PARTITION BY place ORDER BY n_rows DESC, location) AS canonical
FROM places
