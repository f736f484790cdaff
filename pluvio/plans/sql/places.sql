-- Every normalised location of the three tables with its rows and a key that ignores case, white space and diacritics.
SELECT location, count(*) AS n_rows,
       CASE WHEN key = 'tp.hcm' THEN 'hcmc' ELSE key END AS place
FROM (
  SELECT location, replace(lower(strip_accents(regexp_replace(location, '[\s\x{A0}\x{3000}]+', '', 'g'))), 'đ', 'd') AS key
  FROM (SELECT nullif(array_to_string(list_transform(string_split(trim(location, ' '), ' '),
                      lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS location
        FROM (SELECT location FROM observations UNION ALL SELECT location FROM fixed_observations
              UNION ALL SELECT location FROM forecast_requests))
  WHERE location IS NOT NULL)
GROUP BY ALL
