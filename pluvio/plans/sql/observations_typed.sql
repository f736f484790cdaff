-- Raw observations with every value converted as cleaning converts it (nulls where text does not convert).
  SELECT
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
    nullif(array_to_string(list_transform(string_split(trim(location, ' '), ' '),
           lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS location,
    CASE WHEN regexp_full_match(regexp_replace(rainfall_mm, '^\s+|\s+$', '', 'g'),
              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(CAST(regexp_replace(rainfall_mm, '^\s+|\s+$', '', 'g') AS DOUBLE))
         THEN CAST(regexp_replace(rainfall_mm, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rainfall_mm,
    CASE WHEN regexp_full_match(regexp_replace(temperature_c, '^\s+|\s+$', '', 'g'),
              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(CAST(regexp_replace(temperature_c, '^\s+|\s+$', '', 'g') AS DOUBLE))
         THEN CAST(regexp_replace(temperature_c, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temperature_c,
    CASE WHEN regexp_full_match(regexp_replace(humidity_pct, '^\s+|\s+$', '', 'g'),
              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(CAST(regexp_replace(humidity_pct, '^\s+|\s+$', '', 'g') AS DOUBLE))
         THEN CAST(regexp_replace(humidity_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS humidity_pct,
    CASE WHEN regexp_full_match(regexp_replace(wind_speed_kmh, '^\s+|\s+$', '', 'g'),
              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(CAST(regexp_replace(wind_speed_kmh, '^\s+|\s+$', '', 'g') AS DOUBLE))
         THEN CAST(regexp_replace(wind_speed_kmh, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS wind_speed_kmh,
    CASE WHEN regexp_full_match(regexp_replace(pressure_hpa, '^\s+|\s+$', '', 'g'),
              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(CAST(regexp_replace(pressure_hpa, '^\s+|\s+$', '', 'g') AS DOUBLE))
         THEN CAST(regexp_replace(pressure_hpa, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pressure_hpa,
    nullif(array_to_string(list_transform(string_split(trim(rain_category, ' '), ' '),
           lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS rain_category
    , received_at
  FROM observations
