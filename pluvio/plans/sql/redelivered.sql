-- Re-delivered observations, cleaned as the raw ones are.
  SELECT * FROM (
    SELECT DISTINCT date, nullif(array_to_string(list_transform(string_split(trim(location, ' '), ' '),
             lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS location,
           rainfall_mm, temperature_c, humidity_pct, wind_speed_kmh, pressure_hpa,
           nullif(array_to_string(list_transform(string_split(trim(rain_category, ' '), ' '),
             lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS rain_category
    FROM fixed_observations
    WHERE date IS NOT NULL AND isfinite(rainfall_mm) AND isfinite(temperature_c) AND isfinite(humidity_pct)
      AND isfinite(wind_speed_kmh) AND isfinite(pressure_hpa)
      AND pressure_hpa > 950 AND pressure_hpa < 1050 AND wind_speed_kmh < 60 AND rainfall_mm >= 0 AND rainfall_mm <= 200)
  WHERE location IS NOT NULL AND rain_category IS NOT NULL
