-- uses: params
, r AS (SELECT DISTINCT ON (request_id) * FROM forecast_requests ORDER BY request_id),
x AS (
  SELECT request_id, model_version, location,
         CASE WHEN regexp_full_match(temperature_c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(temperature_c, E' \t\n\r\f') AS DOUBLE) END AS t,
         CASE WHEN regexp_full_match(humidity_pct, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(humidity_pct, E' \t\n\r\f') AS DOUBLE) END AS h,
         CASE WHEN regexp_full_match(wind_speed_kmh, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(wind_speed_kmh, E' \t\n\r\f') AS DOUBLE) END AS w,
         CASE WHEN regexp_full_match(pressure_hpa, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(pressure_hpa, E' \t\n\r\f') AS DOUBLE) END AS pr,
         CASE WHEN regexp_full_match(day, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(day, E' \t\n\r\f') AS INTEGER) END AS d,
         CASE WHEN regexp_full_match(month, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(month, E' \t\n\r\f') AS INTEGER) END AS m,
         CASE WHEN regexp_full_match(year, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(year, E' \t\n\r\f') AS INTEGER) END AS yr
  FROM r),
j AS (
  SELECT x.*, p.model_version AS known, p.problem,
         greatest(0.0, p.intercept
           + p.coefficients[1] * (t - p.scaler_mean[1]) / p.scaler_std[1]
           + p.coefficients[2] * (h - p.scaler_mean[2]) / p.scaler_std[2]
           + p.coefficients[3] * (w - p.scaler_mean[3]) / p.scaler_std[3]
           + p.coefficients[4] * (pr - p.scaler_mean[4]) / p.scaler_std[4]
           + p.coefficients[5] * (d - p.scaler_mean[5]) / p.scaler_std[5]
           + p.coefficients[6] * (m - p.scaler_mean[6]) / p.scaler_std[6]
           + p.coefficients[7] * (yr - p.scaler_mean[7]) / p.scaler_std[7]) AS score,
         CASE WHEN p.model_version IS NULL THEN 'unknown_model'
              WHEN p.problem IS NOT NULL THEN 'invalid_model'
              WHEN t IS NULL OR NOT isfinite(t) OR h IS NULL OR NOT isfinite(h) OR w IS NULL OR NOT isfinite(w)
                   OR pr IS NULL OR NOT isfinite(pr) OR d IS NULL OR m IS NULL OR yr IS NULL THEN 'bad_input' END AS error
  FROM x LEFT JOIN params p ON x.model_version = p.model_version),
f AS (SELECT *, CASE WHEN error IS NULL THEN CAST(round(CAST(score AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS forecast_mm
      FROM j)
SELECT request_id, model_version, location, forecast_mm,
       CASE WHEN forecast_mm >= 50 THEN 'heavy' WHEN forecast_mm >= 20 THEN 'moderate'
            WHEN forecast_mm >= 5 THEN 'light' WHEN forecast_mm IS NOT NULL THEN 'little' END AS level,
       error
FROM f
