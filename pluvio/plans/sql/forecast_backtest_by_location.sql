-- uses: clean, params
, s AS (
  SELECT p.model_version, location, rainfall_mm AS y,
         greatest(0.0, p.intercept
           + p.coefficients[1] * (temperature_c - p.scaler_mean[1]) / p.scaler_std[1]
           + p.coefficients[2] * (humidity_pct - p.scaler_mean[2]) / p.scaler_std[2]
           + p.coefficients[3] * (wind_speed_kmh - p.scaler_mean[3]) / p.scaler_std[3]
           + p.coefficients[4] * (pressure_hpa - p.scaler_mean[4]) / p.scaler_std[4]
           + p.coefficients[5] * (day(date) - p.scaler_mean[5]) / p.scaler_std[5]
           + p.coefficients[6] * (month(date) - p.scaler_mean[6]) / p.scaler_std[6]
           + p.coefficients[7] * (year(date) - p.scaler_mean[7]) / p.scaler_std[7]) AS pred
  FROM clean CROSS JOIN (SELECT * FROM params WHERE problem IS NULL) p)
SELECT model_version, location, CAST(count(*) AS BIGINT) AS n, avg((y - pred) * (y - pred)) AS mse,
       sqrt(avg((y - pred) * (y - pred))) AS rmse, avg(abs(y - pred)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - pred) * (y - pred)) / (var_pop(y) * count(*)) END AS r2
FROM s GROUP BY model_version, location
