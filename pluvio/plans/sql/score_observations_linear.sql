-- uses: clean, params
, p AS (SELECT * FROM params WHERE model_version = 'v3' AND problem IS NULL)
SELECT date, location, rainfall_mm, temperature_c, humidity_pct, wind_speed_kmh, pressure_hpa, rain_category, month,
       greatest(0.0, p.intercept
         + p.coefficients[1] * (temperature_c - p.scaler_mean[1]) / p.scaler_std[1]
         + p.coefficients[2] * (humidity_pct - p.scaler_mean[2]) / p.scaler_std[2]
         + p.coefficients[3] * (wind_speed_kmh - p.scaler_mean[3]) / p.scaler_std[3]
         + p.coefficients[4] * (pressure_hpa - p.scaler_mean[4]) / p.scaler_std[4]
         + p.coefficients[5] * (day(date) - p.scaler_mean[5]) / p.scaler_std[5]
         + p.coefficients[6] * (month(date) - p.scaler_mean[6]) / p.scaler_std[6]
         + p.coefficients[7] * (year(date) - p.scaler_mean[7]) / p.scaler_std[7]) AS prediction
FROM clean CROSS JOIN p
