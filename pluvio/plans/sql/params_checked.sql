-- Exported linear models with the first failing check of each.
SELECT *,
       CASE WHEN len(coefficients) <> 7 OR len(scaler_mean) <> 7 OR len(scaler_std) <> 7
                 OR len(list_filter(coefficients, lambda v: v IS NULL)) > 0
                 OR len(list_filter(scaler_mean, lambda v: v IS NULL)) > 0 THEN 'length'
            WHEN feature_names IS DISTINCT FROM ['temperature_c', 'humidity_pct', 'wind_speed_kmh', 'pressure_hpa',
                                                 'day', 'month', 'year'] THEN 'names'
            WHEN len(list_filter(scaler_std, lambda v: v IS NULL OR v <= 0)) > 0 THEN 'zero_std' END AS problem
FROM model_params
