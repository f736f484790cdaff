WITH v AS (SELECT *, row_number() OVER (ORDER BY trained_at, model_version) AS k FROM model_params),
e AS (
  SELECT k, 'coefficient' AS parameter, feature_names[i] AS feature, coefficients[i] AS value, i FROM v, range(1, 100) r(i) WHERE i <= len(feature_names)
  UNION ALL SELECT k, 'scaler_mean', feature_names[i], scaler_mean[i], i FROM v, range(1, 100) r(i) WHERE i <= len(feature_names)
  UNION ALL SELECT k, 'scaler_std', feature_names[i], scaler_std[i], i FROM v, range(1, 100) r(i) WHERE i <= len(feature_names)
  UNION ALL SELECT k, 'intercept', 'intercept', intercept, 1 FROM v),
u AS (SELECT DISTINCT ON (k, parameter, feature) * FROM e WHERE feature IS NOT NULL ORDER BY k, parameter, feature, i),
pairs AS (SELECT DISTINCT b.k, parameter, feature FROM u JOIN v b ON u.k IN (b.k, b.k - 1) WHERE b.k > 1)
SELECT n.model_version, o.model_version AS prev_version, p.parameter, p.feature, x.value AS prev_value, y.value,
       y.value - x.value AS change
FROM pairs p JOIN v n ON n.k = p.k JOIN v o ON o.k = p.k - 1
LEFT JOIN u x ON x.k = p.k - 1 AND x.parameter = p.parameter AND x.feature = p.feature
LEFT JOIN u y ON y.k = p.k AND y.parameter = p.parameter AND y.feature = p.feature
