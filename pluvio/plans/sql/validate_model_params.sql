-- uses: params
SELECT model_version, CAST(len(coefficients) AS INTEGER) AS n_coefficients, problem IS NULL AS is_valid, problem
FROM params
