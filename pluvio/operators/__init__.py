"""DataFrame operators: cleaning, analytics, profiling, time series, features,
models, evaluation and scoring."""
