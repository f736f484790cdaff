"""Readers and writers: the Parquet tables, CSV files, model parameters,
metrics and fitted pipelines."""

from pluvio.sources.tables import (
    read_fixed_observations,
    read_forecast_requests,
    read_model_params,
    read_observations,
    table_path,
)

__all__ = [
    "read_fixed_observations",
    "read_forecast_requests",
    "read_model_params",
    "read_observations",
    "table_path",
]
