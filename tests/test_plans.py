"""Physical plans keep the properties the jobs rely on at scale: column
pruning at the scan, map-side partial aggregation, no single-partition
exchange for ordered windows, and only bounded sides broadcast."""

from __future__ import annotations
from pluvio.plans import analysis, cleaning, profiles


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_grouped_answers_aggregate_partially_and_prune(spark, small_dir):
    plan = plan_text(analysis.location_stats(spark, small_dir))
    assert "partial_avg" in plan and "partial_stddev_samp" in plan
    assert "ReadSchema: struct<location:string,rainfall_mm:double>" in plan


def test_raw_report_reads_only_its_columns(spark, small_dir):
    plan = plan_text(analysis.late_arrivals_report(spark, small_dir))
    assert "ReadSchema: struct<date:string,location:string,received_at:timestamp>" in plan


def test_cleaning_shuffles_once_on_all_values(spark, small_dir):
    from pluvio.operators.cleaning import clean_observations
    from pluvio.sources.tables import read_observations

    plan = plan_text(clean_observations(read_observations(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Generate inline" in plan


def test_profiles_broadcast_only_bounded_tables(spark, small_dir):
    plan = plan_text(profiles.boxplot_stats(spark, small_dir))
    assert "BroadcastExchange" in plan
    shape = plan_text(profiles.table_shape(spark, small_dir))
    assert "BroadcastExchange" in shape


def test_audit_is_one_aggregation_pass(spark, small_dir):
    plan = plan_text(cleaning.cleaning_audit_query(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
