"""Profiles of a table: shape, missing values, summaries, quantiles,
correlations and box-plot figures.

Column-wise statistics unpivot the numeric columns into (column_name, value)
rows and aggregate once per column, so adding columns adds groups, not scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from pluvio.functions.weather import exact_ratio
from pluvio.schema import MEASURES
from pluvio.session import checkpoint_dir
from pluvio.sources.staging import staged

PROFILE_COLUMNS = MEASURES + ("month",)


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, simple type name, and the
    table's row and column counts."""
    spark = df.sparkSession
    fields = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    columns = spark.createDataFrame(fields, "column_name string, position int, data_type string")
    rows = df.agg(F.count(F.lit(1)).alias("row_count"))
    out = columns.crossJoin(F.broadcast(rows))
    return out.withColumn("column_count", F.lit(len(fields)).cast("int"))


def missing_report(df: DataFrame, blank_is_missing: bool = True) -> DataFrame:
    """Per column with missing values: count and share of all rows (2 places).

    Missing means null, or, unless told otherwise, text that is empty once spaces are
    trimmed. One aggregate pass counts every column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = []
    for name, dtype in types.items():
        c = F.col(name)
        missing = c.isNull() | (F.trim(c) == "") if blank_is_missing and isinstance(dtype, StringType) else c.isNull()
        counts.append(F.count_if(missing).alias(name))
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    long = totals.unpivot("_rows", list(types), "column_name", "missing_count")
    return long.where(F.col("missing_count") > 0).select(
        "column_name",
        F.col("missing_count").cast("long").alias("missing_count"),
        exact_ratio("missing_count", "_rows", 2, scale=100).alias("missing_pct"),
    )


def describe_column(df: DataFrame, col: str = "rainfall_mm") -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum as typed numbers."""
    c = F.col(col)
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    )


def distribution_stats(df: DataFrame, col: str = "rainfall_mm", accuracy: int = 100_000) -> DataFrame:
    """Extremes, mean, spread and approximate quartiles of one column.

    Quartiles come from a mergeable quantile sketch whose rank error is at
    most n / ``accuracy``.
    """
    c = F.col(col)
    q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
    out = df.agg(
        F.max(c).alias("max_rain"),
        F.min(c).alias("min_rain"),
        F.avg(c).alias("mean_rain"),
        F.stddev_samp(c).alias("std_rain"),
        F.var_samp(c).alias("var_rain"),
        q.alias("_q"),
    )
    return out.select(
        "max_rain", "min_rain", "mean_rain", "std_rain", "var_rain",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )


def numeric_long(df: DataFrame, cols=None) -> DataFrame:
    """(column_name, value) rows for the numeric columns, nulls dropped."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    cols = list(cols)
    typed = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    long = typed.unpivot([], cols, "column_name", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def value_counts(long: DataFrame) -> DataFrame:
    """(column_name, value, n): how often each value occurs in each column."""
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(counts: DataFrame, shares=(0.25, 0.5, 0.75)) -> DataFrame:
    """(column_name, q): interpolated quantiles from ``value_counts`` rows, one per share.

    The quantile at p lies at position p * (n - 1) among a column's sorted values.
    The counts are range-partitioned by column and value. Each partition's rows are
    summed into an offset, so that every value knows the positions it fills, and only
    the values at the wanted positions are kept. However many different values a column has,
    no task holds more than its part of them; only one sum per column and partition is
    gathered.
    """
    spark = counts.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        counts.repartitionByRange(parts, "column_name", "value")
        .withColumn("_part", F.spark_partition_id()).checkpoint())
    sums = placed.groupBy("column_name", "_part").agg(F.sum("n").alias("_in_part"))
    earlier = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumns({
        "_start": F.coalesce(F.sum("_in_part").over(earlier), F.lit(0)),
        "_total": F.sum("_in_part").over(Window.partitionBy("column_name"))})
    wanted = starts.select("*", F.posexplode(F.array(*[F.lit(float(p)) for p in shares])).alias("_i", "_share")).withColumn(
        "_at", F.col("_share") * (F.col("_total") - 1))
    # A partition is read again only for the positions that fall into it.
    floor, above = F.floor("_at"), F.ceil("_at")
    inside = wanted.where((above >= F.col("_start")) & (floor < F.col("_start") + F.col("_in_part")))
    within = Window.partitionBy("column_name", "_part").orderBy("value")
    filled = placed.withColumn("_upto", F.sum("n").over(within))
    last = F.col("_start") + F.col("_upto")
    first = last - F.col("n")
    hits = filled.join(F.broadcast(inside), ["column_name", "_part"]).where((above >= first) & (floor < last))
    # Of the two neighbours, a value may be the lower, the upper, or both.
    lower = F.max(F.when((floor >= first) & (floor < last), F.col("value")))
    upper = F.max(F.when((above >= first) & (above < last), F.col("value")))
    found = hits.groupBy("column_name", "_i", "_at").agg(lower.alias("_lower"), upper.alias("_upper"))
    quantile = F.col("_lower") + (F.col("_upper") - F.col("_lower")) * (F.col("_at") - F.floor("_at"))
    ordered = F.array_sort(F.collect_list(F.struct("_i", quantile.alias("q"))))
    return found.groupBy("column_name").agg(F.transform(ordered, lambda x: x["q"]).alias("_q"))


def numeric_profile(df: DataFrame, cols=PROFILE_COLUMNS) -> DataFrame:
    """Per numeric column: min, max, mean, median, mode (smallest on ties),
    exact interpolated quartiles, iqr, sample variance and deviation.

    Rows are first counted by value; the mode is the greatest of these counts and the
    quartiles are found by rank among them, so no buffer grows with the different values.
    """
    long = numeric_long(df, cols)
    v = F.col("value")
    counts = staged(value_counts(long), "value-counts")
    modes = counts.groupBy("column_name").agg(F.max_by(v, F.struct("n", -v)).alias("mode"))
    moments = long.groupBy("column_name").agg(
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.var_samp(v).alias("variance"),
        F.stddev_samp(v).alias("std"),
    )
    stats = moments.join(modes, "column_name").join(exact_quantiles(counts), "column_name")
    return stats.select(
        "column_name", "min", "max", "mean",
        F.col("_q")[1].alias("median"), "mode",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3"),
        (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"),
        "variance", "std",
    )


def approx_numeric_profile(df: DataFrame, cols=PROFILE_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """Per numeric column: exact count, extremes, mean and spread, with
    approximate quartiles from a mergeable sketch (rank error n / ``accuracy``)."""
    long = numeric_long(df, cols)
    v = F.col("value")
    stats = long.groupBy("column_name").agg(
        F.count(v).alias("n"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.var_samp(v).alias("variance"),
        F.stddev_samp(v).alias("std"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return stats.select(
        "column_name", "n", "min", "max", "mean", "variance", "std",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )


def grouped_quantiles(df: DataFrame, key: str = "location", value: str = "rainfall_mm",
                      probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per group: exact row count and approximate percentiles of ``value``."""
    q = F.percentile_approx(value, list(probs), accuracy)
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_obs"), q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return stats.select(key, "n_obs", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def correlation_matrix(df: DataFrame, cols=MEASURES) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, over rows where both
    are present; null (not an error) when either column has no spread.

    One aggregate pass computes the co-moments of every unordered pair.
    """
    cols = list(cols)
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        x, y = F.col(cols[i]), F.col(cols[j])
        aggs += [
            F.regr_sxy(y, x).alias(f"sxy_{i}_{j}"),
            F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
            F.regr_syy(y, x).alias(f"syy_{i}_{j}"),
        ]
    moments = df.agg(*aggs)
    rows = []
    for i, j in pairs:
        sxy, sxx, syy = (F.col(f"{m}_{i}_{j}") for m in ("sxy", "sxx", "syy"))
        if i == j:
            corr = F.when(sxx > 0, F.lit(1.0))
        else:
            corr = F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))
        rows.append(F.struct(F.lit(cols[i]).alias("col_x"), F.lit(cols[j]).alias("col_y"), corr.alias("corr")))
        if i != j:
            rows.append(F.struct(F.lit(cols[j]).alias("col_x"), F.lit(cols[i]).alias("col_y"), corr.alias("corr")))
    return moments.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def boxplot_fences(df: DataFrame, cols=PROFILE_COLUMNS, whis: float = 1.5) -> DataFrame:
    """Per column: exact quartiles and the whisker fences q1 - whis*iqr, q3 + whis*iqr."""
    q = staged(exact_quantiles(value_counts(numeric_long(df, cols))), "box-quartiles")
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    return q.select(
        "column_name", q1.alias("q1"), med.alias("median"), q3.alias("q3"),
        (q1 - F.lit(whis) * (q3 - q1)).alias("_lo"),
        (q3 + F.lit(whis) * (q3 - q1)).alias("_hi"),
    )


def boxplot_stats(df: DataFrame, cols=PROFILE_COLUMNS, whis: float = 1.5) -> DataFrame:
    """Per column: quartiles, whiskers (furthest values within the fences, never
    inside the box) and the number of points beyond the fences.

    The fence table has one row per column, so it is broadcast to the rows.
    """
    long = numeric_long(df, cols)
    fences = boxplot_fences(df, cols, whis)
    v = F.col("value")
    joined = long.join(F.broadcast(fences), "column_name")
    stats = joined.groupBy("column_name", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("_lw"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("_uw"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"),
    )
    return stats.select(
        "column_name", "q1", "median", "q3",
        F.least("_lw", "q1").alias("lower_whisker"),
        F.greatest("_uw", "q3").alias("upper_whisker"),
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def boxplot_outliers(df: DataFrame, cols=PROFILE_COLUMNS, whis: float = 1.5) -> DataFrame:
    """The points a box plot draws beyond its whiskers, as (column_name, value)."""
    long = numeric_long(df, cols)
    fences = boxplot_fences(df, cols, whis)
    v = F.col("value")
    joined = long.join(F.broadcast(fences), "column_name")
    return joined.where((v < F.col("_lo")) | (v > F.col("_hi"))).select("column_name", "value")
