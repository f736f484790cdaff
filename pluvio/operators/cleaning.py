"""From raw text readings to the clean observation table.

The job converts every value, drops incomplete rows, applies the range rule and
keeps one row per distinct combination of clean values. Conversion, the null
check and the range rule are narrow (no shuffle); only the final distinct
shuffles, hashed on all columns, with map-side partial de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.parsing import PLAIN_NUMBER, normalize_text, parse_iso_date, parse_number
from pluvio.functions.weather import season
from pluvio.schema import CLEAN_COLUMNS, CLEAN_KEY, MEASURES, RANGES, RAW_COLUMNS

MISSING = "missing"
OUT_OF_RANGE = "out_of_range"
DUPLICATE = "duplicate"


def converted_columns() -> list[Column]:
    """Typed clean columns computed from the raw text columns."""
    d = parse_iso_date("date")
    cols = [d.alias("date"), normalize_text("location").alias("location")]
    cols += [parse_number(c).alias(c) for c in MEASURES]
    cols.append(normalize_text("rain_category").alias("rain_category"))
    return cols


def typed_once(raw: DataFrame, keep=(), prefix: str = "") -> DataFrame:
    """``keep`` columns and the typed clean values, each parsed once per row.

    The typed values pass through a one-row generator: filters then read them
    instead of Catalyst inlining the text parsing into every condition that
    mentions a column (which parsed each value several times). They are computed
    in the projection below it, which Spark compiles, whereas it would interpret
    them inside the generator.
    """
    typed = F.struct(*[c.alias(prefix + n) for c, n in zip(converted_columns(), CLEAN_KEY)])
    return raw.select(*keep, typed.alias("_typed")).select(*keep, F.inline(F.array("_typed")))


def convert_observations(raw: DataFrame) -> DataFrame:
    """Typed readings with month and season, one row per raw row (no filter yet)."""
    typed = typed_once(raw)
    return typed.withColumns({"month": F.month("date"), "season": season("month")})


def range_condition(rules=RANGES, prefix: str = "") -> Column:
    """True when every ruled measure lies in its valid range."""
    cond = F.lit(True)
    for col, low, low_incl, high, high_incl in rules:
        c = F.col(prefix + col)
        if low is not None:
            cond = cond & ((c >= low) if low_incl else (c > low))
        if high is not None:
            cond = cond & ((c <= high) if high_incl else (c < high))
    return cond


def complete_condition(cols=CLEAN_COLUMNS, prefix: str = "") -> Column:
    """True when no listed column is null, nor NaN for a measure."""
    cond = F.lit(True)
    for c in cols:
        value = F.col(prefix + c)
        cond = cond & value.isNotNull()
        if c in MEASURES:
            cond = cond & ~F.isnan(value)
    return cond


def judge_observations(raw: DataFrame, extra=()) -> DataFrame:
    """Raw columns, their clean conversion (prefixed ``clean_``) and ``reason``.

    ``reason`` is ``missing`` when some clean column is null, else
    ``out_of_range`` when the range rule fails, else null (the row is clean,
    though it may still repeat another).
    """
    raw_cols = [c for c in RAW_COLUMNS if c in raw.columns] + list(extra)
    conv = typed_once(raw, raw_cols, prefix="clean_")
    conv = conv.withColumn("clean_month", F.month("clean_date")).withColumn("clean_season", season("clean_month"))
    complete = complete_condition(CLEAN_COLUMNS, prefix="clean_")
    in_range = range_condition(RANGES, prefix="clean_")
    return conv.withColumn("reason", F.when(~complete, MISSING).when(~in_range, OUT_OF_RANGE))


def clean_observations(raw: DataFrame) -> DataFrame:
    """The clean observation table: typed, normalised, complete, in range, distinct.

    Columns: date, location, the five measures, rain_category, month, season.
    Month and season depend on the date only, so they are derived after the
    distinct, which shuffles just the eight stored values.
    """
    typed = typed_once(raw)
    kept = typed.where(complete_condition(CLEAN_KEY) & range_condition()).distinct()
    return kept.withColumns({"month": F.month("date"), "season": season(F.month("date"))})


def clean_audit_counts(raw: DataFrame) -> DataFrame:
    """Rows in, rows each cleaning step removes and rows out, as one row.

    One scan and one aggregation: incomplete and out-of-range rows are counted by
    their reason, clean rows are grouped by their values (partially aggregated
    on the map side) so that repeats are counted without collecting any group.
    """
    judged = judge_observations(raw)
    ok = F.col("reason").isNull()
    keyed = judged.select(
        "reason",
        *[F.when(ok, F.col(f"clean_{c}")).alias(c) for c in CLEAN_KEY],
    )
    groups = keyed.groupBy("reason", *CLEAN_KEY).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_in"),
        F.coalesce(F.sum(F.when(F.col("reason") == MISSING, F.col("n"))), F.lit(0)).cast("long").alias("removed_missing"),
        F.coalesce(F.sum(F.when(F.col("reason") == OUT_OF_RANGE, F.col("n"))), F.lit(0)).cast("long").alias("removed_out_of_range"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("n") - 1)), F.lit(0)).cast("long").alias("removed_duplicates"),
        F.count_if(F.col("reason").isNull()).cast("long").alias("rows_out"),
    )


def number_rows(raw: DataFrame) -> DataFrame:
    """Adds ``_row_id``, a scan position: stable across recomputation of the scan."""
    return raw.withColumn("_row_id", F.monotonically_increasing_id())


def rejected_observations(raw: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """Every raw row that does not reach the clean table as itself, with the
    first reason: missing, out_of_range or duplicate.

    Among raw rows with equal clean values one is kept: the one with the smallest
    scan position (numbered at the scan, before any shuffle, so both uses of the
    numbering see the same values). The keepers come from an aggregation (map-side combined, so a
    huge group of copies costs one row per task), and the other rows find theirs
    through an equi-join on the clean values, which adaptive execution splits
    when one group is hot. ``judged`` may pass the judged rows (numbered with
    ``number_rows`` before judging) when the caller keeps them materialised.
    """
    if judged is None:
        judged = judge_observations(number_rows(raw), extra=["_row_id"])
    raw_cols = [c for c in RAW_COLUMNS if c in raw.columns]
    rejected = judged.where(F.col("reason").isNotNull()).select(*raw_cols, "reason")
    clean = judged.where(F.col("reason").isNull())
    keys = [f"clean_{c}" for c in CLEAN_KEY]
    keepers = clean.groupBy(*keys).agg(F.min("_row_id").alias("_keeper"))
    dups = (
        clean.join(keepers, on=keys, how="inner")
        .where(F.col("_row_id") != F.col("_keeper"))
        .select(*raw_cols, F.lit(DUPLICATE).alias("reason"))
    )
    return rejected.unionByName(dups)


def unusual_measure_texts(raw: DataFrame) -> DataFrame:
    """Measure texts other than plain decimal numbers: how often each occurs in its column,
    and whether cleaning reads it as a number all the same.

    Texts are trimmed; nulls and empty texts are left out.
    """
    texts = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.trim(c).alias("value")) for c in MEASURES])).alias("t")).select("t.*")
    counted = texts.where((F.col("value") != "") & ~F.col("value").rlike(PLAIN_NUMBER)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counted.withColumn("is_number", parse_number("value").isNotNull())


def rejection_summary(raw: DataFrame) -> DataFrame:
    """Per location (as cleaned; null when it does not convert) and reason: raw rows
    that cleaning rejects, to point at gauges or observers that send bad data.

    Counted without picking keepers: a group of equal clean rows of n raw rows
    adds n - 1 duplicates, so one aggregation over the judged rows suffices.
    """
    judged = judge_observations(raw)
    ok = F.col("reason").isNull()
    groups = judged.groupBy(
        "reason", F.col("clean_location").alias("location"),
        *[F.when(ok, F.col(f"clean_{c}")).alias(f"_k_{c}") for c in CLEAN_KEY if c != "location"],
    ).agg(F.count(F.lit(1)).alias("_n"))
    counted = groups.select(
        "location",
        F.coalesce("reason", F.lit(DUPLICATE)).alias("reason"),
        F.when(F.col("reason").isNull(), F.col("_n") - 1).otherwise(F.col("_n")).alias("_n"),
    )
    summary = counted.groupBy("location", "reason").agg(F.sum("_n").cast("long").alias("rows"))
    return summary.where(F.col("rows") > 0)
