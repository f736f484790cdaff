"""Cleaning rules on rows built here, and the cleaning of the odd table set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pluvio.operators.cleaning import clean_audit_counts, clean_observations, rejected_observations, typed_once
from pluvio.plans.cleaning import clean_csv
from pluvio.schema import RAW_SCHEMA
from pluvio.sources.files import read_clean_csv, write_csv
from pluvio.sources.tables import read_observations

T0 = dt.datetime(2021, 3, 5, 10, 0, 0)


def raw_rows(spark, rows):
    """Raw rows from (date, location, rain, temp, humidity, wind, pressure, category) tuples."""
    return spark.createDataFrame([(*r, T0) for r in rows], RAW_SCHEMA)


# Made-up readings for the tests; variants below corrupt or pad single fields.
GOOD = ("2021-03-04", "Hanoi", "5.0", "25.0", "80.0", "10.0", "1010.0", "light")


def test_range_rule(spark):
    rows = [
        GOOD,
        GOOD[:6] + ("950.0", "light"),     # pressure at the lower bound: dropped
        GOOD[:6] + ("1050.0", "light"),    # pressure at the upper bound: dropped
        GOOD[:5] + ("60.0",) + GOOD[6:],   # wind 60: dropped
        GOOD[:2] + ("-0.1",) + GOOD[3:],   # negative rain: dropped
        GOOD[:2] + ("200.1",) + GOOD[3:],  # above 200: dropped
        GOOD[:2] + ("200",) + GOOD[3:],    # 200 kept
        GOOD[:2] + ("0",) + GOOD[3:],      # 0 kept
        GOOD[:5] + ("-1",) + GOOD[6:],     # negative wind kept
        GOOD[:4] + ("150",) + GOOD[5:],    # humidity 150 kept
    ]
    clean = clean_observations(raw_rows(spark, rows))
    assert clean.count() == 5


def test_case_and_padding_collapse(spark):
    rows = [GOOD, ("2021-03-04", "  hANOI ", "5.0", " 25.0", "80.0", "10.0", "1010.0", "LIGHT ")]
    assert clean_observations(raw_rows(spark, rows)).count() == 1


def test_null_category_is_missing(spark):
    rows = [GOOD[:7] + (None,)]
    assert clean_observations(raw_rows(spark, rows)).count() == 0


def test_audit_counts_first_reason(spark):
    rows = [
        GOOD, GOOD, GOOD,                               # two repeats
        GOOD[:2] + (None,) + GOOD[3:6] + ("950",) + GOOD[7:],  # incomplete and out of range: missing
        GOOD[:2] + ("250",) + GOOD[3:],                  # out of range
    ]
    audit = clean_audit_counts(raw_rows(spark, rows)).first().asDict()
    assert audit == {"rows_in": 5, "removed_missing": 1, "removed_out_of_range": 1, "removed_duplicates": 2,
                     "rows_out": 1}
    reasons = {r["reason"]: r["count"] for r in rejected_observations(raw_rows(spark, rows)).groupBy("reason").count().collect()}
    assert reasons == {"missing": 1, "out_of_range": 1, "duplicate": 2}


def test_audit_adds_up_on_odd_tables(spark, odd_dir):
    raw = read_observations(spark, odd_dir)
    audit = clean_audit_counts(raw).first()
    assert audit["rows_in"] == raw.count()
    assert audit["rows_out"] == clean_observations(raw).count()
    assert audit["rows_in"] == (audit["removed_missing"] + audit["removed_out_of_range"]
                                + audit["removed_duplicates"] + audit["rows_out"])
    rejected = rejected_observations(raw)
    counts = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert counts == {"missing": audit["removed_missing"], "out_of_range": audit["removed_out_of_range"],
                      "duplicate": audit["removed_duplicates"]}


def test_clean_schema(spark, small_dir):
    clean = clean_observations(read_observations(spark, small_dir))
    assert [f.dataType.simpleString() for f in clean.schema.fields] == [
        "date", "string", "double", "double", "double", "double", "double", "string", "int", "string"]
    assert clean.where(F.col("season").isNull()).count() == 0


def test_clean_job_reports_its_step_counts(spark, small_dir):
    from pluvio.plans import cleaning as plans
    from pluvio.plans.inputs import AUDIT, CLEAN_TABLES, latest_version

    table = plans.clean_observations_query(spark, small_dir)
    path = latest_version(spark, small_dir, CLEAN_TABLES, AUDIT)
    audit = spark.read.json(f"{path}/{AUDIT}").first().asDict()
    want = plans.cleaning_audit_query(spark, small_dir).first().asDict()
    assert audit == want
    assert table.count() == want["rows_out"]


def test_csv_files_keep_every_character(spark, tmp_path):
    # Made-up names with everything that CSV could garble.
    names = ["A,b", 'Say "hi"', "Back\\slash\\", "Tab\there", "Two\nlines", "Crlf\r\nline", "Đà Nẵng", "\tedge\t", '"', "#x", "O'neil"]
    rows = [("2021-03-04", n, "5.1234567890123", "1e-7", "80", "10", "1010", "light") for n in names]
    raw = raw_rows(spark, [*rows, rows[0], GOOD[:1] + (None,) + GOOD[2:], GOOD[:1] + ("",) + GOOD[2:]])
    shuffled = raw.select(*reversed(raw.columns), F.lit("x").alias("station")).withColumnsRenamed({"date": " Date ", "location": "LOCATION"})
    write_csv(shuffled, str(tmp_path / "delivery"))
    counts = clean_csv(spark, str(tmp_path / "delivery"), str(tmp_path / "clean"))
    got = read_clean_csv(spark, str(tmp_path / "clean"))
    want = clean_observations(raw)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert sorted(got.collect()) == sorted(want.collect()) and got.count() == len(names)
    assert counts == {"rows_in": 14, "removed_missing": 2, "removed_out_of_range": 0, "removed_duplicates": 1, "rows_out": 11}


def test_csv_files_are_read_by_their_own_headers(spark, tmp_path):
    delivery, clean = str(tmp_path / "delivery"), str(tmp_path / "clean")
    first = raw_rows(spark, [GOOD, ("2021-03-05", "Hue", "3", "21", "70", "4", "1011", "light")])
    second = raw_rows(spark, [("2021-03-06", "Vinh", "4", "22", "71", "5", "1012", "light")])
    write_csv(first, f"{delivery}/a")
    write_csv(second.select(F.lit("x").alias("station"), *reversed(second.columns)).withColumnRenamed("date", "DATE "), f"{delivery}/b")
    clean_csv(spark, f"{delivery}/*", clean)
    want = clean_observations(first.unionByName(second))
    assert sorted(read_clean_csv(spark, clean).collect()) == sorted(want.collect()) and want.count() == 3
    clean_csv(spark, f"{delivery}/b", clean)
    assert [r["location"] for r in read_clean_csv(spark, clean).collect()] == ["Vinh"]


def test_csv_tables_are_written_in_files_of_bounded_size(spark, tmp_path):
    write_csv(spark.range(600_000).coalesce(1), str(tmp_path / "rows"))
    assert len(list((tmp_path / "rows").glob("part-*.csv"))) == 2


def test_values_are_parsed_below_the_generator_and_once(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString().splitlines()

    converted = plan(typed_once(raw))
    assert not any("RLIKE" in line for line in converted if "Generate" in line)
    filtered = plan(typed_once(raw).where("rainfall_mm > 3 and pressure_hpa > 950"))
    assert sum(line.count("RLIKE") for line in filtered) == sum(line.count("RLIKE") for line in converted) > 0
