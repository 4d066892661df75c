"""Catalog registration, report jobs and whole-lake runs on small inputs."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from flightlake.operators import rollups
from flightlake.plans import warehouse
from flightlake.plans.jobs import (
    STAGES,
    Lake,
    extract_job,
    lake_refresh_job,
    publish_events,
    read_messages,
    read_raw_zone,
    register_raw_table_job,
    report_job,
)
from flightlake.sources.catalog import (
    column_changes,
    column_types,
    infer_raw_schema,
    key_kinds,
    known_keys,
    refresh_raw_table,
    scan_raw_table,
    scan_table,
)
from flightlake.schemas import EVENT_FIELD_SOURCES

from tests.golden import GOLDEN_DAILY, GOLDEN_MONTHLY, write_golden_csv
from tests.helpers import normalized, spark_rows

CLOCK = dt.datetime(2025, 1, 2, 0, 0, 1, tzinfo=dt.timezone.utc)


def _write_zone(spark, lines, root):
    (spark.createDataFrame(lines, "value string, processing_date string")
     .write.mode("append").partitionBy("processing_date").text(root))


# Made-up raw-zone lines: flags written as text, an unknown field, a NULL date.
EARLY = [
    ('{"flight_date": "2020-04-01", "flight_number": 12, "cancelled": 0.0, "origin_city": "Z\\u00fcrich"}', "2025-01-10"),
    ('{"flight_date": "2020-04-01", "flight_number": "34", "cancelled": "1.0"}', "2025-01-10"),
    ('{"flight_date": null, "cancelled": "yes"}', "2025-01-11"),
]
LATE = [('{"flight_date": "2020-04-02", "cancelled": 1.0, "tail_number": "N123"}', "2025-01-21"),
        ('{"flight_date": "2020-04-02", "cancelled": 0.0, "tail_number": null}', "2025-01-21")]


def test_register_infer_scan_and_refresh(spark, workdir):
    raw = f"{workdir}/raw"
    _write_zone(spark, EARLY, raw)
    schema = {r.col_name: (r.data_type, r.is_partition) for r in infer_raw_schema(spark, raw).collect()}
    assert schema["cancelled"] == ("STRING", False)
    assert schema["processing_date"] == ("DATE", True)
    assert schema["flight_number"] == ("STRING", False)
    name = register_raw_table_job(spark, "flights_db", "t_refresh", raw, database_location=f"{workdir}/db")
    assert spark.table(name).count() == 3
    events = scan_raw_table(spark, name).collect()
    assert sorted((r.flight_number, r.cancelled) for r in events if r.flight_date) == [(12, 0.0), (34, 1.0)]
    assert [r.cancelled for r in events if r.flight_date is None] == [None]
    assert {r.origin_city for r in events} == {"Zürich", None}
    assert {r.processing_date for r in events} == {"2025-01-10", "2025-01-11"}
    assert sorted(map(tuple, scan_table(spark, "flights_db", "t_refresh").collect()), key=repr) == sorted(
        map(tuple, events), key=repr
    )
    _write_zone(spark, LATE, raw)
    for folder, _, files in os.walk(raw):
        for file in files:
            os.utime(f"{folder}/{file}", (0, 0))  # as copied with their old times of change
    refresh_raw_table(spark, name, raw)
    t = spark.table(name)
    assert t.count() == 5 and t.where(F.col("tail_number").isNotNull()).count() == 1


def test_refresh_reads_text_flags_that_landed_after_numbers(spark, workdir):
    raw = f"{workdir}/raw"
    _write_zone(spark, [('{"flight_date": "2020-04-01", "cancelled": 0.0}', "2025-01-10")], raw)
    name = register_raw_table_job(spark, "flights_db", "t_widened", raw, database_location=f"{workdir}/db")
    _write_zone(spark, [('{"flight_date": "2020-04-01", "cancelled": "1.0"}', "2025-01-11"), ('{"cancelled": "NaN"}', "2025-01-11")], raw)
    refresh_raw_table(spark, name, raw)
    assert sorted((r.flight_date or "", r.cancelled) for r in scan_raw_table(spark, name).collect()) == [("", None), ("2020-04-01", 0.0), ("2020-04-01", 1.0)]


def test_keys_that_differ_in_case_are_columns_of_their_own(spark, workdir):
    # Made-up lines: a second spelling of the flag, of the landing day, and a quote in a key.
    lines = [('{"flight_date": "2020-04-01", "cancelled": 1.0, "Cancelled": "no", "it\'s": 5}', "2025-01-10"),
             ('{"flight_date": "2020-04-01", "cancelled": 0, "CANCELLED": true, "Processing_Date": "x"}', "2025-01-11")]
    _write_zone(spark, lines, f"{workdir}/raw")
    found = {r.col_name: r.data_type for r in infer_raw_schema(spark, f"{workdir}/raw").collect()}
    assert (found["cancelled"], found["Cancelled"], found["CANCELLED"]) == ("DOUBLE", "STRING", "BOOLEAN")
    name = register_raw_table_job(spark, "flights_db", "t_case", f"{workdir}/raw", database_location=f"{workdir}/db")
    rows = spark.table(name).orderBy("processing_date").collect()
    assert [(r.cancelled, r.CANCELLED_2, r.Cancelled_3, r["it's"], r.Processing_Date_2) for r in rows] == [
        (1.0, None, "no", 5, None), (0.0, True, None, None, "x")]
    assert [r.vuelos_cancelados for r in report_job(spark, name, f"{workdir}/out").result.collect()] == [1.0]
    register_raw_table_job(spark, "flights_db", "t_case", f"{workdir}/raw")
    assert spark.table(name).count() == 2


def test_known_landing_days_are_not_read_again(spark, workdir):
    raw, known = f"{workdir}/raw", known_keys(f"{workdir}/columns")
    _write_zone(spark, EARLY, raw)
    name = register_raw_table_job(spark, "flights_db", "t_known", raw, database_location=f"{workdir}/db", known=known)
    _write_zone(spark, [*LATE, ('{"flight_date": 5, "tail_number": 1, "Cancelled": null}', "2025-01-22")], raw)
    refresh_raw_table(spark, name, raw, known)
    assert {r.processing_date: r.refresh for r in known.covered(spark).collect()} == {
        "2025-01-10": 1, "2025-01-11": 1, "2025-01-21": 2, "2025-01-22": 2}
    refreshed = spark.table(name).schema
    register_raw_table_job(spark, "flights_db", "t_known", raw)
    assert spark.table(name).schema == refreshed
    changes = {tuple(r) for r in column_changes(known.rows(spark)).where("processing_date > '2025-01-10'").collect()}
    assert changes == {("2025-01-21", "tail_number", None, "STRING"), ("2025-01-22", "Cancelled", None, "STRING")}
    first = {tuple(r)[1:] for r in column_changes(known.rows(spark)).where("processing_date = '2025-01-10'").collect()}
    assert first == {("flight_date", None, "STRING"), ("flight_number", None, "STRING"), ("cancelled", None, "STRING"), ("origin_city", None, "STRING")}


def test_types_widen_over_landing_days(spark):
    lines = [('{"a": 1, "b": null, "c": true, "d": 1}', "1"), ('{"a": 2.0, "b": 3, "c": 1, "d": 12345678901234567890}', "2"), ('{"a": "x", "b": 1e2}', "3"), ("no json", "4")]
    kinds = key_kinds(spark.createDataFrame(lines, "value string, processing_date string"))
    changes = column_changes(kinds).collect()
    assert sorted(map(tuple, changes), key=repr) == sorted([
        ("1", "a", None, "BIGINT"), ("1", "b", None, "STRING"), ("1", "c", None, "BOOLEAN"), ("1", "d", None, "BIGINT"),
        ("2", "a", "BIGINT", "DOUBLE"), ("2", "b", "STRING", "BIGINT"), ("2", "c", "BOOLEAN", "STRING"), ("2", "d", "BIGINT", "DOUBLE"),
        ("3", "a", "DOUBLE", "STRING"), ("3", "b", "BIGINT", "DOUBLE")], key=repr)
    assert {r.col_name: r.data_type for r in column_types(kinds).collect()} == {"a": "STRING", "b": "DOUBLE", "c": "STRING", "d": "DOUBLE"}


def test_lake_refresh_runs_follow_one_another(spark, workdir):
    source = f"{workdir}/source"
    names = [name for name, _ in EVENT_FIELD_SOURCES]
    rows = [tuple({"FL_DATE": f"2020-04-{day:02d}", "CANCELLED": str(day % 2)}.get(n) for n in names) for day in (1, 2, 2, 9)]
    spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).write.option("header", True).csv(source)
    lake = Lake(f"{workdir}/lake")
    first = lake_refresh_job(spark, source, lake, "2020-04-01", "2020-04-07", table="t_runs")
    second = lake_refresh_job(spark, source, lake, "2020-04-08", "2020-04-15", table="t_runs")
    assert [r.stage_rows["landed"] for r in (first, second)] == [3, 1]
    assert [(r.flight_date, r.vuelos_totales) for r in second.daily.result.collect()] == [("2020-04-01", 1), ("2020-04-02", 2), ("2020-04-09", 1)]


def test_extract_job_golden_rows(spark, workdir):
    csv = write_golden_csv(f"{workdir}/in")
    run = extract_job(spark, csv, f"{workdir}/out")
    assert (run.source_rows, run.extracted_rows) == (12, 8)
    back = spark.read.json(f"{workdir}/out").collect()
    assert sorted({r.FL_DATE for r in back}) == ["2020-04-01", "2020-04-02", "2020-04-03", "2020-04-15"]
    assert all("EXTRA" in r.asDict() for r in back)
    # The golden file has no quoted line breaks, so a splittable read agrees.
    split = extract_job(spark, csv, f"{workdir}/out-split", multi_line=False, as_array=True, max_bytes=500)
    assert (split.source_rows, split.extracted_rows) == (12, 8)
    arrays = spark.read.option("multiLine", True).json(f"{workdir}/out-split").collect()
    assert normalized(map(tuple, arrays)) == normalized(map(tuple, back))


def test_lake_refresh_job_reproduces_golden_rollups(spark, workdir):
    csv = write_golden_csv(f"{workdir}/in")
    run = lake_refresh_job(spark, csv, Lake(f"{workdir}/lake"), clock=CLOCK, table="golden_lake")
    assert normalized(spark_rows(run.daily.result)) == normalized(GOLDEN_DAILY)
    assert spark_rows(run.monthly.result) == GOLDEN_MONTHLY
    assert [run.stage_rows[s] for s in STAGES] == [12, 8, 8, 8, 0, 8, 4, 1]
    landed = read_raw_zone(spark, run.lake.raw)
    assert {r.processing_date for r in landed.collect()} == {"2025-01-02"}


def test_report_queries_match_rollups(spark, small_dir):
    flights = spark.read.parquet(f"{small_dir}/landed_flights.parquet")
    expected = normalized(spark_rows(rollups.daily_cancellations(flights)))
    assert normalized(spark_rows(warehouse.daily_report(spark, small_dir))) == expected
    twice = warehouse.daily_report_appended_twice(spark, small_dir)
    assert twice.count() == 2 * len(expected)


def test_publish_events_appends_keyed_messages(spark, small_dir, workdir):
    events = spark.read.parquet(f"{small_dir}/landed_flights.parquet").drop("processing_date")
    target = f"{workdir}/stream"
    sent = publish_events(events, target, message_id=F.monotonically_increasing_id().cast("string"))
    assert sent == events.count()
    assert publish_events(events.limit(3), target) == 3
    back = read_messages(spark, target)
    assert back.count() == sent + 3
    assert back.where(F.col("message_id").isNull()).count() == 3
    assert back.where(~F.col("key").eqNullSafe(F.col("flight_date"))).count() == 0
    assert normalized(spark_rows(back.where(F.col("message_id").isNotNull()).drop("message_id", "key"))) == \
        normalized(spark_rows(events))
