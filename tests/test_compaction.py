"""Compaction keeps every line and switches readers in one step."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from flightlake.plans import compaction
from flightlake.plans.jobs import register_raw_table_job, report_job

from tests.helpers import normalized, spark_rows

# Made-up lines, some repeated, one with blanks at its ends and one with a carriage return.
LINES = [('{"flight_date": "2020-01-01", "cancelled": 1.0}', "2025-01-01")] * 5 + [('  {"flight_date": "é", "cancelled": 0.0} ', "2025-01-01"), ('{"a":\r1}', "2025-01-02")]


def _zone(spark, path):
    for line in LINES:
        spark.createDataFrame([line], "value string, processing_date string").write.mode("append").partitionBy("processing_date").text(path)


def _read(spark, path):
    return sorted(map(tuple, spark.read.option("lineSep", "\n").text(path).select("value", F.col("processing_date").cast("string")).collect()))


def test_lines_stay_and_objects_shrink(spark, workdir):
    raw, out = f"{workdir}/raw", f"{workdir}/out"
    _zone(spark, raw)
    table = register_raw_table_job(spark, "flights_db", "t_compact", raw, database_location=f"{workdir}/db")
    rows = spark.table(table).count()
    reported = normalized(spark_rows(report_job(spark, table, f"{workdir}/before").result))
    figures = compaction.raw_zone_compaction_job(spark, "flights_db", "t_compact", raw, out).orderBy("processing_date").collect()
    size = sum(len(line.encode()) + 1 for line, day in LINES if day == "2025-01-01")
    assert [tuple(r) for r in figures] == [("2025-01-01", 6, size, 6, 1), ("2025-01-02", 1, 9, 1, 1)]
    assert _read(spark, out) == _read(spark, raw) == sorted(LINES)
    assert normalized(spark_rows(report_job(spark, table, f"{workdir}/after").result)) == reported
    again = compaction.raw_zone_compaction_job(spark, "flights_db", "t_compact", out, f"{workdir}/again", object_bytes=100)
    assert _read(spark, f"{workdir}/again") == sorted(LINES)
    assert all(1 <= r.objects_after <= -(-r.bytes // 100) for r in again.collect())
    assert spark.table(table).count() == rows
    assert all("again" in file for file in spark.table(table).inputFiles())


def test_a_zone_with_missing_lines_is_not_offered(spark, workdir, monkeypatch):
    raw, out = f"{workdir}/raw", f"{workdir}/out"
    _zone(spark, raw)
    table = register_raw_table_job(spark, "flights_db", "t_kept", raw, database_location=f"{workdir}/db")
    rows, read = spark.table(table).count(), compaction._lines
    monkeypatch.setattr(compaction, "_lines", lambda spark, path: read(spark, path).limit(3) if path == out else read(spark, path))
    with pytest.raises(RuntimeError, match="same lines"):
        compaction.raw_zone_compaction_job(spark, "flights_db", "t_kept", raw, out)
    assert glob.glob(f"{out}/*") and spark.table(table).count() == rows
