"""Reports kept current from new landing days equal reports over all rows."""

from __future__ import annotations


import pytest

from flightlake.operators.rollups import flight_sums, rollup, rollup_of_sums
from flightlake.plans.incremental import incremental_reports

from tests.helpers import duck, normalized, spark_rows, sql_rows

MONTHLY_LOG_SQL = """
WITH days AS (
    SELECT processing_date, substr(flight_date, 1, 7) AS mes, count(*) AS new_rows, count(cancelled) AS flagged,
        sum(cancelled) AS cancelled, count(*) FILTER (cancelled = 0) AS operated
    FROM landed_flights GROUP BY ALL)
SELECT processing_date, mes, new_rows, sum(cancelled) OVER so_far,
    CASE WHEN sum(flagged) OVER so_far > 0 THEN sum(operated) OVER so_far END::BIGINT,
    sum(new_rows) OVER so_far::BIGINT, sum(cancelled) OVER so_far / nullif(sum(flagged) OVER so_far, 0) * 100
FROM days WINDOW so_far AS (PARTITION BY mes ORDER BY processing_date)"""


def _events(spark, rows):
    return spark.createDataFrame(rows, "processing_date string, flight_date string, cancelled double")


# Made-up landings: late flights, NULL and empty dates, missing flags, a date that only one landing day has.
FIRST = [("d1", "2020-01-01", 1.0), ("d1", "2020-01-01", 0.0), ("d1", None, 1.0), ("d2", "2020-02-01", None), ("d2", "", 0.0)]
SECOND = [("d3", "2020-01-01", 0.0), ("d3", "", None), ("d4", "2020-02-01", 1.0), (None, "2020-03-05", 0.0)]


@pytest.mark.parametrize("grain", ["daily", "monthly"])
def test_rollup_of_sums_equals_rollup_of_flights(spark, odd_dir, grain):
    events = spark.read.parquet(f"{odd_dir}/landed_flights.parquet")
    sums = flight_sums(events, "processing_date", "flight_date")
    assert normalized(spark_rows(rollup_of_sums(sums, grain))) == normalized(spark_rows(rollup(events, grain)))


def test_monthly_log_equals_running_sums(spark, small_dir):
    found = incremental_reports(spark, small_dir)
    assert normalized(spark_rows(found)) == normalized(sql_rows(duck(small_dir), MONTHLY_LOG_SQL))
