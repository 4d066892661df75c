"""Reports that stay current without reading history again.

A refresh reads the rows of some landing days once and keeps their sums per
landing day and flight date (:func:`flightlake.operators.rollups.flight_sums`).
Both reports are computed from these sums, and only for the flight dates and
months that the landing days change. The sums are as many as there are pairs
of landing day and flight date, so the calendar bounds them, not the flights.

A refresh can be repeated after it broke off, and landing days can be read
again (see :class:`flightlake.sources.landing_days.DayStore`).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.functions import month_key
from flightlake.operators.rollups import flight_sums, rollup_of_sums, summed_measures
from flightlake.session import materialize, run_dir
from flightlake.sources.catalog import scan_raw_table
from flightlake.sources.landing_days import DayStore, changed_days, of_days
from flightlake.sources.reports import PARTITION_KEYS, clear_partitions, write_partitioned_parquet
from flightlake.sources.tables import read_table

log = logging.getLogger(__name__)

SUMS_SCHEMA = "processing_date string, flight_date string, flights bigint, flagged bigint, cancelled double, operated bigint"
#: First landing day of the second refresh in :func:`incremental_reports`.
SECOND_REFRESH_FROM = "2025-02-01"


@dataclass(frozen=True)
class ReportStore:
    """Where the reports of one table lie, with the sums that keep them current."""

    root: str

    @property
    def sums(self) -> DayStore:
        return DayStore(f"{self.root}/sums", SUMS_SCHEMA)

    def report(self, grain: str) -> str:
        return f"{self.root}/{grain}"


def _partition(period: Column) -> Column:
    """NULL and empty periods are rows of their own that share a stored partition."""
    return F.nullif(period, F.lit(""))


def _write_changed(sums: DataFrame, changed: DataFrame, reports: ReportStore, grain: str) -> None:
    """Write the report's partitions for the flight dates in ``changed`` and clear those left without flights."""
    key = PARTITION_KEYS[grain]
    period = _partition(F.col("flight_date") if grain == "daily" else month_key("flight_date"))
    touched = materialize(changed.select(period.alias("period")).distinct())
    rows = materialize(rollup_of_sums(sums.join(touched, period.eqNullSafe(F.col("period")), "left_semi"), grain))
    write_partitioned_parquet(rows, reports.report(grain), key, one_row_per_key=True)
    emptied = touched.join(rows, F.col("period").eqNullSafe(_partition(F.col(key))), "left_anti")
    clear_partitions(rows, reports.report(grain), key, [r.period for r in emptied.collect()])


def refresh_reports(events: DataFrame, reports: ReportStore, *, days: DataFrame | None = None) -> None:
    """Bring both reports up to date with ``events``, all rows of one or more landing days.

    ``events`` needs ``processing_date``, ``flight_date`` and ``cancelled``.
    Afterwards the reports equal those over all rows of all landing days
    covered so far, late flights included. ``days`` (``processing_date`` and
    ``version``) names the landing days when some may have no rows, so that
    what they counted before is taken out; by default they are those found in
    ``events``. Only one refresh of the same reports may run at a time.
    """
    spark, store = events.sparkSession, reports.sums
    before = materialize(store.covered(spark))
    refresh, own = store.add(flight_sums(events, "processing_date", "flight_date"))
    if days is None:
        days = own.select("processing_date", F.lit(None).cast("string").alias("version")).distinct()
    days = materialize(days.select("processing_date", "version", F.lit(refresh).alias("refresh")))

    named = days.select(F.col("processing_date").alias("day"))
    again, kept = (before.join(named, F.col("processing_date").eqNullSafe(F.col("day")), how) for how in ("left_semi", "left_anti"))
    changed = own.select("flight_date").union(store.rows(spark, again).select("flight_date")).distinct()
    sums = store.rows(spark, kept.select("processing_date", "refresh").union(days.select("processing_date", "refresh")))
    for grain in PARTITION_KEYS:
        _write_changed(sums, changed, reports, grain)
    store.cover(days)
    log.info("refresh %d: reports at %s cover %d landing days more or anew", refresh, reports.root, days.count())


def refresh_raw_zone_reports(spark: SparkSession, table: str, path: str, reports: ReportStore) -> list[str | None]:
    """Bring the reports up to date with the raw zone at ``path``, registered as ``table``.

    Reads only landing days that are new, gained or lost files, or are gone
    since the last refresh; returns them. Files are compared by number, size
    and time of change, without reading them.
    """
    days = materialize(changed_days(spark, path, reports.sums.covered(spark)))
    names = [r.processing_date for r in days.collect()]
    if names:
        refresh_reports(of_days(scan_raw_table(spark, table), names), reports, days=days)
    return names


def monthly_log(spark: SparkSession, reports: ReportStore) -> DataFrame:
    """The monthly figures as each landing day left them.

    One row per landing day and month with rows on that day: ``new_rows`` and
    the month's measures over all rows landed up to and including the day.
    """
    sums = reports.sums.rows(spark).groupBy("processing_date", month_key("flight_date").alias("mes"))
    by_day = sums.agg(*(F.sum(c).alias(c) for c in ("flights", "flagged", "cancelled", "operated")))
    so_far = Window.partitionBy("mes").orderBy("processing_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_day.select("processing_date", "mes", F.col("flights").alias("new_rows"), *summed_measures(over=so_far))


def incremental_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the reports twice, each time with landing days of its own; returns the monthly log after the second."""
    reports = ReportStore(run_dir(spark, "incremental-reports"))
    events = read_table(spark, data_dir, "landed_flights")
    refresh_reports(events.where(F.col("processing_date") < SECOND_REFRESH_FROM), reports)
    refresh_reports(events.where(F.col("processing_date") >= SECOND_REFRESH_FROM), reports)
    return monthly_log(spark, reports)
