"""Take the landing days of a faulty ingest out of the raw table and correct the reports.

No file is moved or copied: the days' partitions pass from the raw table to a
second table, ``<table>_withdrawn``, where their rows can be examined and from
where they can be given back. The reports follow from the sums kept per landing
day, so no other day is read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators.rollups import DAILY_PERCENT, rollup_of_sums
from flightlake.plans.analyses import MEASURES_SQL
from flightlake.plans.incremental import ReportStore, refresh_reports
from flightlake.plans.warehouse import DATABASE
from flightlake.session import materialize, run_dir
from flightlake.sources.catalog import PARTITION_COLUMN, register_raw_table, scan_raw_table
from flightlake.sources.tables import read_table

log = logging.getLogger(__name__)

#: Landing days of the faulty ingest in :func:`withdrawn_landing_days`, inclusive.
FAULTY_DAYS = ("2025-01-20", "2025-01-31")

WITHDRAWN_DAYS_SQL = f"""
WITH flights AS (SELECT *, processing_date BETWEEN '{FAULTY_DAYS[0]}' AND '{FAULTY_DAYS[1]}' AS faulty FROM landed_flights),
remaining AS (SELECT flight_date, {MEASURES_SQL} AS porcentaje_promedio FROM flights WHERE NOT faulty GROUP BY flight_date),
withdrawn AS (SELECT flight_date, count(*) AS withdrawn_rows FROM flights WHERE faulty GROUP BY flight_date)
SELECT w.flight_date, withdrawn_rows, vuelos_cancelados, vuelos_realizados, coalesce(vuelos_totales, 0) AS vuelos_totales, porcentaje_promedio
FROM withdrawn w LEFT JOIN remaining r ON w.flight_date IS NOT DISTINCT FROM r.flight_date"""


#: Rows that one task sorts when it writes landing days.
TASK_ROWS = 1_500_000


def spread_by_landing_day(rows: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Deal rows out by landing day before they are written into one folder per day.

    A writing task sorts its rows by folder, so it gets about ``task_rows`` of
    them at most, however large the files read are. Large days go to several
    tasks, and no day gets a file from every task.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // task_rows))
    return rows.repartitionByRange(tasks, PARTITION_COLUMN, F.monotonically_increasing_id())


def _days(spark: SparkSession, table: str, first: str, last: str) -> list[str]:
    """The table's landing days from ``first`` to ``last``, from the catalog alone."""
    names = (r.partition.partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect())
    return sorted(day for day in names if first <= day <= last)


def withdraw_partitions(spark: SparkSession, table: str, path: str, first: str, last: str, *, aside: str) -> str:
    """Hand the landing days from ``first`` to ``last`` of ``table`` over to ``<table>_withdrawn``; returns that name.

    ``table`` is an external table over ``path``, partitioned by landing day.
    The second table is created at ``aside``, an empty folder, if it is
    missing. Days are added there before they leave ``table``, so a run that
    breaks off loses none and can be repeated. Registering ``table`` anew finds
    the files again; move them out of ``path`` before that.
    """
    withdrawn = f"{table}_withdrawn"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {withdrawn} LIKE {table} LOCATION '{aside}'")
    days = _days(spark, table, first, last)
    if days:
        specs = [f"PARTITION ({PARTITION_COLUMN} = '{day}')" for day in days]
        places = (f"{spec} LOCATION '{path}/{PARTITION_COLUMN}={day}'" for spec, day in zip(specs, days, strict=True))
        spark.sql(f"ALTER TABLE {withdrawn} ADD IF NOT EXISTS {' '.join(places)}")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")
    log.info("%s: %d landing days handed over to %s", table, len(days), withdrawn)
    return withdrawn


def landing_day_withdrawal_job(spark: SparkSession, table: str, path: str, reports: ReportStore, first: str, last: str) -> DataFrame:
    """Withdraw the landing days from ``first`` to ``last`` and correct both reports, which must cover ``table``.

    Afterwards the reports equal those over the remaining rows; days and months
    left without any are gone. Doing it again changes nothing. Returns one row
    per flight date with withdrawn rows: ``withdrawn_rows`` and the daily
    measures of what remains, with a total of 0 where nothing does. NULL and
    empty flight dates are told apart.
    """
    withdrawn = withdraw_partitions(spark, table, path, first, last, aside=f"{reports.root}/withdrawn")
    days = [(day, None) for day in _days(spark, withdrawn, first, last)]
    rows = scan_raw_table(spark, withdrawn).where(F.col(PARTITION_COLUMN).between(first, last))
    if days:
        refresh_reports(rows.limit(0), reports, days=spark.createDataFrame(days, f"{PARTITION_COLUMN} string, version string"))
    remaining = rollup_of_sums(reports.sums.rows(spark), "daily").withColumnRenamed("flight_date", "day")
    taken = rows.groupBy("flight_date").agg(F.count("*").alias("withdrawn_rows"))
    total = F.coalesce("vuelos_totales", F.lit(0).cast("bigint")).alias("vuelos_totales")
    figures = taken.join(remaining, F.col("flight_date").eqNullSafe(F.col("day")), "left")
    return materialize(figures.select("flight_date", "withdrawn_rows", "vuelos_cancelados", "vuelos_realizados", total, DAILY_PERCENT))


def withdrawn_landing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on all landed flights, then withdraw the landing days of a faulty ingest."""
    root = run_dir(spark, "withdrawal")
    path, reports = f"{root}/raw", ReportStore(f"{root}/reports")
    spread_by_landing_day(read_table(spark, data_dir, "landed_flights")).write.partitionBy(PARTITION_COLUMN).parquet(path)
    table = register_raw_table(spark, DATABASE, f"flights_{root[-12:]}", path, fmt="parquet", database_location=f"{root}/catalog")
    refresh_reports(scan_raw_table(spark, table), reports)
    return landing_day_withdrawal_job(spark, table, path, reports, *FAULTY_DAYS)
