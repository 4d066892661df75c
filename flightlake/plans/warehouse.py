"""Report jobs over the raw flight table registered in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions import month_key
from flightlake.plans.jobs import Lake, report_job, report_jobs
from flightlake.plans.reports import DAILY_CANCELLATIONS_SQL, MONTHLY_CANCELLATIONS_SQL
from flightlake.session import run_dir
from flightlake.sources.catalog import register_raw_table, register_report
from flightlake.sources.reports import read_report
from flightlake.sources.tables import table_path

DATABASE = "flights_db"
RAW_TABLE = "landed_flights"

DAYS_BESIDE_MONTHS_SQL = f"""
SELECT flight_date, d.vuelos_totales, porcentaje_promedio, mes, m.vuelos_totales AS vuelos_totales_mes, porcentaje_cancelados
FROM ({DAILY_CANCELLATIONS_SQL}) d JOIN ({MONTHLY_CANCELLATIONS_SQL}) m ON mes = substr(flight_date, 1, 7) WHERE flight_date <> ''"""


def register_landed_flights(spark: SparkSession, data_dir: str, work: str) -> str:
    """Register the raw flight table of ``data_dir`` in the catalog by name."""
    return register_raw_table(
        spark, DATABASE, RAW_TABLE, table_path(data_dir, RAW_TABLE),
        fmt="parquet", database_location=f"{work}/catalog",
    )


def _report(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    work = run_dir(spark, f"{grain}-report")
    name = register_landed_flights(spark, data_dir, work)
    return report_job(spark, name, f"{work}/out", grain).result


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily report job over the registered raw table; returns the
    daily rows it wrote (flight date as text, NULL and empty text apart)."""
    return _report(spark, data_dir, "daily")


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly report job over the registered raw table; returns the
    monthly rows it wrote."""
    return _report(spark, data_dir, "monthly")


def daily_report_appended_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily report twice into one output in append mode and read the
    files back: every daily row appears twice."""
    work = run_dir(spark, "daily-append")
    name = register_landed_flights(spark, data_dir, work)
    out = f"{work}/out"
    for _ in range(2):
        report_job(spark, name, out, "daily", mode="append")
    return read_report(spark, out, "daily")


def publish_report_tables(spark: SparkSession, lake: Lake, database: str = DATABASE) -> tuple[str, str]:
    """Offer both written reports of ``lake`` as tables; returns their names, the daily one first."""
    daily = register_report(spark, database, lake.daily, "daily", database_location=lake.catalog)
    return daily, register_report(spark, database, lake.monthly, "monthly", database_location=lake.catalog)


def days_beside_months(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each day of the daily report beside the figures of its month; groups without a date are left out."""
    months = monthly.select("mes", F.col("vuelos_totales").alias("vuelos_totales_mes"), "porcentaje_cancelados")
    days = daily.where("flight_date <> ''").select("flight_date", "vuelos_totales", "porcentaje_promedio", month_key("flight_date").alias("mes"))
    return days.join(months, "mes").select("flight_date", "vuelos_totales", "porcentaje_promedio", "mes", "vuelos_totales_mes", "porcentaje_cancelados")


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both reports, publish them as tables and set each day beside its month, read by name."""
    lake = Lake(run_dir(spark, "report-tables"))
    report_jobs(spark, register_landed_flights(spark, data_dir, lake.root), lake)
    daily, monthly = publish_report_tables(spark, lake)
    return days_beside_months(spark.table(daily), spark.table(monthly))
