"""Ready-made analyses over the raw flight table and the event landings, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators import analyses
from flightlake.sources.tables import read_table

MEASURES_SQL = """sum(cancelled) AS vuelos_cancelados, sum(CASE WHEN cancelled = 0 THEN 1 WHEN cancelled IS NOT NULL THEN 0 END)::BIGINT AS vuelos_realizados,
    count(*) AS vuelos_totales, avg(cancelled) * 100"""
REAL_DAY_SQL = "regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(flight_date AS DATE) IS NOT NULL"

DAILY_ROUTE_CANCELLATIONS_SQL = f"""
SELECT flight_date, origin, destination, {MEASURES_SQL} AS porcentaje_promedio FROM landed_flights GROUP BY ALL"""

CARRIER_MONTHLY_CANCELLATIONS_SQL = f"""
SELECT substr(flight_date, 1, 7) AS mes, airline_code, {MEASURES_SQL} AS porcentaje_cancelados FROM landed_flights GROUP BY ALL"""

CANCELLATION_REASONS_SQL = """
SELECT flight_date, cancellation_code, sum(cancelled) AS vuelos_cancelados,
    sum(cancelled) * 100 / sum(sum(cancelled)) OVER (PARTITION BY flight_date) AS porcentaje_codigo
FROM landed_flights WHERE cancelled = 1 GROUP BY flight_date, cancellation_code"""

LATE_ARRIVALS_BY_LANDING_DAY_SQL = f"""
SELECT processing_date, count(*) AS rows, count(*) FILTER (late) AS late_rows, count(DISTINCT flight_date) FILTER (late) AS late_dates
FROM (SELECT *, coalesce({REAL_DAY_SQL} AND date_diff('day', try_cast(flight_date AS DATE), processing_date::DATE) > {analyses.LATE_DAYS}, false) AS late
      FROM landed_flights) GROUP BY processing_date"""

DUPLICATE_LANDINGS_SQL = """
SELECT processing_date, count(*) AS landings, count(*) FILTER (nth > 1) AS repeats, count(DISTINCT event_id) FILTER (nth > 1) AS repeated_events
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landing_id) AS nth FROM event_landings) GROUP BY processing_date"""

CANCELLATION_TREND_SQL = f"""
WITH flights AS (SELECT flight_date, flight_date::DATE AS day, cancelled FROM landed_flights WHERE {REAL_DAY_SQL}),
    days AS (SELECT flight_date, day, count(*) AS vuelos_totales, avg(cancelled) * 100 AS porcentaje_promedio FROM flights GROUP BY ALL),
    sums AS (SELECT day, sum(cancelled) AS total, count(cancelled) AS n FROM flights GROUP BY day)
SELECT flight_date, vuelos_totales, porcentaje_promedio,
    (SELECT sum(total) / nullif(sum(n), 0) * 100 FROM sums WHERE sums.day BETWEEN days.day - {analyses.TREND_DAYS} AND days.day - 1) AS porcentaje_previo
FROM days"""


def daily_route_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics per route, to find the routes behind a bad day."""
    return analyses.daily_route_cancellations(read_table(spark, data_dir, "landed_flights"))


def carrier_monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statistics per carrier code."""
    return analyses.carrier_monthly_cancellations(read_table(spark, data_dir, "landed_flights"))


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per day and cancellation code, with shares."""
    return analyses.cancellation_reasons(read_table(spark, data_dir, "landed_flights"))


def late_arrivals_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much reprocessing each landing day causes."""
    return analyses.late_arrivals_by_landing_day(read_table(spark, data_dir, "landed_flights"))


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated landings per landing day, to measure producer retries."""
    return analyses.duplicate_landings(read_table(spark, data_dir, "event_landings"))


def cancellation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's cancellation percentage against the four weeks before it."""
    return analyses.cancellation_trend(read_table(spark, data_dir, "landed_flights"))
