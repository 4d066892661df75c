"""Cancellation reports and flight attributes over the raw flight table.

``landed_flights`` is the raw table as the reports read it: one row per
landed flight event, the 14 event fields plus ``processing_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.functions import flight_label as label_expr
from flightlake.functions import month_key as month_expr
from flightlake.functions import operated_flag as operated_expr
from flightlake.functions import event_to_json as event_json_expr
from flightlake.operators import rollups
from flightlake.operators.filters import DEFAULT_END, DEFAULT_START, filter_date_range
from flightlake.schemas import EVENT_FIELDS
from flightlake.sources.tables import read_table

RAW_TABLE = "landed_flights"


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def daily_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cancellation statistics per flight date, sorted by date (NULL first)."""
    return rollups.daily_cancellations(_flights(spark, data_dir))


def monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cancellation statistics per month key, sorted (NULL first)."""
    return rollups.monthly_cancellations(_flights(spark, data_dir))


def cancellation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation statistics over the whole raw table, in one row."""
    return rollups.cancellation_totals(_flights(spark, data_dir))


def daily_cancellations_in_range(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Daily statistics for the flight dates of ``[start, end]`` only; the range
    is pushed into the Parquet scan."""
    flights = filter_date_range(_flights(spark, data_dir), "flight_date", start, end)
    return rollups.daily_cancellations(flights)


def filter_flights_in_range(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Raw rows whose flight date is a real ISO day within ``[start, end]``."""
    return filter_date_range(_flights(spark, data_dir), "flight_date", start, end)


def daily_monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, whether the daily rollup adds up to the monthly rollup."""
    return rollups.daily_monthly_reconciliation(_flights(spark, data_dir))


def flight_dates_per_processing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per landing partition and flight date."""
    return rollups.flight_dates_per_processing_date(_flights(spark, data_dir))


def operated_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's cancelled flag and its operated flag (1, 0 or NULL)."""
    return _flights(spark, data_dir).select(
        "cancelled", operated_expr("cancelled").alias("operated")
    )


def month_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct flight date and its month key ``mes``."""
    dates = _flights(spark, data_dir).select("flight_date").distinct()
    return dates.select("flight_date", month_expr("flight_date").alias("mes"))


def flight_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct carrier, number and route with its readable label."""
    keys = ["airline_code", "flight_number", "origin", "destination"]
    routes = _flights(spark, data_dir).select(*keys).distinct()
    return routes.select(*keys, label_expr().alias("label"))


def events_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight event with its one-line JSON serialisation ``value``."""
    flights = _flights(spark, data_dir).select(*EVENT_FIELDS)
    return flights.select(*EVENT_FIELDS, event_json_expr().alias("value"))


# --- the same results as plain SQL over the same tables -----------------------

DAILY_CANCELLATIONS_SQL = """
SELECT flight_date,
       sum(cancelled)                                   AS vuelos_cancelados,
       CAST(sum(CAST(cancelled = 0 AS INTEGER)) AS BIGINT) AS vuelos_realizados,
       count(*)                                         AS vuelos_totales,
       avg(cancelled) * 100                             AS porcentaje_promedio
FROM landed_flights
GROUP BY flight_date
ORDER BY flight_date NULLS FIRST
"""

MONTHLY_CANCELLATIONS_SQL = """
SELECT substr(flight_date, 1, 7)                        AS mes,
       sum(cancelled)                                   AS vuelos_cancelados,
       CAST(sum(CAST(cancelled = 0 AS INTEGER)) AS BIGINT) AS vuelos_realizados,
       count(*)                                         AS vuelos_totales,
       avg(cancelled) * 100                             AS porcentaje_cancelados
FROM landed_flights
GROUP BY 1
ORDER BY 1 NULLS FIRST
"""

CANCELLATION_TOTALS_SQL = """
SELECT sum(cancelled)                                   AS vuelos_cancelados,
       CAST(sum(CAST(cancelled = 0 AS INTEGER)) AS BIGINT) AS vuelos_realizados,
       count(*)                                         AS vuelos_totales,
       avg(cancelled) * 100                             AS porcentaje_cancelados
FROM landed_flights
"""

FLIGHTS_IN_RANGE_SQL = """
SELECT *
FROM landed_flights
WHERE flight_date BETWEEN '2020-04-01' AND '2020-04-15'
  AND regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(flight_date AS DATE) IS NOT NULL
"""

DAILY_CANCELLATIONS_IN_RANGE_SQL = """
SELECT flight_date,
       sum(cancelled)                                   AS vuelos_cancelados,
       CAST(sum(CAST(cancelled = 0 AS INTEGER)) AS BIGINT) AS vuelos_realizados,
       count(*)                                         AS vuelos_totales,
       avg(cancelled) * 100                             AS porcentaje_promedio
FROM landed_flights
WHERE flight_date BETWEEN '2020-04-01' AND '2020-04-15'
  AND regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(flight_date AS DATE) IS NOT NULL
GROUP BY flight_date
ORDER BY flight_date
"""

DAILY_MONTHLY_RECONCILIATION_SQL = """
WITH daily AS (
  SELECT flight_date, sum(cancelled) AS c, count(*) AS n
  FROM landed_flights GROUP BY flight_date
), daily_by_month AS (
  SELECT substr(flight_date, 1, 7) AS mes, CAST(sum(n) AS BIGINT) AS daily_totales, sum(c) AS daily_cancelados
  FROM daily GROUP BY 1
), monthly AS (
  SELECT substr(flight_date, 1, 7) AS mes, count(*) AS monthly_totales, sum(cancelled) AS monthly_cancelados
  FROM landed_flights GROUP BY 1
)
SELECT coalesce(d.mes, m.mes) AS mes, d.daily_totales, m.monthly_totales, d.daily_cancelados, m.monthly_cancelados,
       coalesce(d.daily_totales = m.monthly_totales, false)
         AND d.daily_cancelados IS NOT DISTINCT FROM m.monthly_cancelados AS matches
FROM daily_by_month d FULL OUTER JOIN monthly m ON d.mes IS NOT DISTINCT FROM m.mes
"""

FLIGHT_DATES_PER_PROCESSING_DATE_SQL = """
SELECT processing_date, flight_date, count(*) AS rows
FROM landed_flights
GROUP BY processing_date, flight_date
"""

OPERATED_FLAGS_SQL = """
SELECT cancelled, CAST(cancelled = 0 AS INTEGER) AS operated
FROM landed_flights
"""

MONTH_KEYS_SQL = """
SELECT DISTINCT flight_date, substr(flight_date, 1, 7) AS mes
FROM landed_flights
"""

FLIGHT_LABELS_SQL = """
SELECT DISTINCT airline_code, flight_number, origin, destination,
       airline_code || CAST(flight_number AS VARCHAR) || ' ' || origin || '->' || destination AS label
FROM landed_flights
"""
