"""Cancellation statistics per flight date, per month and overall.

Every rollup uses the same four measures:

* ``vuelos_cancelados``: the sum of the non-NULL cancelled flags;
* ``vuelos_realizados``: flights whose flag equals 0 (a NULL flag counts
  toward neither);
* ``vuelos_totales``: all rows, NULL flags and repeated rows included;
* the percentage: 100 times the mean of the non-NULL flags, unrounded, and
  in that order (``avg * 100``), which is weighted by flight.

A group whose flags are all NULL gets NULL for every measure but the total.
All measures are algebraic, so Spark aggregates partially before the
shuffle: each map task sends at most one row per key, which also absorbs a
hot key (one day or month holding a large share of all flights).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from flightlake.functions.dates import month_key
from flightlake.functions.flights import operated_flag

DAILY_PERCENT = "porcentaje_promedio"
MONTHLY_PERCENT = "porcentaje_cancelados"


def cancelled_flights(cancelled: str = "cancelled") -> Column:
    """``vuelos_cancelados``: the sum of the non-NULL flags."""
    return F.sum(F.col(cancelled)).alias("vuelos_cancelados")


def operated_flights(cancelled: str = "cancelled") -> Column:
    """``vuelos_realizados``: flights whose flag equals 0 (a sum, so a group
    of NULL flags gives NULL rather than 0)."""
    return F.sum(operated_flag(F.col(cancelled))).cast("bigint").alias("vuelos_realizados")


def total_flights() -> Column:
    """``vuelos_totales``: all rows, NULL flags included."""
    return F.count(F.lit(1)).alias("vuelos_totales")


def cancellation_percent(cancelled: str = "cancelled", name: str = MONTHLY_PERCENT) -> Column:
    """100 times the mean of the non-NULL flags, in that order, unrounded."""
    return (F.avg(F.col(cancelled)) * F.lit(100)).alias(name)


def cancellation_measures(cancelled: str = "cancelled", percent_name: str = MONTHLY_PERCENT) -> list[Column]:
    """The four rollup measures over a cancelled-flag column."""
    return [
        cancelled_flights(cancelled),
        operated_flights(cancelled),
        total_flights(),
        cancellation_percent(cancelled, percent_name),
    ]


def order_by_period(df: DataFrame, key: str) -> DataFrame:
    """Sort a rollup by its key, ascending, NULL first."""
    return df.orderBy(F.col(key).asc_nulls_first())


def daily_cancellations(events: DataFrame, *, sort: bool = True) -> DataFrame:
    """One row per distinct ``flight_date`` (NULL and empty text are groups)."""
    out = events.groupBy("flight_date").agg(*cancellation_measures(percent_name=DAILY_PERCENT))
    return order_by_period(out, "flight_date") if sort else out


def monthly_cancellations(events: DataFrame, *, sort: bool = True) -> DataFrame:
    """One row per month key ``mes`` (first seven characters of the flight
    date, unvalidated), computed from flights rather than from daily rows."""
    out = events.groupBy(month_key("flight_date").alias("mes")).agg(
        *cancellation_measures(percent_name=MONTHLY_PERCENT)
    )
    return order_by_period(out, "mes") if sort else out


def cancellation_totals(events: DataFrame) -> DataFrame:
    """The measures over all rows, in one row."""
    return events.agg(*cancellation_measures(percent_name=MONTHLY_PERCENT))


def rollup(events: DataFrame, grain: str, *, sort: bool = True) -> DataFrame:
    """Daily (``grain="daily"``) or monthly (``grain="monthly"``) rollup."""
    if grain == "daily":
        return daily_cancellations(events, sort=sort)
    if grain == "monthly":
        return monthly_cancellations(events, sort=sort)
    raise ValueError(f"unknown grain {grain!r}; expected 'daily' or 'monthly'")


def flight_sums(events: DataFrame, *keys: str) -> DataFrame:
    """Flights per ``keys`` as sums that can be added up later, by period and across runs.

    ``flights`` counts all rows, ``flagged`` those with a cancelled flag,
    ``cancelled`` adds up the flags and ``operated`` counts those that are 0;
    the last two are NULL for a group without flags.
    """
    flag = F.col("cancelled")
    return events.groupBy(*keys).agg(
        total_flights().alias("flights"),
        F.count(flag).alias("flagged"),
        F.sum(flag).alias("cancelled"),
        F.sum(operated_flag(flag)).cast("bigint").alias("operated"),
    )


def summed_measures(percent_name: str = MONTHLY_PERCENT, over: WindowSpec | None = None) -> list[Column]:
    """The four rollup measures from rows of :func:`flight_sums`, by group or ``over`` a window.

    The percentage divides the sum of the flags by their number, so it is
    weighted by flight as if computed from the flights themselves.
    """
    cancelled, operated, flights, flagged = (
        F.sum(c) if over is None else F.sum(c).over(over) for c in ("cancelled", "operated", "flights", "flagged")
    )
    return [
        cancelled.alias("vuelos_cancelados"),
        operated.alias("vuelos_realizados"),
        flights.alias("vuelos_totales"),
        (F.try_divide(cancelled, flagged) * F.lit(100)).alias(percent_name),
    ]


def rollup_of_sums(sums: DataFrame, grain: str) -> DataFrame:
    """The daily or monthly rollup from sums that hold ``flight_date``; equal to :func:`rollup` of their flights."""
    if grain == "daily":
        return sums.groupBy("flight_date").agg(*summed_measures(DAILY_PERCENT))
    if grain == "monthly":
        return sums.groupBy(month_key("flight_date").alias("mes")).agg(*summed_measures())
    raise ValueError(f"unknown grain {grain!r}; expected 'daily' or 'monthly'")


def daily_monthly_reconciliation(events: DataFrame) -> DataFrame:
    """Per month, compare the daily rollup summed up with the monthly rollup.

    Both sides are aggregates with one row per month, so the final join moves
    only a few rows; the month key may be NULL, hence the null-safe join.
    """
    daily = daily_cancellations(events, sort=False)
    daily_by_month = daily.groupBy(month_key("flight_date").alias("mes")).agg(
        F.sum("vuelos_totales").alias("daily_totales"),
        F.sum("vuelos_cancelados").alias("daily_cancelados"),
    )
    monthly = monthly_cancellations(events, sort=False).select(
        F.col("mes").alias("m_mes"),
        F.col("vuelos_totales").alias("monthly_totales"),
        F.col("vuelos_cancelados").alias("monthly_cancelados"),
    )
    joined = daily_by_month.join(
        monthly, daily_by_month["mes"].eqNullSafe(monthly["m_mes"]), "full_outer"
    )
    return joined.select(
        F.coalesce(F.col("mes"), F.col("m_mes")).alias("mes"),
        F.col("daily_totales").cast("bigint").alias("daily_totales"),
        F.col("monthly_totales"),
        F.col("daily_cancelados"),
        F.col("monthly_cancelados"),
        (
            F.coalesce(F.col("daily_totales") == F.col("monthly_totales"), F.lit(False))
            & F.col("daily_cancelados").eqNullSafe(F.col("monthly_cancelados"))
        ).alias("matches"),
    )


def flight_dates_per_processing_date(events: DataFrame) -> DataFrame:
    """Rows per (landing partition, flight date): which daily results a landing day touches."""
    return events.groupBy("processing_date", "flight_date").agg(F.count(F.lit(1)).alias("rows"))
