"""Cancellations by route, carrier and reason, their trend, and how landings repeat or come late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.dates import month_key
from flightlake.operators.rollups import DAILY_PERCENT, MONTHLY_PERCENT, cancellation_measures

LATE_DAYS = 1000
TREND_DAYS = 28


def real_day(text: str) -> Column:
    """The date that ``yyyy-MM-dd`` text names, else NULL."""
    return F.when(F.col(text).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col(text).try_cast("date"))


def daily_route_cancellations(events: DataFrame) -> DataFrame:
    """The daily measures per flight date, origin and destination."""
    return events.groupBy("flight_date", "origin", "destination").agg(*cancellation_measures(percent_name=DAILY_PERCENT))


def carrier_monthly_cancellations(events: DataFrame) -> DataFrame:
    """The monthly measures per month and carrier code."""
    return events.groupBy(month_key("flight_date").alias("mes"), "airline_code").agg(*cancellation_measures(percent_name=MONTHLY_PERCENT))


def cancellation_reasons(events: DataFrame) -> DataFrame:
    """Cancelled flights per day and code, with each code's share of the day's cancellations in percent."""
    codes = events.where("cancelled = 1").groupBy("flight_date", "cancellation_code").agg(F.sum("cancelled").alias("vuelos_cancelados"))
    day = F.sum("vuelos_cancelados").over(Window.partitionBy("flight_date"))
    return codes.withColumn("porcentaje_codigo", F.col("vuelos_cancelados") * 100 / day)


def late_arrivals_by_landing_day(events: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Per landing day, its rows, those whose flight is over ``days`` days older, and the flight dates they belong to.

    Rows are counted per landing day and flight date first, so a landing day
    with most of the rows is no single task's work.
    """
    pairs = events.groupBy("processing_date", "flight_date").agg(F.count("*").alias("n"))
    late = F.coalesce(F.date_diff(real_day("processing_date"), real_day("flight_date")) > days, F.lit(False))
    return pairs.groupBy("processing_date").agg(
        F.sum("n").alias("rows"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_rows"), F.count_if(late).alias("late_dates")
    )


def duplicate_landings(landings: DataFrame) -> DataFrame:
    """Per landing day, its landings, those that repeat an event landed before, and the events they repeat.

    An event's first landing is the one with the smallest ``landing_id``.
    """
    daily = landings.groupBy("event_id", "processing_date").agg(F.count("*").alias("n"), F.min("landing_id").alias("first"))
    is_first = F.col("first") == F.min("first").over(Window.partitionBy("event_id"))
    repeats = F.col("n") - is_first.cast("bigint")
    return daily.withColumn("again", repeats).groupBy("processing_date").agg(
        F.sum("n").alias("landings"), F.sum("again").alias("repeats"), F.count_if(F.col("again") > 0).alias("repeated_events")
    )


def cancellation_trend(events: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Each day's cancellation percentage beside that of all flights on the ``days`` calendar days before it."""
    flags = events.where(real_day("flight_date").isNotNull()).groupBy("flight_date").agg(
        F.count("*").alias("vuelos_totales"), F.avg("cancelled").alias("mean"), F.sum("cancelled").alias("total"), F.count("cancelled").alias("n")
    )
    before = Window.orderBy(F.unix_date(real_day("flight_date"))).rangeBetween(-days, -1)
    earlier = F.try_divide(F.sum("total").over(before), F.sum("n").over(before)) * 100
    return flags.select("flight_date", "vuelos_totales", (F.col("mean") * 100).alias("porcentaje_promedio"), earlier.alias("porcentaje_previo"))


def departure_minute() -> Column:
    """Minutes from 1970 to a flight's departure by calendar and clock; NULL without a real day or a time ``hhmm``."""
    time = F.col("scheduled_dep_time")
    valid = time.between(0, 2359) & (time % 100 < 60)
    return F.when(valid, F.unix_date(real_day("flight_date")).cast("bigint") * 1440 + F.floor(time / 100) * 60 + time % 100)


def minute_text(minute: str) -> Column:
    """Minutes since 1970 as ``yyyy-MM-dd HH:mm``."""
    day = F.date_from_unix_date(F.floor(F.col(minute) / 1440).cast("int"))
    of_day = F.pmod(F.col(minute), F.lit(1440))
    return F.concat_ws(" ", day.cast("string"), F.format_string("%02d:%02d", F.floor(of_day / 60), of_day % 60))


def next_operated_flights(flights: DataFrame) -> DataFrame:
    """For each cancelled flight, the next departure that operated on its route, and the minutes until then.

    Flights without a real departure or an airport are left out. Each route is
    first reduced to its distinct departure minutes, so one that holds much of
    the data is ordered by its timetable and not by its flights. Going back in
    time, the least operated minute so far is the next one.
    """
    timed = flights.withColumn("minute", departure_minute()).where("minute IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL")
    slot = ["origin", "destination", "minute"]
    operated = F.max(F.when(F.col("cancelled") == 0, F.col("minute"))).alias("operated")
    later = Window.partitionBy("origin", "destination").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    slots = timed.where("cancelled IN (0, 1)").groupBy(*slot).agg(operated).select(*slot, F.min("operated").over(later).alias("next"))
    waiting = timed.where("cancelled = 1").select("event_id", *slot).join(slots, slot)
    return waiting.select(
        "event_id",
        minute_text("minute").alias("departure"),
        F.when(F.col("next").isNotNull(), minute_text("next")).alias("next_departure"),
        (F.col("next") - F.col("minute")).alias("wait_minutes"),
    )
