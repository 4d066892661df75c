"""Jobs that keep the reports right when flights land late, twice or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions import format_day, parse_date_or_null
from flightlake.operators.analyses import next_operated_flights
from flightlake.operators.projection import project_flight_event
from flightlake.operators.rollups import DAILY_PERCENT, cancellation_measures, daily_cancellations
from flightlake.plans.analyses import MEASURES_SQL, REAL_DAY_SQL
from flightlake.plans.jobs import report_job
from flightlake.plans.records import FORMATTED_FLIGHT_DATES_SQL
from flightlake.plans.warehouse import DATABASE
from flightlake.schemas import EVENT_FIELD_SOURCES, EVENT_FIELDS
from flightlake.session import materialize, run_dir
from flightlake.sources.catalog import register_raw_table
from flightlake.sources.json_files import write_json_records
from flightlake.sources.reports import write_partitioned_parquet
from flightlake.sources.tables import read_table

#: First landing day that the written daily report does not hold yet.
REVISED_FROM = "2025-02-20"

DEDUPLICATED_REPORT_SQL = f"""
SELECT flight_date, {MEASURES_SQL} AS porcentaje_promedio, sum(repeats)::BIGINT AS repeats
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) - 1 AS repeats FROM event_landings
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landing_id) = 1)
GROUP BY flight_date"""

LANDING_GAPS_SQL = f"""
WITH days AS ({FORMATTED_FLIGHT_DATES_SQL}),
events AS (
    SELECT day AS flight_date, {", ".join(f"{source} AS {name}" for source, name in EVENT_FIELD_SOURCES[1:])}, 1 AS sent, 0 AS landed
    FROM flight_rows JOIN days ON flight_rows.FL_DATE IS NOT DISTINCT FROM days.fl_date
    UNION ALL SELECT {", ".join(EVENT_FIELDS)}, 0, 1 FROM landed_flights),
counted AS (SELECT {", ".join(EVENT_FIELDS)}, sum(sent) AS sent, sum(landed) AS landed FROM events GROUP BY ALL)
SELECT flight_date, sum(sent)::BIGINT AS source_rows, sum(landed)::BIGINT AS landed_rows, sum(least(sent, landed))::BIGINT AS matched,
    sum(sent - least(sent, landed))::BIGINT AS missing, sum(landed - least(sent, landed))::BIGINT AS surplus
FROM counted GROUP BY flight_date"""

REPORT_REVISION_SQL = f"""
SELECT flight_date, count(*) FILTER (late) AS new_rows,
    sum(cancelled) FILTER (NOT late) AS vuelos_cancelados_previo, sum(cancelled) AS vuelos_cancelados,
    nullif(count(*) FILTER (NOT late), 0) AS vuelos_totales_previo, count(*) AS vuelos_totales,
    avg(cancelled) FILTER (NOT late) * 100 AS porcentaje_promedio_previo, avg(cancelled) * 100 AS porcentaje_promedio
FROM (SELECT *, coalesce(processing_date >= '{REVISED_FROM}', false) AS late FROM landed_flights)
GROUP BY flight_date HAVING count(*) FILTER (late) > 0"""

NEXT_OPERATED_FLIGHT_SQL = f"""
WITH once AS (SELECT * FROM event_landings QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landing_id) = 1),
flights AS (
    SELECT event_id, cancelled, origin, destination,
        try_cast(flight_date AS DATE)::TIMESTAMP + to_minutes(scheduled_dep_time // 100 * 60 + scheduled_dep_time % 100) AS departure
    FROM once WHERE {REAL_DAY_SQL} AND scheduled_dep_time BETWEEN 0 AND 2359 AND scheduled_dep_time % 100 < 60
        AND origin IS NOT NULL AND destination IS NOT NULL)
SELECT f.event_id, strftime(f.departure, '%Y-%m-%d %H:%M') AS departure, strftime(min(o.departure), '%Y-%m-%d %H:%M') AS next_departure,
    date_diff('minute', f.departure, min(o.departure)) AS wait_minutes
FROM flights f LEFT JOIN flights o ON o.cancelled = 0 AND o.origin = f.origin AND o.destination = f.destination AND o.departure > f.departure
WHERE f.cancelled = 1 GROUP BY f.event_id, f.departure"""


def first_landings(landings: DataFrame) -> DataFrame:
    """The landing with the smallest ``landing_id`` of each ``event_id``, all columns, and how many ``repeats`` it had."""
    others = [c for c in landings.columns if c != "landing_id"]
    kept = landings.groupBy("event_id").agg(F.min(F.struct("landing_id", *others)).alias("first"), (F.count("*") - 1).alias("repeats"))
    return kept.select("first.*", "repeats")


def deduplicated_report_job(spark: SparkSession, landings: DataFrame, root: str, table: str, *, database: str = DATABASE) -> DataFrame:
    """Write each flight event once as ``database.table`` and both reports from it, all under ``root``.

    Returns the daily report with ``repeats``, the landings left out for the
    events of each flight date.
    """
    first_landings(landings).write.parquet(f"{root}/{table}")
    name = register_raw_table(spark, database, table, f"{root}/{table}", fmt="parquet", database_location=f"{root}/catalog")
    report_job(spark, name, f"{root}/monthly", "monthly")
    daily = report_job(spark, name, f"{root}/daily", "daily").result
    repeats = spark.table(name).groupBy(F.col("flight_date").alias("day")).agg(F.sum("repeats").alias("repeats"))
    return daily.join(repeats, F.col("flight_date").eqNullSafe(F.col("day"))).drop("day")


def compare_landings(events: DataFrame, landed: DataFrame) -> DataFrame:
    """Each distinct event of either side with its number of rows in both, ``sent`` and ``landed``; NULL equals NULL.

    Most events are distinct, so counting them before the shuffle would hold a
    whole input split in memory and save nothing.
    """
    sides = [df.select(*EVENT_FIELDS, F.lit(sent).alias("sent"), F.lit(1 - sent).alias("landed")) for df, sent in ((events, 1), (landed, 0))]
    return sides[0].union(sides[1]).repartition(*EVENT_FIELDS).groupBy(*EVENT_FIELDS).agg(F.sum("sent").alias("sent"), F.sum("landed").alias("landed"))


def landing_gap_job(events: DataFrame, landed: DataFrame, out: str) -> DataFrame:
    """Write the events that never landed to ``out`` as JSON records, each as often as it is missing.

    Returns source, landed, matched, missing and surplus rows per flight date.
    """
    counted = materialize(compare_landings(events, landed))
    missing = counted.where("sent > landed").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("sent") - F.col("landed"))))
    write_json_records(missing.select(*EVENT_FIELDS), out)
    matched = F.least("sent", "landed")
    return counted.groupBy("flight_date").agg(
        F.sum("sent").alias("source_rows"),
        F.sum("landed").alias("landed_rows"),
        F.sum(matched).alias("matched"),
        F.sum(F.col("sent") - matched).alias("missing"),
        F.sum(F.col("landed") - matched).alias("surplus"),
    )


def revise_daily_report(events: DataFrame, path: str, landed_from: str) -> DataFrame:
    """Bring the daily report at ``path`` up to date with rows that landed on ``landed_from`` or later.

    Only the partitions of flight dates with new rows are written. NULL and
    empty dates share a partition, so new rows of one rewrite both. Returns
    the revised figures beside the previous ones (``_previo``), which are NULL
    for a date that had no rows.
    """
    late = F.coalesce(F.col("processing_date") >= landed_from, F.lit(False))
    partition = F.nullif(F.col("flight_date"), F.lit(""))
    changed = events.where(late).select(partition.alias("changed")).distinct()
    old = F.when(~late, F.col("cancelled"))
    figures = materialize(
        events.join(changed, partition.eqNullSafe(F.col("changed")), "left_semi")
        .groupBy("flight_date")
        .agg(
            *cancellation_measures(percent_name=DAILY_PERCENT),
            F.count_if(late).alias("new_rows"),
            F.sum(old).alias("vuelos_cancelados_previo"),
            F.nullif(F.count_if(~late), F.lit(0)).alias("vuelos_totales_previo"),
            (F.avg(old) * 100).alias("porcentaje_promedio_previo"),
        )
    )
    report = figures.select("flight_date", "vuelos_cancelados", "vuelos_realizados", "vuelos_totales", DAILY_PERCENT)
    write_partitioned_parquet(report, path, "flight_date", one_row_per_key=True)
    measures = ("vuelos_cancelados", "vuelos_totales", DAILY_PERCENT)
    return figures.where("new_rows > 0").select("flight_date", "new_rows", *(c for m in measures for c in (f"{m}_previo", m)))


def deduplicated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports over the event landings with every producer retry counted once."""
    return deduplicated_report_job(spark, read_table(spark, data_dir, "event_landings"), run_dir(spark, "deduplicated"), "flights_once")


def landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source flights that never reached the raw table, per flight date."""
    source = read_table(spark, data_dir, "flight_rows").withColumn("FL_DATE", format_day(parse_date_or_null("FL_DATE")))
    return landing_gap_job(project_flight_event(source), read_table(spark, data_dir, "landed_flights"), run_dir(spark, "missing-events"))


def report_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report over the earlier landing days, then revise it with the last ones."""
    events, path = read_table(spark, data_dir, "landed_flights"), run_dir(spark, "revised-report")
    earlier = events.where(F.coalesce(F.col("processing_date") < REVISED_FROM, F.lit(True)))
    write_partitioned_parquet(daily_cancellations(earlier, sort=False), path, "flight_date", one_row_per_key=True)
    return revise_daily_report(events, path, REVISED_FROM)


def next_operated_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the passengers of each cancelled flight had to wait for the next one on their route."""
    landings = read_table(spark, data_dir, "event_landings")
    columns = ("event_id", "landing_id", "flight_date", "scheduled_dep_time", "origin", "destination", "cancelled")
    return next_operated_flights(first_landings(landings.select(*columns)))
