"""Streaming queries over the keyed record stream, and envelope delivery.

Each query runs its streams to completion (``availableNow``) in a fresh
folder under the shared checkpoint root and returns what the sinks hold.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions import flight_label
from flightlake.operators.validation import (
    accepted_events,
    classify_records,
    delivery_split,
    parse_events,
    transform_records,
)
from flightlake.plans.jobs import (
    Lake,
    read_error_zone,
    read_raw_zone,
    stream_ingest_job,
    stream_to_reports_job,
)
from flightlake.session import run_dir
from flightlake.sources.tables import read_table, stream_path, table_path
from flightlake.streaming.ingest import (
    event_stream_view,
    read_record_stream,
    trigger_options,
    write_error_zone,
    write_raw_zone,
)
from flightlake.streaming.rollups import error_counts, read_latest_result, start_complete_sink, streaming_rollup


def _source(data_dir: str) -> str:
    return stream_path(table_path(data_dir, "stream_records"))


def event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record stream consumed as key and value text, landed as Parquet."""
    work = run_dir(spark, "event-stream")
    view = event_stream_view(read_record_stream(spark, _source(data_dir)))
    q = (
        view.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(**trigger_options(True))
        .start(f"{work}/out")
    )
    q.awaitTermination()
    return spark.read.schema(view.schema).parquet(f"{work}/out")


def stream_ingested_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the record stream; returns the raw zone read back as events."""
    lake = Lake(run_dir(spark, "stream-ingest"))
    stream_ingest_job(spark, _source(data_dir), lake.zones())
    return read_raw_zone(spark, lake.raw)


FEED_SCHEMA = "flight_date string, label string, cancellation_code string, processing_date string"


def cancelled_flight_lines(records: DataFrame) -> DataFrame:
    """A record transform for a feed of cancelled flights.

    Records that fail validation stay rejected, cancelled flights land as a
    short object of date, label and code, and all other events are dropped.
    """
    events = classify_records(records).select("*", F.struct(*parse_events(F.col("text"))).alias("event"))
    label = flight_label("event.airline_code", "event.flight_number", "event.origin", "event.destination")
    line = F.struct("event.flight_date", label.alias("label"), "event.cancellation_code")
    kept = events.where(F.col("error_type").isNotNull() | (F.col("event.cancelled") == 1))
    return kept.withColumn("text", F.to_json(line, {"ignoreNullFields": "false"})).drop("event")


def cancelled_flight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the record stream through :func:`cancelled_flight_lines`; returns the lines that landed."""
    lake = Lake(run_dir(spark, "cancelled-feed"))
    stream_ingest_job(spark, _source(data_dir), lake.zones(), transform=cancelled_flight_lines)
    return spark.read.schema(FEED_SCHEMA).json(lake.raw).select("flight_date", "label", "cancellation_code", "processing_date")


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the record stream; returns the error zone read back."""
    lake = Lake(run_dir(spark, "error-zone"))
    stream_ingest_job(spark, _source(data_dir), lake.zones())
    return read_error_zone(spark, lake.errors)


def _run_aggregate(spark: SparkSession, label: str, aggregated: DataFrame) -> DataFrame:
    work = run_dir(spark, label)
    start_complete_sink(aggregated, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return read_latest_result(spark, f"{work}/out", aggregated.schema)


def streaming_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of quarantined records per error type (final result)."""
    classified = classify_records(read_record_stream(spark, _source(data_dir)))
    return _run_aggregate(spark, "error-counts", error_counts(classified))


def streaming_daily_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily statistics over accepted stream events (final result)."""
    events = accepted_events(classify_records(read_record_stream(spark, _source(data_dir))))
    return _run_aggregate(spark, "stream-daily", streaming_rollup(events, "daily"))


def streaming_monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running monthly statistics over accepted stream events (final result)."""
    events = accepted_events(classify_records(read_record_stream(spark, _source(data_dir))))
    return _run_aggregate(spark, "stream-monthly", streaming_rollup(events, "monthly"))


def stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record stream to reports; returns the daily rows the run wrote."""
    lake = Lake(run_dir(spark, "stream-reports"))
    run = stream_to_reports_job(spark, _source(data_dir), lake)
    return run.daily.result


def deliver_responses(responses: DataFrame, lake: Lake) -> None:
    """Put classified transform responses (see :func:`delivery_split`) into the raw zone or the error zone.

    Each response is worked out once for both zones. Filtering the responses
    themselves would repeat the whole transform in each zone's filter. They are
    held on the executors' disks, so a task needs no more memory for large inputs.
    """
    error = F.col("delivery_error")
    held = responses.select(
        "processing_date",
        F.when(error.isNull(), F.col("line")).alias("value"),
        F.col("recordId").alias("record_id"),
        F.when(error.isNotNull(), F.col("data_out")).alias("raw_data"),
        error.alias("error_type"),
    ).persist(StorageLevel.DISK_ONLY)
    try:
        write_raw_zone(held.where(F.col("error_type").isNull()), lake.raw)
        failed = held.where(F.col("error_type").isNotNull())
        write_error_zone(failed.select("record_id", "raw_data", "processing_date", "error_type"), lake.errors)
    finally:
        held.unpersist()


def delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver transform responses: object records land as JSON lines under
    their processing-date partition, all others go to the error zone.
    Returns the landed lines read back (processing_date, line)."""
    lake = Lake(run_dir(spark, "delivery"))
    deliver_responses(delivery_split(transform_records(read_table(spark, data_dir, "transform_batches"))), lake)
    back = spark.read.schema("value string, processing_date string").text(lake.raw)
    return back.select("processing_date", F.col("value").alias("line"))
