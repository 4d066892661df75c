"""Ingest the keyed record stream into the raw zone and the error zone."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flightlake.functions.records import utf8_text
from flightlake.operators.validation import error_rows, raw_zone_lines

STREAM_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("sequence_number", T.StringType()),
        T.StructField("shard_id", T.StringType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("approximate_arrival_ts", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
    ]
)

# Delivery buffering: flush every 60 seconds when running continuously.
DEFAULT_INTERVAL = "60 seconds"


def trigger_options(available_now: bool, interval: str = DEFAULT_INTERVAL) -> dict:
    """``availableNow`` drains what is there and stops; otherwise a
    processing-time trigger buffers records for ``interval``."""
    return {"availableNow": True} if available_now else {"processingTime": interval}


def read_record_stream(
    spark: SparkSession,
    source: str,
    *,
    fmt: str = "parquet",
    schema: T.StructType = STREAM_RECORD_SCHEMA,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream raw records (sequence number, shard, key, arrival time, bytes)
    from record files landing under ``source`` (a folder or glob).

    A micro-batch can be bounded by file count or by bytes (the delivery
    buffer's size limit); Spark accepts one of the two, not both.
    """
    if max_files_per_trigger and max_bytes_per_trigger:
        raise ValueError("bound a micro-batch by files or by bytes, not both")
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(source)


def records_from_kafka(messages: DataFrame) -> DataFrame:
    """Messages of Spark's Kafka source as stream records.

    ``shard_id`` is ``topic:partition``; ``sequence_number`` is the offset,
    zero-padded to 20 digits so that text order is offset order within a
    shard; ``partition_key`` is the message key as UTF-8 text (NULL if it is
    not UTF-8); ``approximate_arrival_ts`` is the broker timestamp and
    ``data`` the value bytes. Works on streams and batches alike, e.g.
    ``records_from_kafka(spark.readStream.format("kafka").option(...).load())``.
    """
    return messages.select(
        F.lpad(F.col("offset").cast("string"), 20, "0").alias("sequence_number"),
        F.concat_ws(":", F.col("topic"), F.col("partition").cast("string")).alias("shard_id"),
        utf8_text(F.col("key")).alias("partition_key"),
        F.col("timestamp").alias("approximate_arrival_ts"),
        F.col("value").alias("data"),
    )


def read_event_stream(spark: SparkSession, source: str, **options) -> DataFrame:
    """The keyed record stream as ``sequence_number``, ``key``, ``value``
    (UTF-8 text or NULL) and ``arrival_ts``."""
    return event_stream_view(read_record_stream(spark, source, **options))


def transform_stream(records: DataFrame, transform=None) -> DataFrame:
    """Apply a stateless record transform to a stream (by default the record
    validation and landing-day stamp), the hook a delivery service offers."""
    from flightlake.operators.validation import classify_records

    return records.transform(transform or classify_records)


def event_stream_view(records: DataFrame) -> DataFrame:
    """Records as key and value text: value is NULL when the bytes are not
    well-formed UTF-8 (never replacement characters)."""
    return records.select(
        "sequence_number",
        F.col("partition_key").alias("key"),
        utf8_text(F.col("data")).alias("value"),
        F.col("approximate_arrival_ts").alias("arrival_ts"),
    )


@dataclass(frozen=True)
class ZonePaths:
    """Where one ingest lands data and keeps its checkpoints."""

    raw: str
    errors: str
    checkpoints: str


#: One row per finished micro-batch: where it belongs, and the rows it put into each zone.
BATCH_SCHEMA = "batch string, landed bigint, rejected bigint"


def landed_batches(spark: SparkSession, zones: ZonePaths) -> DataFrame:
    """The records of all micro-batches that are complete in both zones (see ``BATCH_SCHEMA``)."""
    path = f"{zones.checkpoints}/batches"
    spark.createDataFrame([], BATCH_SCHEMA).write.mode("append").parquet(path)
    return spark.read.schema(BATCH_SCHEMA).parquet(path)


def delivered_rows(spark: SparkSession, zones: ZonePaths) -> tuple[int, int]:
    """How many records an ingest has landed and how many rejected so far, over all its runs."""
    totals = (F.coalesce(F.sum(c), F.lit(0)) for c in ("landed", "rejected"))
    return tuple(landed_batches(spark, zones).agg(*totals).first())


def land_batch(classified: DataFrame, zones: ZonePaths, batch: str, *, record_id: str = "sequence_number", data: str = "data") -> None:
    """Put one micro-batch of classified records into both zones.

    Its files lie in folders ``batch=...`` of their own below the landing day
    or error type. Landing the same batch again replaces exactly these, so a
    batch that broke off half way can be repeated; one that has its record in
    :func:`landed_batches` is left as it is.
    """
    spark = classified.sparkSession
    if not landed_batches(spark, zones).where(F.col("batch") == batch).isEmpty():
        return
    failed = F.col("error_type").isNotNull()
    # Only rejected records are still needed as they came.
    source = sorted({record_id, data} - {"text", "error_type", "processing_date"})
    held = classified.select("text", "error_type", "processing_date", *[F.when(failed, F.col(c)).alias(c) for c in source]).persist()
    try:
        counts = held.agg(F.count_if(~failed), F.count_if(failed)).first()
        for rows, key, fmt, path in (
            (raw_zone_lines(held), "processing_date", "text", zones.raw),
            (error_rows(held, record_id=record_id, data=data), "error_type", "json", zones.errors),
        ):
            writer = rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.option("ignoreNullFields", False).partitionBy(key, "batch").format(fmt).save(path)
    finally:
        held.unpersist()
    record = spark.createDataFrame([(batch, *counts)], BATCH_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{zones.checkpoints}/batches")


def start_landing(
    classified: DataFrame,
    zones: ZonePaths,
    *,
    record_id: str = "sequence_number",
    data: str = "data",
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start the ingest of classified records into the raw and the error zone.

    Accepted records land as one-line JSON text under
    ``processing_date=yyyy-MM-dd/`` (uncompressed), rejected ones as JSON under
    ``error_type=.../``. Each micro-batch is read and validated once for both
    zones; :func:`land_batch` makes its repetition after a restart harmless.
    The landing day is a partition column of the writer, not a shuffle key:
    every task writes its own file per day, so a day holding a whole batch
    never funnels into one task. ``interval`` is the flush period of a
    continuously running ingest (``available_now=False``).
    """
    source = sha256(zones.checkpoints.encode()).hexdigest()[:12]

    def land(batch: DataFrame, number: int) -> None:
        land_batch(batch, zones, f"{source}-{number}", record_id=record_id, data=data)

    return (
        classified.writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{zones.checkpoints}/landing")
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def write_raw_zone(lines: DataFrame, path: str, *, mode: str = "append") -> None:
    """Batch counterpart of the raw-zone sink: ``value`` text lines under
    ``processing_date=yyyy-MM-dd/``, uncompressed."""
    lines.select("value", "processing_date").write.mode(mode).partitionBy("processing_date").text(path)


def write_error_zone(errors: DataFrame, path: str, *, mode: str = "append") -> None:
    """Batch counterpart of the error-zone sink: JSON rows under
    ``error_type=.../``, null fields kept."""
    errors.write.mode(mode).partitionBy("error_type").option("ignoreNullFields", False).json(path)
