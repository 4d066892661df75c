"""End-to-end jobs of the lake.

::

    CSV -> parse date -> range filter -> JSON records               extract_job
        -> 14-field event -> keyed messages                          publish_events_job
        -> validate, stamp -> raw zone | error zone                  ingest_job / stream_ingest_job
        -> catalog table -> daily and monthly rollup -> Parquet      register_raw_table_job, report_job

Jobs take explicit locations. Row counts are gathered with ``observe`` on
the action that does the work, so counting never rescans the input.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.functions import event_to_json, format_day, parse_date_or_null
from flightlake.operators.filters import DEFAULT_END, DEFAULT_START, checked_day
from flightlake.operators.projection import events_from_source_object, require_columns
from flightlake.operators.rollups import flight_sums, order_by_period, rollup, rollup_of_sums
from flightlake.operators.validation import classify_messages, classify_records, parse_events
from flightlake.schemas import SOURCE_SCHEMA
from flightlake.session import materialize
from flightlake.sources.catalog import known_keys, register_raw_table, scan_raw_table
from flightlake.sources.csv import scan_csv, typed_column
from flightlake.sources.json_files import (
    MAX_ARRAY_BYTES,
    checked_arrays,
    element_objects,
    read_whole_files,
    write_json_array_files,
    write_json_records,
)
from flightlake.sources.landing_days import DayStore
from flightlake.sources.reports import PARTITION_KEYS, spread_by_key, write_partitioned_parquet
from flightlake.streaming.ingest import (
    DEFAULT_INTERVAL,
    ZonePaths,
    delivered_rows,
    read_record_stream,
    start_landing,
)

log = logging.getLogger("flightlake.jobs")


# --- lake layout --------------------------------------------------------------


@dataclass(frozen=True)
class Lake:
    """Folder layout of one lake under ``root``."""

    root: str

    def _p(self, rel: str) -> str:
        return f"{self.root.rstrip('/')}/{rel}"

    @property
    def extract(self) -> str:
        return self._p("extract")

    @property
    def stream(self) -> str:
        return self._p("stream/flights")

    @property
    def raw(self) -> str:
        return self._p("raw/flights_per_minute")

    @property
    def errors(self) -> str:
        return self._p("errors")

    @property
    def daily(self) -> str:
        return self._p("processed/flights_aggregation_daily")

    @property
    def monthly(self) -> str:
        return self._p("processed/flights_aggregation_monthly")

    @property
    def checkpoints(self) -> str:
        return self._p("checkpoints")

    @property
    def catalog(self) -> str:
        return self._p("catalog")

    @property
    def columns(self) -> DayStore:
        return known_keys(self._p("columns"))

    def zones(self, name: str = "ingest") -> ZonePaths:
        return ZonePaths(self.raw, self.errors, f"{self.checkpoints}/{name}")


def _counter(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0))


# --- extract ------------------------------------------------------------------


def type_known_columns(raw: DataFrame, schema: T.StructType = SOURCE_SCHEMA) -> DataFrame:
    """Convert the columns of ``schema`` that are present; keep the rest as text."""
    types = {f.name: f.dataType for f in schema.fields}
    return raw.select(
        *[
            (typed_column(F.col(f"`{c}`"), types[c]) if c in types else F.col(f"`{c}`")).alias(c)
            for c in raw.columns
        ]
    )


def extract_range(source: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Source rows whose FL_DATE lies in ``[start, end]`` (midnight bounds),
    every column kept and FL_DATE rewritten as ``yyyy-MM-dd``."""
    require_columns(source, ["FL_DATE"])
    ts = parse_date_or_null(F.col("FL_DATE"))
    lo = F.lit(checked_day(start)).cast("timestamp_ntz")
    hi = F.lit(checked_day(end)).cast("timestamp_ntz")
    return (
        source.withColumn("__ts", ts)
        .where((F.col("__ts") >= lo) & (F.col("__ts") <= hi))
        .withColumn("FL_DATE", format_day(F.col("__ts")))
        .drop("__ts")
    )


@dataclass
class ExtractRun:
    source_rows: int
    extracted_rows: int
    output: str


def extract_job(
    spark: SparkSession,
    csv_path: str | list[str],
    out_path: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    *,
    as_array: bool = False,
    max_objects: int = 100_000,
    max_bytes: int = MAX_ARRAY_BYTES,
    multi_line: bool = True,
    null_tokens: Sequence[str] = (),
    same_header: bool = False,
) -> ExtractRun:
    """Cut ``[start, end]`` out of the source CSV and write the survivors as
    JSON records (lines by default, bounded array files with ``as_array``),
    null fields kept and non-ASCII unescaped. Logs the extracted row count.

    ``multi_line=False`` reads a source without quoted line breaks as
    splittable files, so one large file is read by many tasks; with the
    default, fields may span lines and each file is read by one task.
    ``null_tokens`` lists source texts that mean "missing", and
    ``same_header`` saves the pass that looks for different column orders
    (see :func:`scan_csv`)."""
    scanned = scan_csv(spark, csv_path, multi_line=multi_line, null_tokens=null_tokens, same_header=same_header)
    source, seen = _counter(scanned, "source")
    kept, extracted = _counter(type_known_columns(extract_range(source, start, end)), "extracted")
    if as_array:
        write_json_array_files(kept, out_path, max_objects, max_bytes=max_bytes)
    else:
        write_json_records(kept, out_path)
    run = ExtractRun(_rows(seen), _rows(extracted), out_path)
    log.info("extract: %d of %d source rows from %s to %s written to %s",
             run.extracted_rows, run.source_rows, start, end, out_path)
    return run


# --- publish ------------------------------------------------------------------


#: What became of a message or of an extract file; the stream folder is partitioned by it.
SENT, REJECTED = "sent", "rejected"


def _publish(messages: DataFrame, target: str) -> tuple[int, int]:
    """Append messages to the stream folder; returns how many were sent and how many rejected."""
    seen = Observation("published")
    sent = F.col("outcome") == SENT
    counted = messages.observe(seen, F.count_if(sent).alias("sent"), F.count_if(~sent).alias("rejected"))
    counted.write.mode("append").partitionBy("outcome").json(target)
    return int(seen.get.get("sent", 0)), int(seen.get.get("rejected", 0))


def publish_events(
    events: DataFrame, target: str, key: str = "flight_date", *, message_id: Column | None = None
) -> int:
    """Append one keyed message per event row to the stream folder ``target``.

    Messages are JSON lines of ``message_id`` (when given), ``key`` (the
    ``key`` column as text; the flight date by default) and ``value`` (the 14
    event fields as one JSON object in field order, nulls kept). Returns the
    number of messages sent, counted during the write itself.
    """
    mid = message_id if message_id is not None else F.lit(None).cast("string")
    messages = events.select(
        mid.alias("message_id"), F.col(key).cast("string").alias("key"), event_to_json().alias("value"), F.lit(SENT).alias("outcome")
    )
    return _publish(messages, target)[0]


@dataclass
class PublishRun:
    sent: int
    rejected_files: int
    target: str


def publish_events_job(
    spark: SparkSession, files: DataFrame, target: str, *, id_col: str = "file_id"
) -> PublishRun:
    """Append one keyed message per extract row object to the stream folder
    ``target``; ``message_id`` is the file id and the position in the file.

    Files that are not valid JSON arrays publish nothing. The same write puts
    their ids, as ``message_id``, into the partition ``outcome=rejected``,
    which readers of the stream leave out. A source key missing from an object
    fails the job, naming it.
    """
    elements = element_objects(checked_arrays(files, id_col=id_col), id_col=id_col, with_invalid=True)
    rejected = F.col("object").isNull()
    events = elements.select(id_col, F.when(~rejected, F.col("position")).alias("position"), rejected.alias("rejected"),
                             *events_from_source_object(F.col("object")))
    messages = events.select(
        F.concat_ws(":", F.col(id_col).cast("string"), F.col("position").cast("string")).alias("message_id"),
        F.col("flight_date").alias("key"),
        F.when(~F.col("rejected"), event_to_json()).alias("value"),
        F.when(F.col("rejected"), REJECTED).otherwise(SENT).alias("outcome"),
    )
    run = PublishRun(*_publish(messages, target), target)
    log.info("publish: %d messages sent to %s; %d files were not valid JSON arrays",
             run.sent, target, run.rejected_files)
    return run


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Published messages read back: ``message_id``, ``key``, the 14 event
    fields parsed from ``value``."""
    msgs = spark.read.schema(MESSAGE_FILE_SCHEMA).json(path).where(F.col("outcome") == SENT)
    return msgs.select("message_id", "key", *parse_events(F.col("value")))


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Extract files as ``(file_id, content)`` with the file path as id."""
    return read_whole_files(spark, path).withColumnRenamed("file_path", "file_id")


# --- ingest ---------------------------------------------------------------------

MESSAGE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)


def clock_column(clock: dt.datetime | None) -> Column:
    """The run's clock: a fixed instant (naive values are taken as UTC) or,
    by default, the current time."""
    if clock is None:
        return F.current_timestamp()
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    return F.lit(clock).cast("timestamp")


@dataclass
class IngestRun:
    """The landing query of one ingest and, once it has finished, the rows it
    landed and rejected (None while running)."""

    query: StreamingQuery
    landed: int | None = None
    rejected: int | None = None


def _land(spark: SparkSession, classified: DataFrame, zones: ZonePaths, *, available_now: bool, **options) -> IngestRun:
    if not available_now:
        return IngestRun(start_landing(classified, zones, available_now=False, **options))
    before = delivered_rows(spark, zones)
    query = start_landing(classified, zones, **options)
    query.awaitTermination()
    after = delivered_rows(spark, zones)
    return IngestRun(query, after[0] - before[0], after[1] - before[1])


def ingest_job(
    spark: SparkSession,
    messages_path: str,
    zones: ZonePaths,
    *,
    clock: dt.datetime | None = None,
    available_now: bool = True,
) -> IngestRun:
    """Consume published messages as a stream, validate and stamp each, land
    accepted events in the raw zone and quarantine the rest by error type."""
    stream = spark.readStream.schema(MESSAGE_FILE_SCHEMA).json(messages_path).where(F.col("outcome") == SENT)
    classified = classify_messages(stream, clock_column(clock))
    return _land(spark, classified, zones, available_now=available_now, record_id="message_id", data="value")


def stream_ingest_job(
    spark: SparkSession,
    source: str,
    zones: ZonePaths,
    *,
    fmt: str = "parquet",
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> IngestRun:
    """Consume the record stream, validate each record, stamp the UTC day of
    its arrival, land accepted records and quarantine the rest. Restarting on
    the same checkpoint picks up exactly the records not yet landed.

    Delivery buffering: a continuous run (``available_now=False``) flushes
    every ``interval``; a micro-batch can also be bounded by files or bytes
    of input. ``transform`` takes the place of the validation: it adds
    ``text``, ``error_type`` and ``processing_date`` to the records it keeps."""
    stream = read_record_stream(
        spark, source, fmt=fmt,
        max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger,
    )
    return _land(spark, (transform or classify_records)(stream), zones, available_now=available_now, interval=interval)


RAW_ZONE_TEXT_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("processing_date", T.StringType())]
)


def read_raw_zone(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw-zone lines as the 14 event fields plus processing_date."""
    lines = spark.read.schema(RAW_ZONE_TEXT_SCHEMA).text(path)
    return lines.select(*parse_events(F.col("value")), "processing_date")


ERROR_FILE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("raw_data", T.StringType()),
        T.StructField("processing_date", T.StringType()),
        T.StructField("error_type", T.StringType()),
    ]
)


def read_error_zone(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined records read back from the error zone."""
    return spark.read.schema(ERROR_FILE_SCHEMA).json(path).select(*ERROR_FILE_SCHEMA.fieldNames())


# --- catalog and reports ----------------------------------------------------------


def register_raw_table_job(
    spark: SparkSession, database: str, table: str, path: str, *, database_location: str | None = None, known: DayStore | None = None
) -> str:
    """Create the database if absent and register the raw zone with all its
    partitions as ``database.table``; returns the table name. ``known`` saves
    reading landing days again (see :func:`register_raw_table`)."""
    name = register_raw_table(spark, database, table, path, database_location=database_location, known=known)
    log.info("registered %s over %s", name, path)
    return name


@dataclass
class ReportRun:
    rows_read: int
    rows_aggregated: int
    output_path: str
    result: DataFrame = field(repr=False)


def report_job(
    spark: SparkSession,
    table: str,
    output_path: str,
    grain: str = "daily",
    *,
    database: str | None = None,
    mode: str = "overwrite",
) -> ReportRun:
    """Read the raw table by name and write the daily or monthly rollup as
    Snappy Parquet partitioned by ``flight_date`` or ``mes``.

    Prints the input schema and logs rows read and rows aggregated, both
    observed while the job runs. The table is scanned once: the rollup (one
    row per day or month, so bounded by the calendar rather than the data)
    is checkpointed to the shared checkpoint folder, then written and
    returned from there. The global sort of the returned result is left out
    of the write: partitioned output has no order, and skipping it saves a
    range shuffle. ``mode="overwrite"`` replaces only the
    partitions written; ``mode="append"`` adds rows next to earlier runs.
    """
    name = f"{database}.{table}" if database else table
    events, read = _report_input(spark, name)
    return _written_report(materialize(rollup(events, grain, sort=False)), read, output_path, grain, mode)


def report_jobs(spark: SparkSession, table: str, lake: Lake) -> tuple[ReportRun, ReportRun]:
    """Write the daily and the monthly report of ``lake`` from one scan of the raw table.

    The scan gives sums of flights per flight date; both reports add these up,
    so the monthly percentage is weighted by flight like that of
    :func:`report_job`.
    """
    events, read = _report_input(spark, table)
    sums = materialize(flight_sums(events, "flight_date"))
    return (
        _written_report(materialize(rollup_of_sums(sums, "daily")), read, lake.daily, "daily"),
        _written_report(materialize(rollup_of_sums(sums, "monthly")), read, lake.monthly, "monthly"),
    )


def _report_input(spark: SparkSession, name: str) -> tuple[DataFrame, Observation]:
    log.info("report input: table %s", name)
    spark.table(name).printSchema()
    return _counter(scan_raw_table(spark, name), "read")


def _written_report(periods: DataFrame, read: Observation, path: str, grain: str, mode: str = "overwrite") -> ReportRun:
    key = PARTITION_KEYS[grain]
    result, aggregated = _counter(spread_by_key(periods, key), "aggregated")
    write_partitioned_parquet(result, path, key, mode)
    run = ReportRun(_rows(read), _rows(aggregated), path, order_by_period(periods, key))
    log.info("report %s: %d rows read, %d rows aggregated, written to %s", grain, run.rows_read, run.rows_aggregated, path)
    return run


# --- whole runs -------------------------------------------------------------------------

STAGES = ("source", "extracted", "sent", "landed", "rejected", "read", "daily", "monthly")


@dataclass
class LakeRun:
    stage_rows: dict[str, int]
    lake: Lake
    table: str
    daily: ReportRun
    monthly: ReportRun


def stage_row_counts(spark: SparkSession, run: LakeRun) -> DataFrame:
    """The audit table of one lake run: ``stage`` and ``rows`` per stage."""
    rows = [(stage, int(run.stage_rows[stage])) for stage in STAGES if stage in run.stage_rows]
    return spark.createDataFrame(rows, "stage string, rows bigint")


def lake_refresh_job(
    spark: SparkSession,
    csv_path: str | list[str],
    lake: Lake,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    *,
    clock: dt.datetime | None = None,
    database: str = "flights_db",
    table: str = "flights_per_minute",
) -> LakeRun:
    """Run the lake from source CSV to reports: extract the range as JSON
    array files, publish keyed messages, ingest them into the raw and error
    zones, register the raw table and write the daily and monthly rollups.
    Logs the row count of every stage. Each run keeps its extract in a folder
    of its own and publishes only that, so runs can follow one another."""
    extract = f"{lake.extract}/{start}_{end}_{uuid.uuid4().hex}"
    ex = extract_job(spark, csv_path, extract, start, end, as_array=True)
    pub = publish_events_job(spark, read_extract_files(spark, extract), lake.stream)
    ingest = ingest_job(spark, lake.stream, lake.zones(), clock=clock)
    name = register_raw_table_job(spark, database, table, lake.raw, database_location=lake.catalog, known=lake.columns)
    daily, monthly = report_jobs(spark, name, lake)
    counts = dict(zip(STAGES, (ex.source_rows, ex.extracted_rows, pub.sent, ingest.landed, ingest.rejected,
                               daily.rows_read, daily.rows_aggregated, monthly.rows_aggregated)))
    for stage, rows in counts.items():
        log.info("stage %-9s %d rows", stage, rows)
    return LakeRun(counts, lake, name, daily, monthly)


def stream_to_reports_job(
    spark: SparkSession,
    source: str,
    lake: Lake,
    *,
    fmt: str = "parquet",
    database: str = "flights_db",
    table: str = "flights_per_minute",
) -> LakeRun:
    """Run the lake from the record stream to reports: ingest the stream into
    the raw and error zones, register the raw table, write both rollups."""
    ingest = stream_ingest_job(spark, source, lake.zones("stream"), fmt=fmt)
    name = register_raw_table_job(spark, database, table, lake.raw, database_location=lake.catalog, known=lake.columns)
    daily, monthly = report_jobs(spark, name, lake)
    counts = {"landed": ingest.landed, "rejected": ingest.rejected, "read": daily.rows_read,
              "daily": daily.rows_aggregated, "monthly": monthly.rows_aggregated}
    for stage, rows in counts.items():
        log.info("stage %-9s %d rows", stage, rows)
    return LakeRun(counts, lake, name, daily, monthly)
