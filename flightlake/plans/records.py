"""Record-level queries: source dates, stream validation and the transform envelope.

``flight_rows`` is the source CSV as rows, ``stream_records`` the keyed
message stream (raw bytes per record) and ``transform_batches`` the
record-transform invocations of the delivery service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions import (
    decode_record,
    format_day,
    frame_record,
    parse_date_or_null,
    strict_json_valid,
    utc_day,
    utf8_text,
)
from flightlake.operators.fields import field_kinds
from flightlake.operators.projection import project_flight_event
from flightlake.operators.validation import (
    ERROR_TYPES,
    classify_records,
    record_kind,
    transform_records,
)
from flightlake.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_records")


def _request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request record: invocation_id, position, recordId, data."""
    batches = read_table(spark, data_dir, "transform_batches")
    return batches.select("invocation_id", F.posexplode("records").alias("position", "r")).select(
        "invocation_id",
        F.col("position").cast("int").alias("position"),
        F.col("r.recordId").alias("recordId"),
        F.col("r.data").alias("data"),
    )


def parsed_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct source FL_DATE and its parsed timestamp (NULL if unreadable)."""
    dates = read_table(spark, data_dir, "flight_rows").select("FL_DATE").distinct()
    return dates.select(
        F.col("FL_DATE").alias("fl_date"), parse_date_or_null("FL_DATE").alias("parsed")
    )


def formatted_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct source FL_DATE and its ``yyyy-MM-dd`` day text."""
    dates = read_table(spark, data_dir, "flight_rows").select("FL_DATE").distinct()
    return dates.select(
        F.col("FL_DATE").alias("fl_date"), format_day(parse_date_or_null("FL_DATE")).alias("day")
    )


def source_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows projected to the 14 event fields."""
    return project_flight_event(read_table(spark, data_dir, "flight_rows"))


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transform request record decoded from base64 to UTF-8 text."""
    reqs = _request_records(spark, data_dir)
    d = decode_record(F.col("data"))
    return reqs.select(
        "invocation_id", "position", "recordId",
        d.getField("text").alias("text"), d.getField("error_type").alias("error_type"),
    )


def framed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request records whose payload is valid JSON, framed for delivery."""
    reqs = _request_records(spark, data_dir)
    text = decode_record(F.col("data")).getField("text")
    return reqs.where(strict_json_valid(text)).select(
        "invocation_id", "position", "recordId", frame_record(text).alias("framed")
    )


def transform_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One transform response per request record of every invocation."""
    return transform_records(read_table(spark, data_dir, "transform_batches"))


def record_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stream record's top-level JSON kind, ``invalid``, or NULL (not UTF-8)."""
    recs = _records(spark, data_dir)
    return recs.select("sequence_number", record_kind(utf8_text(F.col("data"))).alias("kind"))


def record_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stream record's rejection reason, NULL when accepted."""
    return classify_records(_records(spark, data_dir)).select("sequence_number", "error_type")


def processing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stream record stamped with the UTC day of its arrival."""
    recs = _records(spark, data_dir)
    return recs.select("sequence_number", utc_day("approximate_arrival_ts").alias("processing_date"))


def raw_field_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-zone lines per landing day, field and kind of JSON value: where
    flags start arriving as text and where new fields appear."""
    return field_kinds(read_table(spark, data_dir, "raw_zone_lines"), "line", "processing_date")


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: records arrived, accepted, and quarantined per reason.

    One aggregation with conditional counts; every measure is algebraic, so a
    landing day holding most of the records is combined map-side.
    """
    c = classify_records(_records(spark, data_dir))
    err = F.col("error_type")
    counts = [F.count(F.lit(1)).alias("records"), F.count_if(err.isNull()).alias("accepted")]
    counts += [F.count_if(err == F.lit(t)).alias(t) for t in ERROR_TYPES]
    return c.groupBy("processing_date").agg(*counts)


# --- the same results as plain SQL over the same tables -----------------------

PROCESSING_DATES_SQL = """
SELECT sequence_number,
       strftime(approximate_arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS processing_date
FROM stream_records
"""

SOURCE_EVENTS_SQL = """
SELECT FL_DATE AS flight_date, AIRLINE AS airline, AIRLINE_CODE AS airline_code,
       FL_NUMBER AS flight_number, ORIGIN AS origin, ORIGIN_CITY AS origin_city,
       DEST AS destination, DEST_CITY AS destination_city,
       CRS_DEP_TIME AS scheduled_dep_time, CRS_ARR_TIME AS scheduled_arr_time,
       DISTANCE AS distance, CANCELLED AS cancelled,
       CANCELLATION_CODE AS cancellation_code, DIVERTED AS diverted
FROM flight_rows
"""

PARSED_FLIGHT_DATES_SQL = """
SELECT DISTINCT FL_DATE AS fl_date,
       CASE WHEN regexp_full_match(trim(FL_DATE), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN try_strptime(trim(FL_DATE), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS parsed
FROM flight_rows
"""

FORMATTED_FLIGHT_DATES_SQL = """
SELECT DISTINCT FL_DATE AS fl_date,
       strftime(CASE WHEN regexp_full_match(trim(FL_DATE), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                     THEN try_strptime(trim(FL_DATE), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END, '%Y-%m-%d') AS day
FROM flight_rows
"""

RAW_FIELD_KINDS_SQL = """
SELECT processing_date, k AS field,
       CASE json_type(line, '$."' || k || '"')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind,
       count(*) AS lines
FROM raw_zone_lines, unnest(json_keys(line)) AS t(k)
GROUP BY ALL
"""
