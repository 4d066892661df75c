"""File-format queries: JSON records and arrays, extract files, publishing and ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.plans.jobs import Lake, ingest_job, publish_events_job, read_messages, read_raw_zone
from flightlake.schemas import EVENT_FIELDS, EXTRACT_SCHEMA, SOURCE_SCHEMA
from flightlake.session import run_dir
from flightlake.sources.json_files import (
    parse_json_arrays,
    read_json_array_files,
    read_json_records,
    write_json_array_files,
    write_json_records,
)
from flightlake.sources.tables import read_table


def json_records_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all source rows as JSON lines and read them back with their schema."""
    out = run_dir(spark, "json-records")
    write_json_records(read_table(spark, data_dir, "flight_rows"), out)
    return read_json_records(spark, out, SOURCE_SCHEMA)


def json_array_files_round_trip(
    spark: SparkSession, data_dir: str, max_objects: int = 100_000
) -> DataFrame:
    """Write all source rows as bounded JSON-array files and read every file
    back as one whole-file array."""
    out = run_dir(spark, "json-arrays")
    write_json_array_files(read_table(spark, data_dir, "flight_rows"), out, max_objects)
    return read_json_array_files(spark, out, SOURCE_SCHEMA)


def extract_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract files parsed into one typed row per array element."""
    rows, _ = parse_json_arrays(read_table(spark, data_dir, "extract_files"), EXTRACT_SCHEMA)
    return rows


def invalid_extract_file_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of extract files that are not one valid JSON array of objects."""
    _, invalid = parse_json_arrays(read_table(spark, data_dir, "extract_files"), EXTRACT_SCHEMA)
    return invalid


def published_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every extract row object as a keyed message; returns one row
    per message with its file, position, key and event fields."""
    lake = Lake(run_dir(spark, "publish"))
    publish_events_job(spark, read_table(spark, data_dir, "extract_files"), lake.stream)
    published = read_messages(spark, lake.stream)
    ids = F.split(F.col("message_id"), ":")
    return published.select(
        ids.getItem(0).cast("bigint").alias("file_id"),
        ids.getItem(1).cast("int").alias("position"),
        "key",
        *EVENT_FIELDS,
    )


def ingested_events(
    spark: SparkSession, data_dir: str, clock: dt.datetime | None = None
) -> DataFrame:
    """Publish the extracts, consume them as a stream and land them; returns
    the raw zone read back as events plus processing_date."""
    lake = Lake(run_dir(spark, "ingest"))
    publish_events_job(spark, read_table(spark, data_dir, "extract_files"), lake.stream)
    ingest_job(spark, lake.stream, lake.zones(), clock=clock)
    return read_raw_zone(spark, lake.raw)
