"""Validation of stream records and the record-transform envelope.

A stream record carries raw bytes. Each record gets exactly one verdict,
checked in order: ``invalid_utf8`` (bytes are not well-formed UTF-8),
``invalid_json`` (the text is not exactly one JSON value), ``not_object`` (valid
JSON, but not an object), else accepted (``error_type`` NULL). Accepted
records keep their original text; the 14 event fields are read from it by
exact name, a missing field or a value of the wrong type giving NULL.

The transform envelope answers a delivery-service invocation: one response
per request record, in order, with the same ``recordId``, a result, the
reframed data and the processing-date partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.functions.dates import clock_day, utc_day
from flightlake.functions.records import (
    base64_text,
    decode_record,
    frame_record,
    integral_bigint,
    json_kind,
    one_line,
    strict_json_valid,
    utf8_text,
)
from flightlake.schemas import EVENT_SCHEMA

INVALID_BASE64 = "invalid_base64"
INVALID_UTF8 = "invalid_utf8"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
ERROR_TYPES = (INVALID_UTF8, INVALID_JSON, NOT_OBJECT)


def text_error_type(text: Column) -> Column:
    """Verdict for decoded text (NULL text means the bytes were not UTF-8)."""
    return (
        F.when(text.isNull(), F.lit(INVALID_UTF8))
        .when(~strict_json_valid(text), F.lit(INVALID_JSON))
        .when(json_kind(text) != F.lit("object"), F.lit(NOT_OBJECT))
    )


def record_kind(text: Column) -> Column:
    """``object``/``array``/``string``/``number``/``boolean``/``null`` for valid
    JSON text, ``invalid`` for malformed text, NULL when the bytes were not UTF-8."""
    return F.when(text.isNull(), F.lit(None).cast("string")).when(
        ~strict_json_valid(text), F.lit("invalid")
    ).otherwise(json_kind(text))


def classify_records(
    records: DataFrame,
    data: str = "data",
    arrival: str = "approximate_arrival_ts",
) -> DataFrame:
    """Add ``text`` (UTF-8 payload or NULL), ``error_type`` and ``processing_date``
    (UTC day of the record's arrival) to stream records. Works on streams."""
    return (
        records.withColumn("text", utf8_text(F.col(data)))
        .withColumn("error_type", text_error_type(F.col("text")))
        .withColumn("processing_date", clock_day(records, arrival))
    )


def classify_messages(messages: DataFrame, clock: Column, value: str = "value") -> DataFrame:
    """Add ``text``, ``error_type`` and ``processing_date`` (UTC day of
    ``clock``) to keyed messages whose value is already text."""
    return (
        messages.withColumn("text", F.col(value))
        .withColumn("error_type", text_error_type(F.col("text")))
        .withColumn("processing_date", utc_day(clock))
    )


def _fitting(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DoubleType):
        return value
    is_text = F.schema_of_variant(value) == "STRING"
    text = F.try_variant_get(value, "$", "string")
    return F.when(is_text, text) if isinstance(dtype, T.StringType) else F.when(~is_text, integral_bigint(text))


def parse_events(text: Column) -> list[Column]:
    """The 14 event fields read from JSON object text (exact key names).

    A value of another JSON kind than its field's is NULL, such as a number
    for the airline or the text ``NaN`` for a flag; ``1234.0`` is an integer.
    """
    kinds = ", ".join(f"{f.name} {'double' if isinstance(f.dataType, T.DoubleType) else 'variant'}" for f in EVENT_SCHEMA.fields)
    parsed = F.from_json(text, kinds, {"allowNonNumericNumbers": "false"})
    return [_fitting(parsed.getField(f.name), f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields]


def accepted_events(classified: DataFrame, text: str = "text") -> DataFrame:
    """Accepted records as flight events plus ``processing_date``."""
    return classified.where(F.col("error_type").isNull()).select(
        *parse_events(F.col(text)), F.col("processing_date")
    )


def raw_zone_lines(classified: DataFrame, text: str = "text") -> DataFrame:
    """Accepted records as raw-zone lines: the original text on one line."""
    return classified.where(F.col("error_type").isNull()).select(
        one_line(F.col(text)).alias("value"), F.col("processing_date")
    )


def error_rows(classified: DataFrame, record_id: str = "sequence_number", data: str = "data") -> DataFrame:
    """Rejected records as error-zone rows; ``raw_data`` is base64 of the bytes
    (text payloads are encoded as UTF-8 first)."""
    payload = F.col(data)
    if isinstance(classified.schema[data].dataType, T.StringType):
        payload = F.encode(payload, "UTF-8")
    return classified.where(F.col("error_type").isNotNull()).select(
        F.col(record_id).cast("string").alias("record_id"),
        base64_text(payload).alias("raw_data"),
        F.col("processing_date"),
        F.col("error_type"),
    )


# --- transform envelope -----------------------------------------------------

OK = "Ok"
PROCESSING_FAILED = "ProcessingFailed"


def _with_response(requests: DataFrame, data: str) -> DataFrame:
    """Add ``text``, ``error_type``, ``result`` and ``data_out`` to request rows.

    Each step reads the previous step's column, so the decoded text is
    computed once per record rather than once per use.
    """
    decoded = decode_record(F.col(data))
    return (
        requests.withColumn("__decoded", decoded)
        .withColumn("text", F.col("__decoded.text"))
        .withColumn(
            "error_type",
            F.coalesce(
                F.col("__decoded.error_type"),
                F.when(~strict_json_valid(F.col("text")), F.lit(INVALID_JSON)),
            ),
        )
        .withColumn("result", F.when(F.col("error_type").isNull(), F.lit(OK)).otherwise(F.lit(PROCESSING_FAILED)))
        .withColumn(
            "data_out",
            F.when(F.col("error_type").isNull(), frame_record(F.col("text"))).otherwise(F.col(data)),
        )
        .drop("__decoded")
    )


def transform_records(invocations: DataFrame, clock: str = "invoked_at") -> DataFrame:
    """One response row per request record of every invocation.

    Columns: ``invocation_id``, ``position`` (0-based), ``recordId``, ``result``
    (``Ok`` or ``ProcessingFailed``), ``data_out`` (reframed base64 on success,
    the input data on failure), ``processing_date`` (UTC day of the
    invocation clock, set either way and never added to the payload) and
    ``error_type``. Any JSON value passes, object or not.
    """
    exploded = invocations.select(
        "invocation_id",
        clock_day(invocations, clock).alias("processing_date"),
        F.posexplode("records").alias("position", "record"),
    ).select(
        "invocation_id",
        F.col("position").cast("int").alias("position"),
        F.col("record.recordId").alias("recordId"),
        F.col("record.data").alias("data"),
        "processing_date",
    )
    return _with_response(exploded, "data").select(
        "invocation_id", "position", "recordId", "result", "data_out", "processing_date", "error_type"
    )


def transform_envelope(invocations: DataFrame, clock: str = "invoked_at") -> DataFrame:
    """The nested response envelope per invocation, as the delivery service
    expects it: ``records`` is an array of ``struct<recordId, result, data,
    metadata: struct<partitionKeys: map<string,string>>>`` in request order.

    Built with a higher-order function over each invocation's array, so no
    explode, shuffle or regrouping is needed; :func:`transform_records` gives
    the same responses as flat rows.
    """
    day = clock_day(invocations, clock)

    def respond(rec: Column) -> Column:
        data = rec.getField("data")
        decoded = decode_record(data)
        text = decoded.getField("text")
        error = F.coalesce(
            decoded.getField("error_type"), F.when(~strict_json_valid(text), F.lit(INVALID_JSON))
        )
        ok = error.isNull()
        return F.struct(
            rec.getField("recordId").alias("recordId"),
            F.when(ok, F.lit(OK)).otherwise(F.lit(PROCESSING_FAILED)).alias("result"),
            F.when(ok, frame_record(text)).otherwise(data).alias("data"),
            F.struct(F.create_map(F.lit("processing_date"), day).alias("partitionKeys")).alias("metadata"),
        )

    return invocations.select("invocation_id", F.transform("records", respond).alias("records"))


def delivery_split(responses: DataFrame) -> DataFrame:
    """Classify transform responses for delivery.

    Adds ``line`` (the decoded data without its trailing newline) and
    ``delivery_error``: NULL when an ``Ok`` response holds a JSON object (it
    lands in the raw zone), ``not_object`` for other ``Ok`` values, else the
    transform's own error type.
    """
    ok, framed = F.col("result") == F.lit(OK), F.col("line")
    decoded = responses.withColumn("line", F.when(ok, utf8_text(F.unbase64(F.col("data_out")))))
    line = F.when(framed.endswith("\n"), F.left(framed, F.length(framed) - 1)).otherwise(framed)
    return decoded.withColumn("line", line).withColumn(
        "delivery_error",
        F.when(~ok, F.coalesce(F.col("error_type"), F.lit(PROCESSING_FAILED)))
        .when(json_kind(F.col("line")) != F.lit("object"), F.lit(NOT_OBJECT)),
    )
