"""Column expressions: dates, record codecs and flight attributes.

All are built from Spark SQL built-ins, so they run inside whole-stage
code generation and work unchanged on batch and streaming DataFrames.
"""

from flightlake.functions.dates import (
    clock_day,
    format_day,
    is_iso_day,
    month_key,
    parse_date_or_null,
    processing_date,
    utc_day,
)
from flightlake.functions.flights import flight_label, operated_flag
from flightlake.functions.records import (
    base64_text,
    decode_record,
    event_to_json,
    frame_record,
    integral_bigint,
    plain_double,
    is_valid_base64,
    json_kind,
    one_line,
    parse_record,
    strict_json_valid,
    utf8_text,
)

__all__ = [
    "base64_text",
    "clock_day",
    "decode_record",
    "event_to_json",
    "flight_label",
    "format_day",
    "frame_record",
    "integral_bigint",
    "plain_double",
    "is_iso_day",
    "is_valid_base64",
    "json_kind",
    "month_key",
    "one_line",
    "operated_flag",
    "parse_date_or_null",
    "parse_record",
    "processing_date",
    "strict_json_valid",
    "utc_day",
    "utf8_text",
]
