"""Schemas and field mappings shared by every stage of the lake."""

from __future__ import annotations

from pyspark.sql import types as T

# Source CSV column -> flight event field, in event field order.
EVENT_FIELD_SOURCES: tuple[tuple[str, str], ...] = (
    ("FL_DATE", "flight_date"),
    ("AIRLINE", "airline"),
    ("AIRLINE_CODE", "airline_code"),
    ("FL_NUMBER", "flight_number"),
    ("ORIGIN", "origin"),
    ("ORIGIN_CITY", "origin_city"),
    ("DEST", "destination"),
    ("DEST_CITY", "destination_city"),
    ("CRS_DEP_TIME", "scheduled_dep_time"),
    ("CRS_ARR_TIME", "scheduled_arr_time"),
    ("DISTANCE", "distance"),
    ("CANCELLED", "cancelled"),
    ("CANCELLATION_CODE", "cancellation_code"),
    ("DIVERTED", "diverted"),
)

EVENT_FIELDS: tuple[str, ...] = tuple(dst for _, dst in EVENT_FIELD_SOURCES)

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", _S),
        T.StructField("airline", _S),
        T.StructField("airline_code", _S),
        T.StructField("flight_number", _L),
        T.StructField("origin", _S),
        T.StructField("origin_city", _S),
        T.StructField("destination", _S),
        T.StructField("destination_city", _S),
        T.StructField("scheduled_dep_time", _L),
        T.StructField("scheduled_arr_time", _L),
        T.StructField("distance", _D),
        T.StructField("cancelled", _D),
        T.StructField("cancellation_code", _S),
        T.StructField("diverted", _D),
    ]
)

# The raw table as the reports read it: the event plus its landing partition.
RAW_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("processing_date", _S)])

# The source CSV as typed rows, in the file's column order.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("FL_DATE", _S),
        T.StructField("AIRLINE", _S),
        T.StructField("AIRLINE_CODE", _S),
        T.StructField("DOT_CODE", _L),
        T.StructField("FL_NUMBER", _L),
        T.StructField("ORIGIN", _S),
        T.StructField("ORIGIN_CITY", _S),
        T.StructField("DEST", _S),
        T.StructField("DEST_CITY", _S),
        T.StructField("CRS_DEP_TIME", _L),
        T.StructField("DEP_DELAY", _D),
        T.StructField("CRS_ARR_TIME", _L),
        T.StructField("ARR_DELAY", _D),
        T.StructField("DISTANCE", _D),
        T.StructField("CANCELLED", _D),
        T.StructField("CANCELLATION_CODE", _S),
        T.StructField("DIVERTED", _D),
        T.StructField("REMARKS", _S),
    ]
)

# Fields read out of each extract array element (the extract has no delays).
EXTRACT_SCHEMA = T.StructType(
    [f for f in SOURCE_SCHEMA.fields if f.name not in ("DEP_DELAY", "ARR_DELAY")]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", _S),
        T.StructField("vuelos_cancelados", _D),
        T.StructField("vuelos_realizados", _L),
        T.StructField("vuelos_totales", _L),
        T.StructField("porcentaje_promedio", _D),
    ]
)

MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("mes", _S),
        T.StructField("vuelos_cancelados", _D),
        T.StructField("vuelos_realizados", _L),
        T.StructField("vuelos_totales", _L),
        T.StructField("porcentaje_cancelados", _D),
    ]
)

# A daily report read back from its Parquet files: the partition column comes
# last and is typed as a date.
DAILY_READBACK_SCHEMA = T.StructType(
    DAILY_SCHEMA.fields[1:] + [T.StructField("flight_date", T.DateType())]
)
MONTHLY_READBACK_SCHEMA = T.StructType(MONTHLY_SCHEMA.fields[1:] + [T.StructField("mes", _S)])
