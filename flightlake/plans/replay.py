"""Read quarantined stream records again under looser rules and land the events they hold.

Producers sometimes send what strict validation turns away though its events
are plain to see: ``NaN`` for a missing figure, a key written twice, several
objects in one message. The replay lands these as valid JSON.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.functions.dates import utc_day
from flightlake.functions.records import utf8_text
from flightlake.operators.validation import parse_events
from flightlake.plans.jobs import Lake, clock_column, read_error_zone, stream_ingest_job
from flightlake.session import materialize, run_dir
from flightlake.sources.tables import stream_path, table_path

#: Clock of the replay in :func:`recovered_events`.
REPLAY_CLOCK = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


class _Number(str):
    """A number as it was written, so that none is rounded on the way."""


_READER = json.JSONDecoder(parse_constant=lambda _: None, parse_int=_Number, parse_float=_Number)
_SPACE = re.compile(r"[ \t\n\r]*")


def _valid_json(value: object) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{_valid_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_valid_json, value)) + "]"
    return str(value) if isinstance(value, _Number) else json.dumps(value)


def read_loosely(text: str | None) -> list[str] | None:
    """The objects in ``text``, each as one line of valid JSON; None if it holds anything else.

    ``NaN`` and infinities become null, the last value of a repeated key
    counts, and several values may follow one another. Each value must be an
    object or a non-empty array of objects. Text nested too deeply to be read is not recovered.
    """
    events: list[str] = []
    try:
        at = _SPACE.match(text or "").end()
        while at < len(text or ""):
            value, at = _READER.raw_decode(text, at)
            objects = value if isinstance(value, list) else [value]
            if not objects or not all(isinstance(o, dict) for o in objects):
                return None
            events += map(_valid_json, objects)
            at = _SPACE.match(text, at).end()
    except (ValueError, RecursionError):
        return None
    return events or None


@F.pandas_udf(T.ArrayType(T.StringType()))
def _events(texts: pd.Series) -> pd.Series:
    return texts.map(read_loosely, na_action=None)


def error_zone_replay_job(spark: SparkSession, errors: str, raw: str, remaining: str, *, clock: dt.datetime | None = None) -> DataFrame:
    """Land the events of the error zone at ``errors`` in the raw zone at ``raw``.

    Records without readable events go whole to a new error zone at
    ``remaining``, which takes the place of ``errors`` from then on; ``errors``
    stays as it is. ``remaining`` must not exist and is written first, so
    repeating a finished replay fails before it lands anything; after a run
    that broke off, start again with another name. Both zones are those of a
    stream ingest. Returns one row per landed event: ``sequence_number``,
    ``event_no`` (its place among the record's events, from 0), the event
    fields and ``processing_date``, the UTC day of ``clock``.
    """
    quarantined = read_error_zone(spark, errors)
    replayed = materialize(quarantined.withColumn("events", _events(utf8_text(F.unbase64("raw_data")))))
    batch = F.lit(f"replay-{uuid.uuid4().hex[:12]}").alias("batch")

    unread = replayed.where("events IS NULL").select("record_id", "raw_data", "processing_date", "error_type", batch)
    unread.write.partitionBy("error_type", "batch").option("ignoreNullFields", False).json(remaining)

    day = utc_day(clock_column(clock)).alias("processing_date")
    lines = materialize(replayed.select(F.col("record_id").alias("sequence_number"), F.posexplode("events").alias("event_no", "value"), day))
    lines.select("value", "processing_date", batch).write.mode("append").partitionBy("processing_date", "batch").text(raw)
    return lines.select("sequence_number", "event_no", *parse_events(F.col("value")), "processing_date")


def recovered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the record stream, then replay what it quarantined; returns the recovered events."""
    lake = Lake(run_dir(spark, "replay"))
    stream_ingest_job(spark, stream_path(table_path(data_dir, "stream_records")), lake.zones())
    return error_zone_replay_job(spark, lake.errors, lake.raw, f"{lake.root}/errors-after-replay", clock=REPLAY_CLOCK)
