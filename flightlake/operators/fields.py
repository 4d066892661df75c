"""How the fields of JSON lines are actually written.

The raw zone is read with its schema inferred: one field can land as a
number in one file and as text in another, and new fields appear over
time. Inference then widens such a column to STRING and every report has
to convert it. This audit shows, per landing day, which top-level keys
occur and with which kind of JSON value, so drift is seen where it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.records import json_kind, parse_record


def field_kinds(lines: DataFrame, text: str = "line", by: str = "processing_date") -> DataFrame:
    """Lines per ``by``, top-level key and kind of its value.

    Columns: ``by``, ``field``, ``kind`` (object, array, string, number,
    boolean or null) and ``lines``. A text that is not exactly one JSON
    object adds nothing. One aggregation, combined before the shuffle, so a
    landing day holding most of the lines costs one row per key and kind in
    each task.
    """
    members = F.explode(parse_record(F.col(text)).try_cast("map<string,variant>"))
    pairs = lines.select(F.col(by), members.alias("field", "value"))
    kind = json_kind(F.to_json(F.col("value")))
    return pairs.groupBy(by, "field", kind.alias("kind")).agg(F.count(F.lit(1)).alias("lines"))
