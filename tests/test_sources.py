"""CSV, JSON records and JSON-array files: round trips and odd rows."""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.sql import types as T

from flightlake.plans import files
from tests.helpers import normalized, spark_rows

# Made-up source rows with awkward text: blanks, tabs, line breaks, quotes,
# commas, CJK, emoji and NULLs.
ODD_ROWS = [
    (" 2020-04-01 ", "Alpha Air ", "AL", 1, 101, "AAA", "Aston, AA", "BBB", 'Brill "B"', 5, None, 220,
     None, 500.0, 0.0, None, 0.0, "line one\nline two\r\n\ttabbed, \"quoted\" 乗務員 ✈️"),
    ("N/A", None, "", None, None, "", "", "", "", None, 1.5, None, -2.0, None, None, "A", None, None),
    ("2020-4-5", "Ñandú Aéreo", "NA", 2, 7, "CCC", "São Paulo, SP", "DDD", "Zürich", 2359, 0.0, 1, 0.0,
     1.0, 1.0, "B", 0.0, ""),
]


def test_invalid_extract_files_match_python_parse(spark, odd_dir):
    import pyarrow.parquet as pq

    expected = []
    for f in pq.read_table(f"{odd_dir}/extract_files.parquet").to_pylist():
        try:
            arr = json.loads(f["content"])
        except ValueError:
            expected.append(f["file_id"])
            continue
        if not isinstance(arr, list) or not all(isinstance(o, dict) for o in arr):
            expected.append(f["file_id"])
    got = [r.file_id for r in files.invalid_extract_file_ids(spark, odd_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_extract_files_match_python_parse(spark, odd_dir):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{odd_dir}/extract_files.parquet").to_pylist()
    expected = []
    for f in table:
        try:
            arr = json.loads(f["content"])
        except ValueError:
            continue
        if not isinstance(arr, list) or not all(isinstance(o, dict) for o in arr):
            continue
        for i, o in enumerate(arr):
            fl = o.get("FL_NUMBER")
            expected.append((f["file_id"], i, o.get("FL_DATE"), int(fl) if fl is not None else None, o.get("REMARKS")))
    got = files.extract_file_rows(spark, odd_dir).select("file_id", "position", "FL_DATE", "FL_NUMBER", "REMARKS")
    assert normalized(spark_rows(got)) == normalized(expected)


def test_write_json_round_trip_queries(spark, small_dir):
    src = spark_rows(spark.read.parquet(f"{small_dir}/flight_rows.parquet"))
    assert normalized(spark_rows(files.json_records_round_trip(spark, small_dir))) == normalized(src)
    assert normalized(spark_rows(files.json_array_files_round_trip(spark, small_dir, 1000))) == normalized(src)
