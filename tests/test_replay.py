"""Replaying the error zone lands readable events once and keeps the rest."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException

from flightlake.plans.jobs import Lake, read_error_zone, read_raw_zone, stream_ingest_job
from flightlake.plans.replay import REPLAY_CLOCK, error_zone_replay_job, read_loosely, recovered_events
from flightlake.streaming.ingest import STREAM_RECORD_SCHEMA

# Made-up messages, most of them deliberately malformed, and the origins of the events a replay finds in them.
MESSAGES = {
    b'{"origin":"OK"}': None,
    b'{"origin":"NAN","cancelled":NaN,"distance":-Infinity}': ["NAN"],
    b'{"origin":"OLD","origin":"NEW"}': ["NEW"],
    b' {"origin":"A"}{"origin":"B"}\n[{"origin":"C"}, {"origin":"D"}] ': ["A", "B", "C", "D"],
    '{"origin":"É ","x":NaN}'.encode(): ["É "],
    b'{"origin":"A"} 1': [],
    b'{"origin":"A"}, {"origin":"B"}': [],
    b'{"origin":"A"} []': [],
    b'[{"origin":"A"}, [{"origin":"B"}]]': [],
    b'{"origin":"A"': [],
    b'{"origin":"\xff"}': [],
    b"[" * 100_000: [],
    b" ": [],
    b"": [],
}


def _ingested(spark, root: str) -> Lake:
    lake, at = Lake(root), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"{k:02}", "s", "k", at, data) for k, data in enumerate(MESSAGES)]
    spark.createDataFrame(rows, STREAM_RECORD_SCHEMA).write.parquet(f"{root}/in")
    stream_ingest_job(spark, f"{root}/in", lake.zones())
    return lake


def test_lands_readable_events_and_keeps_the_rest(spark, workdir):
    lake = _ingested(spark, workdir)
    before, left = read_error_zone(spark, lake.errors).count(), f"{workdir}/left"
    found = error_zone_replay_job(spark, lake.errors, lake.raw, left, clock=REPLAY_CLOCK).collect()

    expected = {(f"{k:02}", n, origin) for k, origins in enumerate(MESSAGES.values()) for n, origin in enumerate(origins or [])}
    assert {(r.sequence_number, r.event_no, r.origin) for r in found} == expected and len(found) == len(expected)
    assert {r.processing_date for r in found} == {"2025-03-01"}
    assert all(r.cancelled is None and r.distance is None for r in found)

    landed = read_raw_zone(spark, lake.raw).where("processing_date = '2025-03-01'")
    assert sorted(r.origin for r in landed.collect()) == sorted(r.origin for r in found)
    assert read_error_zone(spark, left).count() == before - len({r.sequence_number for r in found})

    with pytest.raises(AnalysisException):
        error_zone_replay_job(spark, lake.errors, lake.raw, left)
    assert error_zone_replay_job(spark, left, lake.raw, f"{workdir}/again").count() == 0
    assert read_raw_zone(spark, lake.raw).count() == 1 + len(found)


def test_numbers_and_nested_values_stay_as_written():
    text = '{"a": 12345678901234567890.10, "b": [1e400, {"c": "\\ud800\\n", "d": NaN}], "e": true}'
    (line,) = read_loosely(text)
    assert line == '{"a":12345678901234567890.10,"b":[1e400,{"c":"\\ud800\\n","d":null}],"e":true}'


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recovers_events_of_the_record_stream(spark, test_data_dir, folder):
    found = recovered_events(spark, f"{test_data_dir}/{folder}").collect()
    records = spark.read.parquet(f"{test_data_dir}/{folder}/stream_records.parquet").collect()
    arrays = 0
    for r in records:
        try:
            value = json.loads((r.data or b"").decode())
        except ValueError:
            continue
        arrays += len(value) if isinstance(value, list) and value and all(isinstance(v, dict) for v in value) else 0
    assert len(found) >= arrays
    assert len({(r.sequence_number, r.event_no) for r in found}) == len(found)
