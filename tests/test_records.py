"""Record validation, decoding and framing against a brute-force Python check."""

from __future__ import annotations

import base64
import json
import re

import pyarrow.parquet as pq
import pytest

from flightlake.operators.validation import delivery_split
from flightlake.plans import records

from tests.helpers import duck, normalized, spark_rows, sql_rows


class _Invalid(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Invalid("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise _Invalid(name)


def python_verdict(data: bytes):
    """(error_type, kind) by Python's json module, made strict."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    if text.strip(" \t\r\n") != text.strip():
        return "invalid_json", "invalid"
    try:
        value = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except (ValueError, _Invalid):
        return "invalid_json", "invalid"
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(
        type(value), "number"
    )
    return (None if kind == "object" else "not_object"), kind


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_record_verdicts(spark, test_data_dir, folder):
    data_dir = f"{test_data_dir}/{folder}"
    rows = pq.read_table(f"{data_dir}/stream_records.parquet").to_pylist()
    expected = {r["sequence_number"]: python_verdict(r["data"]) for r in rows}
    verdicts = {r[0]: r[1] for r in records.record_verdicts(spark, data_dir).collect()}
    kinds = {r[0]: r[1] for r in records.record_kinds(spark, data_dir).collect()}
    assert verdicts == {k: v[0] for k, v in expected.items()}
    assert kinds == {k: v[1] for k, v in expected.items()}


def test_ingest_reconciliation_adds_up(spark, small_dir):
    rows = records.ingest_reconciliation(spark, small_dir).collect()
    for r in rows:
        assert r.records == r.accepted + r.invalid_utf8 + r.invalid_json + r.not_object
    total = pq.read_table(f"{small_dir}/stream_records.parquet").num_rows
    assert sum(r.records for r in rows) == total


_B64 = re.compile(r"[A-Za-z0-9+/]*(=|==)?")


def python_decode(s: str):
    if not _B64.fullmatch(s):
        return None, "invalid_base64"
    body = s.rstrip("=")
    pad = len(s) - len(body)
    if len(body) % 4 == 1 or (pad and (len(body) + pad) % 4):
        return None, "invalid_base64"
    raw = base64.b64decode(s + "=" * (-len(s) % 4))
    try:
        return raw.decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "invalid_utf8"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_transform_records(spark, test_data_dir, folder):
    data_dir = f"{test_data_dir}/{folder}"
    batches = pq.read_table(f"{data_dir}/transform_batches.parquet").to_pylist()
    decoded = {(r[0], r[1]): (r[3], r[4]) for r in records.decoded_records(spark, data_dir).collect()}
    framed = {(r[0], r[1]): r[3] for r in records.framed_records(spark, data_dir).collect()}
    responses = {(r.invocation_id, r.position): r for r in records.transform_responses(spark, data_dir).collect()}
    n = 0
    for inv in batches:
        day = inv["invoked_at"].astimezone(__import__("datetime").timezone.utc).strftime("%Y-%m-%d")
        for i, rec in enumerate(inv["records"]):
            n += 1
            key = (inv["invocation_id"], i)
            text, err = python_decode(rec["data"])
            assert decoded[key] == (text, err)
            if err is None and python_verdict(text.encode())[0] == "invalid_json":
                err = "invalid_json"
            resp = responses[key]
            assert resp.recordId == rec["recordId"] and resp.processing_date == day
            assert resp.error_type == err
            if err is None:
                expected = base64.b64encode((text.replace("\r", " ").replace("\n", " ") + "\n").encode()).decode()
                assert resp.result == "Ok" and resp.data_out == expected == framed[key]
            else:
                assert resp.result == "ProcessingFailed" and resp.data_out == rec["data"]
                assert key not in framed
    assert len(responses) == n


def test_processing_date_stamp_matches_sql(spark, small_dir):

    got = spark_rows(records.processing_dates(spark, small_dir))
    assert normalized(got) == normalized(sql_rows(duck(small_dir), records.PROCESSING_DATES_SQL))


@pytest.mark.parametrize(
    "query,sql",
    [
        (records.parsed_flight_dates, records.PARSED_FLIGHT_DATES_SQL),
        (records.formatted_flight_dates, records.FORMATTED_FLIGHT_DATES_SQL),
        (records.source_events, records.SOURCE_EVENTS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_queries_match_sql(spark, test_data_dir, folder, query, sql):

    data_dir = f"{test_data_dir}/{folder}"
    assert normalized(spark_rows(query(spark, data_dir))) == normalized(sql_rows(duck(data_dir), sql))


def test_nested_envelope_equals_flat_responses(spark, odd_dir):
    from flightlake.operators.validation import transform_envelope

    batches = spark.read.parquet(f"{odd_dir}/transform_batches.parquet")
    flat = {(r.invocation_id, r.position): r for r in records.transform_responses(spark, odd_dir).collect()}
    for inv in transform_envelope(batches).collect():
        for i, resp in enumerate(inv.records):
            f = flat[(inv.invocation_id, i)]
            assert (resp.recordId, resp.result, resp.data) == (f.recordId, f.result, f.data_out)
            assert resp.metadata.partitionKeys == {"processing_date": f.processing_date}


def test_delivery_split_of_odd_responses(spark):
    # Made-up responses: no or several trailing newlines, leading blanks, other JSON kinds, missing values.
    cases = [
        ("Ok", "{}", None, "{}", None),
        ("Ok", "{}\n", None, "{}", None),
        ("Ok", " \t{}\n\n", None, " \t{}\n", None),
        ("Ok", "\n", None, "", "not_object"),
        ("Ok", " [1]\n", None, " [1]", "not_object"),
        ("Ok", None, None, None, None),
        ("ProcessingFailed", "{}\n", "invalid_json", None, "invalid_json"),
        ("ProcessingFailed", "{}\n", None, None, "ProcessingFailed"),
        (None, "{}\n", None, None, None),
    ]
    rows = [(i, c[0], c[1] and base64.b64encode(c[1].encode()).decode(), c[2]) for i, c in enumerate(cases)]
    split = delivery_split(spark.createDataFrame(rows, "i int, result string, data_out string, error_type string"))
    assert {r.i: (r.line, r.delivery_error) for r in split.collect()} == {i: c[3:] for i, c in enumerate(cases)}


def _kind(value) -> str:
    return {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(
        type(value), "number"
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_raw_field_kinds_match_python(spark, test_data_dir, folder):
    data_dir = f"{test_data_dir}/{folder}"
    expected: dict = {}
    for row in pq.read_table(f"{data_dir}/raw_zone_lines.parquet").to_pylist():
        verdict, _ = python_verdict(row["line"].encode("utf-8"))
        if verdict is not None:
            continue
        for key, value in json.loads(row["line"]).items():
            k = (row["processing_date"], key, _kind(value))
            expected[k] = expected.get(k, 0) + 1
    got = {(r.processing_date, r.field, r.kind): r.lines for r in records.raw_field_kinds(spark, data_dir).collect()}
    assert got == expected
    # The zone holds only well-formed lines, so plain SQL over its keys agrees.
    assert normalized(got.items()) == normalized(
        ((pd, f, k), n) for pd, f, k, n in sql_rows(duck(data_dir), records.RAW_FIELD_KINDS_SQL)
    )
    # The drift the audit exists for: some flags arrive as text.
    assert any(f == "cancelled" and k == "string" for _, f, k in got)


def test_field_kinds_skip_what_is_not_one_object(spark):
    from flightlake.operators.fields import field_kinds

    # Made-up lines, some deliberately broken.
    lines = spark.createDataFrame(
        [("d1", '{"a": 1, "b": "x", "c": null}'), ("d1", '{"a": "1"}'), ("d1", "[1]"),
         ("d2", '{"a": 1} x'), ("d2", '{"a": 1, "a": 2}'), ("d2", None), ("d2", '{"t": true, "o": {}}')],
        "processing_date string, line string",
    )
    got = sorted(tuple(r) for r in field_kinds(lines).collect())
    assert got == [
        ("d1", "a", "number", 1), ("d1", "a", "string", 1), ("d1", "b", "string", 1), ("d1", "c", "null", 1),
        ("d2", "o", "object", 1), ("d2", "t", "boolean", 1),
    ]
