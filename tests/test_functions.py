"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import base64
import datetime as dt
import json

from pyspark.sql import functions as F

from flightlake.functions import (
    clock_day,
    decode_record,
    event_to_json,
    flight_label,
    format_day,
    frame_record,
    integral_bigint,
    plain_double,
    is_iso_day,
    is_valid_base64,
    json_kind,
    month_key,
    operated_flag,
    parse_date_or_null,
    parse_record,
    strict_json_valid,
    utc_day,
)
from flightlake.schemas import EVENT_FIELDS, EVENT_SCHEMA


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_date_or_null_accepts_iso_days_and_times_only(spark):
    cases = {
        "2020-04-01": dt.datetime(2020, 4, 1),
        "2020-4-5": dt.datetime(2020, 4, 5),
        " 2020-04-15 ": dt.datetime(2020, 4, 15),
        "2020-04-15 10:00:00": dt.datetime(2020, 4, 15, 10),
        "4/1/2020": None,
        "20200401": None,
        "N/A": None,
        "TBD": None,
        "0000-00-00": None,
        "2020-02-30": None,
        "2020-04-01T10:00:00": None,
        "": None,
        None: None,
    }
    df = _one_col(spark, list(cases)).select("v", parse_date_or_null("v").alias("p"))
    got = {r.v: r.p for r in df.collect()}
    assert got == cases


def test_format_day_drops_time_and_pads(spark):
    df = _one_col(spark, ["2020-4-5", "2020-04-15 10:00:00", "junk", None])
    got = [r[0] for r in df.select(format_day(parse_date_or_null("v"))).collect()]
    assert got == ["2020-04-05", "2020-04-15", None, None]


def test_is_iso_day_is_strict(spark):
    df = _one_col(spark, ["2020-04-01", "2020-4-1", "2020-02-30", "", None, "2020-04-01 00:00:00"])
    assert [r[0] for r in df.select(is_iso_day("v")).collect()] == [True, False, False, False, False, False]


def test_month_key_counts_characters_and_keeps_short_text(spark):
    df = _one_col(spark, ["2020-04-15", "", None, "2020", "Ñandú-2020-01"])
    assert [r[0] for r in df.select(month_key("v")).collect()] == ["2020-04", "", None, "2020", "Ñandú-2"]


def test_utc_day_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 1, 2, 0, 0, 1, tzinfo=dt.timezone.utc),),
                                    (dt.datetime(2025, 1, 1, 23, 59, 59, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert [r[0] for r in df.select(utc_day("t")).collect()] == ["2025-01-02", "2025-01-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_clock_day_takes_a_wall_clock_as_it_is(spark):
    from flightlake.operators.validation import classify_records

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql(
            "SELECT timestamp_ntz'2025-01-02 23:30:00' AS wall, "
            "to_timestamp('2025-01-02 23:30:00+00:00') AS instant, CAST('{}' AS BINARY) AS data"
        )
        got = df.select(clock_day(df, "wall"), clock_day(df, "instant")).first()
        assert tuple(got) == ("2025-01-02", "2025-01-02")
        stamped = classify_records(df, arrival="wall").select("processing_date").first()[0]
        assert stamped == "2025-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_operated_flag(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (None,), (0.5,)], "c double")
    assert [r[0] for r in df.select(operated_flag("c")).collect()] == [1, 0, None, 0]


def test_flight_label(spark):
    df = spark.createDataFrame(
        [("AL", 101, "AAA", "BBB"), ("", 7, "A", "B"), (None, 1, "A", "B"), ("AL", None, "A", "B")],
        "c string, n bigint, o string, d string",
    )
    got = [r[0] for r in df.select(flight_label("c", "n", "o", "d")).collect()]
    assert got == ["AL101 AAA->BBB", "7 A->B", None, None]


JSON_CASES = {
    '{"b":1.0,"a":null}': "object",
    '{"a":\n 1}': "object",
    ' {"a": "é"} ': "object",
    "[1,2]": "array",
    "42": "number",
    "-0.5E+2": "number",
    "null": "null",
    "true": "boolean",
    '"x"': "string",
    '{"a":': None,
    "{'a':1}": None,
    "": None,
    "   ": None,
    '{"a":1} x': None,
    '{"a":1}{"a":2}': None,
    '{"a":1}] x': None,
    "1 ] , [ 2": None,
    '{"a":NaN}': None,
    '{"a":Infinity}': None,
    '{"a":1,"a":2}': None,
    '{"o":{"k":1,"k":2}}': None,
    '{"A":1,"a":2}': "object",
    "01": None,
}


def test_strict_json_valid_and_kind(spark):
    df = _one_col(spark, list(JSON_CASES)).select("v", strict_json_valid("v").alias("ok"), json_kind("v").alias("k"))
    for r in df.collect():
        expected = JSON_CASES[r.v]
        assert r.ok == (expected is not None), r.v
        if expected is not None:
            assert r.k == expected, r.v


def test_parse_record_rejects_what_strict_validation_rejects(spark):
    df = _one_col(spark, list(JSON_CASES)).select(
        "v",
        parse_record("v").isNotNull().alias("any"),
        F.to_json(parse_record("v", "a int")).alias("typed"),
    )
    for r in df.collect():
        assert r.any == (JSON_CASES[r.v] is not None), r.v
        if JSON_CASES[r.v] is None:
            assert r.typed is None, r.v
    typed = _one_col(spark, ['{"a": 7, "b": 1}', '{"a": 7} x']).select(parse_record("v", "a int").alias("p"))
    assert [r.p.a if r.p else None for r in typed.collect()] == [7, None]


def _b64(s: bytes) -> str:
    return base64.b64encode(s).decode()


def test_base64_decoding_flags_bad_base64_and_bad_utf8(spark):
    # Made-up payloads for the test, including deliberately corrupted base64.
    cases = {
        _b64(b'{"a":1}'): ('{"a":1}', None),
        "e30": ("{}", None),
        "e30=": ("{}", None),
        "": ("", None),
        "/w==": (None, "invalid_utf8"),
        "!!!": (None, "invalid_base64"),
        "e3!0=": (None, "invalid_base64"),
        "e 30=": (None, "invalid_base64"),
        "e30==": (None, "invalid_base64"),
        "e": (None, "invalid_base64"),
        "e30\n": (None, "invalid_base64"),
    }
    df = _one_col(spark, list(cases)).select("v", decode_record("v").alias("d"), is_valid_base64("v").alias("ok"))
    for r in df.collect():
        assert (r.d.text, r.d.error_type) == cases[r.v], r.v
        assert r.ok == (cases[r.v][1] != "invalid_base64")


def test_frame_record_is_one_line_base64_without_breaks(spark):
    text = '{"b": 1.0,\r\n "a": "é ' + "x" * 100 + '"}'
    framed = _one_col(spark, [text]).select(frame_record("v")).first()[0]
    assert "\n" not in framed and "\r" not in framed
    decoded = base64.b64decode(framed).decode("utf-8")
    assert decoded.endswith("\n") and decoded.count("\n") == 1
    assert json.loads(decoded) == json.loads(text)
    assert decoded[:-1] == text.replace("\r", " ").replace("\n", " ")


def test_event_to_json_keeps_order_and_nulls(spark):
    row = ("2020-04-01", 'Beta "B", Inc.', "BE", 200, "CCC", "San José, CC", "AAA", "Aston, AA",
           2350, 130, 910.0, None, None, 1.0)
    df = spark.createDataFrame([row], EVENT_SCHEMA)
    value = df.select(event_to_json()).first()[0]
    parsed = json.loads(value, object_pairs_hook=lambda pairs: pairs)
    assert [k for k, _ in parsed] == list(EVENT_FIELDS)
    assert [v for _, v in parsed] == list(row)


def test_integral_bigint(spark):
    df = _one_col(spark, ["1234", "1234.0", "1234.5", "abc", None, "1e3", "-7"])
    assert [r[0] for r in df.select(integral_bigint("v")).collect()] == [1234, 1234, None, None, None, 1000, -7]


def test_parse_date_with_explicit_format(spark):
    df = _one_col(spark, ["4/1/2020", " 12/31/2021 ", "2020-04-01", "13/1/2020"])
    got = [r[0] for r in df.select(parse_date_or_null("v", "M/d/yyyy")).collect()]
    assert got == [dt.datetime(2020, 4, 1), dt.datetime(2021, 12, 31), None, None]


def test_frame_record_without_encoding(spark):
    assert _one_col(spark, ['{"a":\r\n1}']).select(frame_record("v", encode=False)).first()[0] == '{"a":  1}\n'


def test_processing_date_of_a_fixed_clock(spark):
    from flightlake.functions import processing_date

    clock = F.lit(dt.datetime(2025, 1, 2, 0, 0, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    assert spark.range(1).select(processing_date(clock)).first()[0] == "2025-01-02"
    today = dt.datetime.now(dt.timezone.utc).date().isoformat()
    assert spark.range(1).select(processing_date()).first()[0] in {today, (dt.date.fromisoformat(today) + dt.timedelta(days=1)).isoformat()}


def test_only_plain_numbers_are_numbers(spark):
    texts = ["1", " -2.5 ", "1e2", ".5", "NaN", "Infinity", "1d", "1f", "", "0x1", "1.2.3", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [r[0] for r in df.select(plain_double("v")).collect()] == [1.0, -2.5, 100.0, 0.5, *[None] * 8]
    df = spark.createDataFrame([("1234.0000000001",), ("1234.000",), ("9223372036854775807",)], "v string")
    assert [r[0] for r in df.select(integral_bigint("v")).collect()] == [None, 1234, 2**63 - 1]
