"""Record checks against plain Python over generated texts, all made up
for the test.

Strict JSON validation: Hypothesis builds JSON values and damages their
text the ways a message stream does (cut short, trailing text, a second
value, single quotes, a repeated key, NaN); every verdict must equal
Python's strict parse, with repeated keys and non-finite numbers rejected.

Flight-date parsing: generated date texts in several layouts must read
exactly as the ``yyyy-M-d[ HH:mm:ss]`` rule says, written out in Python.

Record decoding: generated payloads as base64, whole or damaged, must decode
(or fail as bad base64 or bad UTF-8) exactly as Python's decoders say.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightlake.functions import decode_record, json_kind, parse_date_or_null, strict_json_valid

TEXT = st.text(alphabet=st.sampled_from(list("ab Zé中\"\\/\t")), max_size=6)
SCALARS = st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.floats(allow_nan=False, allow_infinity=False) | TEXT
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(TEXT, inner, max_size=3),
    max_leaves=8,
)


def _damaged(draw_value, cut, how):
    text = json.dumps(draw_value, ensure_ascii=False, indent=None if how % 2 else 2)
    if how == 0:
        return text
    if how == 1:
        return text[: cut % max(1, len(text))]
    if how == 2:
        return text + " x"
    if how == 3:
        return text + text
    if how == 4:
        return text.replace('"', "'")
    if how == 5:
        return '{"k": 1, "k": ' + text + "}"
    return text.replace("0", "NaN", 1)


def _python_valid(text: str) -> bool:
    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    try:
        json.loads(text, object_pairs_hook=no_repeats, parse_constant=no_constants)
    except ValueError:
        return False
    return True


def _kind(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    return "null" if value is None else "number"


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(VALUES, st.integers(0, 10**6), st.integers(0, 6)), min_size=1, max_size=20))
def test_strict_json_valid_equals_python(spark, cases):
    texts = [_damaged(v, cut, how) for v, cut, how in cases]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select("v", strict_json_valid("v").alias("ok"), json_kind("v").alias("kind")).collect()
    for row in got:
        valid = _python_valid(row.v)
        assert row.ok == valid, row.v
        if valid:
            assert row.kind == _kind(json.loads(row.v)), row.v


# Generated flight-date texts: digits of every width, impossible days and
# times, padding blanks, and the slash and compact layouts the source uses.
YEARS = st.integers(1, 9999)
MONTHS = st.integers(0, 13)
DAYS = st.integers(0, 32)
TIMES = st.none() | st.tuples(st.integers(0, 25), st.integers(0, 61), st.integers(0, 61))


@st.composite
def _date_texts(draw):
    y, m, d, t = draw(YEARS), draw(MONTHS), draw(DAYS), draw(TIMES)
    layout = draw(st.integers(0, 3))
    if layout == 0:
        text = f"{y:04d}-{m:0{draw(st.integers(1, 2))}d}-{d:0{draw(st.integers(1, 2))}d}"
    elif layout == 1:
        text = f"{m}/{d}/{y:04d}"
    elif layout == 2:
        text = f"{y:04d}{m:02d}{d:02d}"
    else:
        text = f"{y}-{m}-{d}"
    if t is not None:
        text += " " + ":".join(f"{v:02d}" for v in t)
    pad = " " * draw(st.integers(0, 2))
    return pad + text + pad


def _python_date(text: str):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?", text.strip(" "))
    if not m:
        return None
    parts = [int(p) if p is not None else 0 for p in m.groups()]
    try:
        return dt.datetime(*parts)
    except ValueError:
        return None


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_date_texts(), min_size=1, max_size=30))
def test_parse_date_or_null_equals_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for row in df.select("v", parse_date_or_null("v").alias("p")).collect():
        assert row.p == _python_date(row.v), row.v


# Generated record payloads: text, random bytes and the byte FF, as base64
# that is then damaged the ways transform batches carry it.
PAYLOADS = st.text(max_size=12).map(lambda t: t.encode("utf-8")) | st.binary(max_size=12) | st.just(b"\xff")


@st.composite
def _base64_texts(draw):
    text = base64.b64encode(draw(PAYLOADS)).decode()
    how = draw(st.integers(0, 4))
    if how == 1:
        text = text.rstrip("=")
    elif how == 2:
        text = "!!!" + text
    elif how == 3:
        at = draw(st.integers(0, len(text)))
        text = text[:at] + "!" + text[at:]
    elif how == 4:
        text = text[: draw(st.integers(0, len(text)))]
    return text


def _python_decode(text: str) -> tuple[str | None, str | None]:
    body = text.rstrip("=")
    padded = len(text) - len(body)
    if (
        not re.fullmatch(r"[A-Za-z0-9+/]*(=|==)?", text)
        or len(body) % 4 == 1
        or (padded and len(text) % 4)
    ):
        return None, "invalid_base64"
    raw = base64.b64decode(body + "=" * (-len(body) % 4))
    try:
        return raw.decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "invalid_utf8"


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_base64_texts(), min_size=1, max_size=30))
def test_decode_record_equals_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for row in df.select("v", decode_record("v").alias("d")).collect():
        assert (row.d.text, row.d.error_type) == _python_decode(row.v), row.v
