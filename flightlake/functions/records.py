"""Codecs for stream records and transform envelopes.

Record payloads travel as bytes or base64 text and must be JSON objects. The
checks here are stricter than Spark's lenient readers and are spelled out so
that every record gets exactly one verdict:

* base64: only ``A-Z a-z 0-9 + /``, optional ``=`` padding to a multiple of
  four, unpadded length never one more than a multiple of four, no white space;
* UTF-8: the decoded bytes must be well formed (no replacement characters);
* JSON: exactly one value with optional surrounding white space. Empty text,
  trailing text, a second value, single quotes, ``NaN``/``Infinity`` and a key
  repeated within one object are all invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.functions.flights import as_column
from flightlake.schemas import EVENT_FIELDS

_BASE64_SHAPE = r"^[\p{Alnum}+/]*={0,2}\z"


def utf8_text(data: Column | str) -> Column:
    """Bytes as UTF-8 text; NULL when the bytes are not well-formed UTF-8."""
    return F.try_validate_utf8(as_column(data).cast("string"))


def is_valid_base64(text: Column | str) -> Column:
    """True when ``text`` is canonical standard-alphabet base64 (padding optional)."""
    t = as_column(text)
    over = F.octet_length(t) % 4
    ok = t.rlike(_BASE64_SHAPE) & F.when(t.endswith("="), over == 0).otherwise(over != 1)
    return F.coalesce(ok, F.lit(False))


def decode_record(text: Column | str) -> Column:
    """Decode base64 text to UTF-8 text.

    Returns ``struct<text: string, error_type: string>``: the decoded text and
    NULL, or NULL and ``invalid_base64`` / ``invalid_utf8``.
    """
    t = as_column(text)
    valid = is_valid_base64(t)
    # Both fields start from the same expression, so Spark decodes each text once for the two.
    decoded = utf8_text(F.unbase64(F.when(valid, t)))
    error = F.when(decoded.isNull(), F.when(valid, F.lit("invalid_utf8")).otherwise(F.lit("invalid_base64")))
    return F.struct(decoded.alias("text"), error.alias("error_type"))


def strict_json_valid(text: Column | str) -> Column:
    """True when ``text`` holds exactly one well-formed JSON value.

    Spark's JSON parser stops after the first complete value and ignores what
    follows, so the text is read inside two different wrappers, ``{"v":x}`` and
    ``[x]``. Any token after the first value is then rejected by at least
    one of them: a closing ``]`` breaks the object, a ``}`` breaks the array and
    a ``,`` followed by anything breaks one or the other. Duplicate keys,
    ``NaN`` and single quotes are rejected by the parser of the first; the
    second only has to find where the value ends, so its elements are counted
    and not parsed.
    """
    t = as_column(text)
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    n_elements = F.json_array_length(F.concat(F.lit("["), t, F.lit("]")))
    return F.coalesce(as_member.isNotNull() & (n_elements == 1), F.lit(False))


def parse_record(text: Column | str, schema: T.DataType | str | None = None) -> Column:
    """Parse text holding exactly one JSON value; NULL for malformed text.

    Without ``schema`` the value comes back as a VARIANT of any kind (object,
    array, scalar or JSON null). With ``schema`` it is read into that type by
    field name, as :func:`pyspark.sql.functions.from_json` does. Text that
    :func:`strict_json_valid` rejects is NULL either way.
    """
    t = as_column(text)
    parsed = F.try_parse_json(t) if schema is None else F.from_json(t, schema)
    return F.when(strict_json_valid(t), parsed)


# First non-blank character of valid JSON text -> its top-level kind; any
# other first character starts a number.
_KIND_BY_FIRST_CHAR = (
    ("{", "object"), ("[", "array"), ('"', "string"),
    ("t", "boolean"), ("f", "boolean"), ("n", "null"),
)


def json_kind(text: Column | str) -> Column:
    """The top-level kind of valid JSON text: object, array, string, number,
    boolean or null (decided by its first non-blank character)."""
    first = F.substring(F.ltrim(as_column(text), F.lit(" \t\r\n")), 1, 1)
    kinds = F.create_map(*[F.lit(x) for pair in _KIND_BY_FIRST_CHAR for x in pair])
    return F.when(first.isNotNull(), F.coalesce(F.try_element_at(kinds, first), F.lit("number")))


def one_line(text: Column | str) -> Column:
    """The text with every CR and every LF replaced by one space."""
    return F.replace(F.replace(as_column(text), F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def base64_text(data: Column | str) -> Column:
    """Standard padded base64 of bytes, without the line breaks Spark may insert."""
    return F.replace(F.base64(as_column(data)), F.lit("\r\n"), F.lit(""))


def frame_record(text: Column | str, encode: bool = True) -> Column:
    """Frame JSON text for delivery: one line plus a trailing newline, encoded
    as UTF-8 and then as base64 (``encode=False`` returns the framed text
    itself). Key order, number spelling and escapes of the original text are
    kept."""
    line = F.concat(one_line(text), F.lit("\n"))
    return base64_text(F.encode(line, "UTF-8")) if encode else line


def event_to_json(*cols: Column | str) -> Column:
    """One-line JSON object of the event fields in field order, nulls kept."""
    fields = cols or EVENT_FIELDS
    return F.to_json(F.struct(*[as_column(c) for c in fields]), {"ignoreNullFields": "false"})


def integral_bigint(number_text: Column | str) -> Column:
    """Number text to BIGINT, accepting integral values written as floats
    (``1234.0``, ``1e3``); NULL for any fraction, text that is not a number, or NULL."""
    t = F.trim(as_column(number_text))
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)([.]0*)?$", 1).try_cast("bigint")

    def whole(scaled: Column) -> Column:
        return F.when((scaled == F.floor(scaled)) & (F.abs(scaled) < 2**53), scaled.try_cast("bigint"))

    # The one-element array gives the number a name. Repeating it for each use makes the code of
    # a row with many such fields too long for the JVM to compile.
    return F.coalesce(digits, F.when(t.rlike("[eE]"), F.get(F.transform(F.array(plain_double(t)), whole), F.lit(0))))


def plain_double(number_text: Column | str) -> Column:
    """Number text to DOUBLE; NULL for anything but digits with an optional
    sign, fraction and exponent, such as ``NaN``, ``Infinity`` or ``1d``."""
    t = F.trim(as_column(number_text))
    return F.when(t.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))
