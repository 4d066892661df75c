"""Date handling for the two clocks of the lake.

``flight_date`` is event time and arrives as text of varying quality;
``processing_date`` is the UTC day a record landed. Both end up as
``yyyy-MM-dd`` text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.functions.flights import as_column

# ISO calendar date with one- or two-digit month and day, optionally followed
# by a space and a 24-hour time of day.
_ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# Strict ISO day: exactly yyyy-MM-dd.
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_MICROS_PER_DAY = 86_400_000_000


def parse_date_or_null(c: Column | str, fmt: str | None = None) -> Column:
    """Flight-date text to ``TIMESTAMP_NTZ``, NULL for anything unreadable.

    Surrounding blanks are trimmed. By default the accepted text is
    ``yyyy-M-d`` naming a real day, optionally followed by `` HH:mm:ss``; the
    time defaults to midnight. Other layouts (``M/D/YYYY``, ``yyyyMMdd``,
    junk, empty) give NULL and nothing raises, even under ANSI mode. With
    ``fmt`` (a Spark datetime pattern such as ``M/d/yyyy``) that layout is
    read instead. A column that is already a date or timestamp is converted
    directly.
    """
    text = F.trim(as_column(c).cast("string"))
    if fmt is not None:
        return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(text.rlike(_ISO_DATE_TIME), text.try_cast("timestamp_ntz"))


def is_iso_day(c: Column | str) -> Column:
    """True when text is exactly ``yyyy-MM-dd`` and names a real calendar day."""
    text = as_column(c)
    return F.coalesce(text.rlike(_ISO_DAY) & text.try_cast("date").isNotNull(), F.lit(False))


def format_day(c: Column | str) -> Column:
    """A timestamp (without zone) or date as ``yyyy-MM-dd`` text, time dropped."""
    return F.date_format(as_column(c), "yyyy-MM-dd")


def month_key(c: Column | str) -> Column:
    """The month key ``mes``: the first seven characters, not validated."""
    return F.substring(as_column(c), 1, 7)


def utc_day(instant: Column | str) -> Column:
    """The UTC calendar day of an instant (``TIMESTAMP``) as ``yyyy-MM-dd``.

    Computed from epoch microseconds, so the session time zone never shifts
    the day: 2025-01-02T00:00:01Z is 2025-01-02 in every zone.
    """
    micros = F.unix_micros(as_column(instant))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def clock_day(df: DataFrame, name: str) -> Column:
    """The UTC day of clock column ``name`` of ``df`` as ``yyyy-MM-dd``.

    An instant (``TIMESTAMP``) goes through :func:`utc_day`. A
    ``TIMESTAMP_NTZ`` clock is a wall clock already read in UTC and is only
    formatted: converting it through the session time zone would shift it.
    """
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return F.date_format(F.col(name), "yyyy-MM-dd")
    return utc_day(F.col(name))


def processing_date(clock: Column | None = None) -> Column:
    """The landing day stamp: the UTC day of ``clock`` (an instant column or
    literal), by default of the current time, as ``yyyy-MM-dd``."""
    return utc_day(F.current_timestamp() if clock is None else clock)
