"""Per-flight attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    """A column name or Column as a Column."""
    return F.col(c) if isinstance(c, str) else c


def operated_flag(cancelled: Column | str) -> Column:
    """1 when the cancelled flag equals 0, 0 for any other value, NULL for NULL.

    Summing it counts operated flights; a NULL flag counts toward neither the
    operated nor the cancelled flights. Diverted flights are operated.
    """
    return (as_column(cancelled) == F.lit(0)).cast("int")


def flight_label(
    code: Column | str = "airline_code",
    number: Column | str = "flight_number",
    origin: Column | str = "origin",
    destination: Column | str = "destination",
) -> Column:
    """Readable label such as ``AL101 AAA->BBB``; NULL when any part is NULL."""
    return F.concat(
        as_column(code),
        as_column(number).cast("string"),
        F.lit(" "),
        as_column(origin),
        F.lit("->"),
        as_column(destination),
    )
