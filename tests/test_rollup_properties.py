"""Rollups against a plain Python count over generated flights.

Hypothesis builds small tables of made-up flights: dates from a few days
of two months plus NULL and empty text, flags 0, 1 or NULL, repeated rows
allowed. Every rollup must equal the brute-force result.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightlake.operators import rollups

from tests.helpers import flag_rows, normalized, spark_rows

DATES = st.sampled_from(["2020-04-01", "2020-04-02", "2020-05-31", "", None])
FLAGS = st.sampled_from([0.0, 1.0, None])
FLIGHTS = st.lists(st.tuples(DATES, FLAGS), min_size=1, max_size=40)


def _measures(flags: list[float | None]) -> tuple:
    known = [f for f in flags if f is not None]
    if not known:
        return None, None, len(flags), None
    return sum(known), sum(1 for f in known if f == 0), len(flags), 100 * sum(known) / len(known)


def _brute(pairs, key) -> list[tuple]:
    groups: dict = {}
    for date, flag in pairs:
        groups.setdefault(key(date), []).append(flag)
    return [(k, *_measures(v)) for k, v in groups.items()]


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(FLIGHTS)
def test_daily_rollup_equals_python(spark, pairs):
    got = rollups.daily_cancellations(flag_rows(spark, pairs))
    assert normalized(spark_rows(got)) == normalized(_brute(pairs, lambda d: d))


@SETTINGS
@given(FLIGHTS)
def test_monthly_rollup_equals_python(spark, pairs):
    got = rollups.monthly_cancellations(flag_rows(spark, pairs))
    assert normalized(spark_rows(got)) == normalized(_brute(pairs, lambda d: None if d is None else d[:7]))


@SETTINGS
@given(FLIGHTS)
def test_totals_equal_python(spark, pairs):
    got = rollups.cancellation_totals(flag_rows(spark, pairs))
    assert normalized(spark_rows(got)) == normalized([_measures([f for _, f in pairs])])


def test_a_hot_day_holding_a_third_of_all_flights(spark):
    # Made-up flights: one day holds a third of them, spread over all tasks.
    pairs = [("2020-04-01" if i % 3 == 0 else f"2020-04-{2 + i % 20:02d}", [0.0, 1.0, None][i % 7 % 3])
             for i in range(3000)]
    flights = flag_rows(spark, pairs).repartition(8)
    got = rollups.daily_cancellations(flights)
    assert normalized(spark_rows(got)) == normalized(_brute(pairs, lambda d: d))
    hot = [r for r in got.collect() if r.flight_date == "2020-04-01"][0]
    assert hot.vuelos_totales == 1000
