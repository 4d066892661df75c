"""Cancellation rollups: golden rows, NULL rules, and the same results in plain SQL."""

from __future__ import annotations

import pytest

from flightlake.operators import rollups
from flightlake.plans import reports
from flightlake.schemas import RAW_SCHEMA

from tests.helpers import duck, flag_rows, normalized, spark_rows, sql_rows


def _events(spark, rows):
    full = [r + (None,) * (len(RAW_SCHEMA.fields) - len(r)) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_daily_rules(spark):
    ev = flag_rows(spark, [
        ("2020-04-01", 0.0), ("2020-04-01", 1.0), ("2020-04-01", 0.0),
        ("2020-04-02", 1.0), ("2020-04-02", 1.0), ("2020-04-02", None),
        ("2020-04-03", None), ("", 0.0), (None, 1.0), (None, 1.0),
    ])
    got = spark_rows(rollups.daily_cancellations(ev))
    assert got == [
        (None, 2.0, 0, 2, 100.0),
        ("", 0.0, 1, 1, 0.0),
        ("2020-04-01", 1.0, 2, 3, 33.33333333333333),
        ("2020-04-02", 2.0, 0, 3, 100.0),
        ("2020-04-03", None, None, 1, None),
    ]


def test_monthly_is_weighted_by_flight(spark):
    ev = flag_rows(spark, [
        ("2020-04-01", 0.0), ("2020-04-01", 1.0), ("2020-04-01", 0.0),
        ("2020-04-02", 1.0), ("2020-04-02", 1.0), ("2020-04-02", None),
        ("2020-04-03", None), ("2020-04-15", 0.0),
    ])
    assert spark_rows(rollups.monthly_cancellations(ev)) == [("2020-04", 3.0, 3, 8, 50.0)]
    assert spark_rows(rollups.cancellation_totals(ev)) == [(3.0, 3, 8, 50.0)]


def test_reconciliation_matches_everywhere(spark):
    ev = flag_rows(spark, [("2020-04-01", 1.0), ("2020-05-01", None), (None, 0.0), ("", 1.0), ("2020-04-09", 0.0)])
    rows = rollups.daily_monthly_reconciliation(ev).collect()
    assert len(rows) == 4 and all(r.matches for r in rows)


def test_partitioning_does_not_change_results(spark, small_dir):
    flights = spark.read.parquet(f"{small_dir}/landed_flights.parquet")
    a = normalized(spark_rows(rollups.daily_cancellations(flights)))
    b = normalized(spark_rows(rollups.daily_cancellations(flights.repartition(13))))
    assert a == b


CASES = [
    (reports.daily_cancellations, reports.DAILY_CANCELLATIONS_SQL, True),
    (reports.monthly_cancellations, reports.MONTHLY_CANCELLATIONS_SQL, True),
    (reports.cancellation_totals, reports.CANCELLATION_TOTALS_SQL, False),
    (reports.daily_cancellations_in_range, reports.DAILY_CANCELLATIONS_IN_RANGE_SQL, True),
    (reports.filter_flights_in_range, reports.FLIGHTS_IN_RANGE_SQL, False),
    (reports.daily_monthly_reconciliation, reports.DAILY_MONTHLY_RECONCILIATION_SQL, False),
    (reports.flight_dates_per_processing_date, reports.FLIGHT_DATES_PER_PROCESSING_DATE_SQL, False),
    (reports.operated_flags, reports.OPERATED_FLAGS_SQL, False),
    (reports.month_keys, reports.MONTH_KEYS_SQL, False),
    (reports.flight_labels, reports.FLIGHT_LABELS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_plain_sql(spark, test_data_dir, folder, query, sql, ordered):
    data_dir = f"{test_data_dir}/{folder}"
    got = spark_rows(query(spark, data_dir))
    expected = sql_rows(duck(data_dir), sql)
    assert normalized(got) == normalized(expected)
    if ordered:
        keys = [r[0] for r in got]
        assert keys == sorted(keys, key=lambda k: (k is not None, k or ""))


def test_event_json_parses_back_to_the_row(spark, odd_dir):
    import json

    from flightlake.schemas import EVENT_FIELDS

    for row in reports.events_as_json(spark, odd_dir).collect():
        pairs = json.loads(row.value, object_pairs_hook=lambda p: p)
        assert [k for k, _ in pairs] == list(EVENT_FIELDS)
        assert [v for _, v in pairs] == [row[f] for f in EVENT_FIELDS]
