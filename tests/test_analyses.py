"""The analyses equal the SQL that states them, on the sample and the irregular tables."""

from __future__ import annotations

import pytest

from flightlake.plans import analyses
from tests.helpers import duck, normalized, spark_rows, sql_rows

NAMES = [
    "daily_route_cancellations",
    "carrier_monthly_cancellations",
    "cancellation_reasons",
    "late_arrivals_by_landing_day",
    "duplicate_landings",
    "cancellation_trend",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_equals_sql(spark, test_data_dir, name, folder):
    data_dir = f"{test_data_dir}/{folder}"
    found = getattr(analyses, name)(spark, data_dir)
    assert normalized(spark_rows(found)) == normalized(sql_rows(duck(data_dir), getattr(analyses, f"{name.upper()}_SQL")))
