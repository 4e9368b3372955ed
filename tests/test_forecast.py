"""The booking forecast against what was then booked, and on a made-up shop with quiet Sundays."""

import datetime as dt

import pytest

from salonlens.operators import forecast
from salonlens.plans import reports
from salonlens.sources.tables import INPUT_SCHEMAS
from tests.conftest import data_dirs, duck

TODAY = dt.date(2026, 6, 2)


@pytest.mark.parametrize("data_dir", data_dirs(), ids=["sf0.01", "odd"])
def test_forecast_against_the_days_that_followed(spark, data_dir):
    rows = reports.booking_forecast(spark, data_dir, TODAY).collect()
    con = duck(data_dir)
    real = {(s, d): n for s, d, n in con.execute("SELECT service, date, count(*) FROM appointments GROUP BY ALL").fetchall()}
    means = dict(con.execute(
        f"SELECT service, count(*) / 365 FROM appointments WHERE date BETWEEN DATE '{TODAY}' - 364 AND DATE '{TODAY}' AND service IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert len(rows) == 28 * len(means) == len({(r.service, r.date) for r in rows})
    error = sum(abs(r.expected - real.get((r.service, r.date), 0)) for r in rows)
    plain = sum(abs(means[r.service] - real.get((r.service, r.date), 0)) for r in rows)
    assert error <= 1.05 * plain
    assert all(0 <= r.low <= r.high for r in rows)
    assert sum(r.low <= real.get((r.service, r.date), 0) <= r.high for r in rows) >= 0.7 * len(rows)


def test_weekdays_differ_and_the_future_does_not_count(spark):
    rows = []
    for i in range(-40, 365):
        day = TODAY - dt.timedelta(days=i)
        if day.weekday() < 6:
            rows += [(1, day, "Cut", "Nee", None)] * (4 if i >= 0 else 50)
    rows += [(1, TODAY, None, "Nee", None), (1, None, "Cut", "Nee", None), (1, TODAY - dt.timedelta(days=365), "Old", "Nee", None)]
    rows.append((1, TODAY, "Rare", "Ja", None))
    found = forecast.booking_forecast(spark.createDataFrame(rows, INPUT_SCHEMAS["appointments"]), TODAY, 7).collect()
    assert {r.service for r in found} == {"Cut", "Rare"} and len(found) == 14
    for r in found:
        if r.date.weekday() == 6:
            assert tuple(r)[2:] == (0, 0, 0)
        elif r.service == "Cut":
            assert abs(r.expected - 4) < 0.1 and (r.low, r.high) == (4, 4)
        else:
            assert 0 < r.expected < 0.01 and (r.low, r.high) == (0, 0)


def test_no_bookings(spark):
    assert forecast.booking_forecast(spark.createDataFrame([], INPUT_SCHEMAS["appointments"])).collect() == []
