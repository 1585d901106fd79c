"""Raw-table profiles on small made-up trips, checked against plain Python."""

from collections import defaultdict

from farebox.operators import profiling
from tests.test_daily_fact import COLUMNS, raw, trip


def test_late_arrival_lag_matches_python(spark):
    trips = [
        trip("2021-01-05 08:00:00", total=10.0, month="2021-01"),
        trip("2021-01-31 23:59:59", total=2.5, month="2021-01"),
        trip("2020-12-31 23:00:00", total=4.0, month="2021-01"),
        trip("2020-11-02 07:00:00", total=None, month="2021-02"),
        trip("2021-04-01 00:00:00", total=1.0, month="2021-03"),
        trip("2020-12-15 12:00:00", total=3.0, month="2022-01"),
        trip(None, total=6.0, month="2021-02"),
        trip(None, total=None, month="2021-02"),
    ]
    got = {(r.load_month, r.lag_months): (r.trips, r.total_revenue)
           for r in profiling.late_arrival_lag(raw(spark, *trips)).collect()}

    want = defaultdict(lambda: [0, 0.0])
    for t in trips:
        row = dict(zip(COLUMNS, t))
        pickup, total, month = row["tpep_pickup_datetime"], row["total_amount"], row["load_month"]
        year, mon = (int(x) for x in month.split("-"))
        lag = None if pickup is None else (year - pickup.year) * 12 + (mon - pickup.month)
        want[(month, lag)][0] += 1
        want[(month, lag)][1] += total or 0.0
    assert got == {k: tuple(v) for k, v in want.items()}
    assert got[("2021-03", -1)] == (1, 1.0)
    assert got[("2022-01", 13)] == (1, 3.0)
    assert got[("2021-02", None)] == (2, 6.0)
