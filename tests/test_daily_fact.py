"""Incremental daily fact loads: invariants and failure cases on small made-up trips."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farebox.operators import quality
from farebox.plans import daily_fact
from farebox.schema import RAW_TABLE_SCHEMA
from farebox.session import checkpoint_root
from farebox.plans.daily_fact import DAILY_ROUTES
from farebox.sources.warehouse import ConflictError, Warehouse, run_change

COLUMNS = [f.name for f in RAW_TABLE_SCHEMA.fields]


def trip(pickup, pu=1, do=2, vendor=1, payment=1, distance=1.0, total=10.0, month="2021-01"):
    t = dt.datetime.fromisoformat(pickup) if pickup else None
    values = dict(vendorid=vendor, tpep_pickup_datetime=t, tpep_dropoff_datetime=t,
                  passenger_count=1, trip_distance=distance, ratecodeid=1, store_and_fwd_flag="N",
                  pulocationid=pu, dolocationid=do, payment_type=payment, fare_amount=total,
                  tip_amount=0.0, total_amount=total, load_month=month)
    return tuple(values.get(c) for c in COLUMNS)


def raw(spark, *trips):
    return spark.createDataFrame(list(trips), RAW_TABLE_SCHEMA)


@pytest.fixture()
def fact(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "fact"))


def test_rerun_adds_nothing(spark, fact):
    batch = raw(spark, trip("2021-01-01 08:00:00"), trip("2021-01-02 08:00:00", pu=3))
    daily_fact.load_daily_fact(batch, fact)
    first = sorted(map(tuple, fact.read(DAILY_ROUTES).collect()))
    daily_fact.load_daily_fact(batch, fact)
    assert sorted(map(tuple, fact.read(DAILY_ROUTES).collect())) == first


def test_null_location_fails_and_writes_nothing(spark, fact):
    daily_fact.load_daily_fact(raw(spark, trip("2021-01-01 08:00:00")), fact)
    before = fact.read(DAILY_ROUTES).count()
    bad = raw(spark, trip("2021-01-02 08:00:00", pu=None))
    with pytest.raises(quality.QualityCheckError, match="pickup_location_id"):
        daily_fact.load_daily_fact(bad, fact)
    assert fact.read(DAILY_ROUTES).count() == before


def test_future_trip_blocks_later_batches_until_full_refresh(spark, fact):
    daily_fact.load_daily_fact(raw(spark, trip("2029-06-01 08:00:00")), fact)
    normal = raw(spark, trip("2029-06-01 08:00:00"), trip("2021-01-05 08:00:00", pu=7))
    daily_fact.load_daily_fact(normal, fact)
    assert fact.read(DAILY_ROUTES).count() == 1
    daily_fact.load_daily_fact(normal, fact, full_refresh=True)
    assert fact.read(DAILY_ROUTES).count() == 2


def test_boundary_day_is_reloaded_for_new_keys_only(spark, fact):
    daily_fact.load_daily_fact(raw(spark, trip("2021-01-02 08:00:00")), fact)
    late = raw(spark, trip("2021-01-01 09:00:00", pu=5), trip("2021-01-02 09:00:00"),
               trip("2021-01-02 10:00:00", pu=6))
    daily_fact.load_daily_fact(late, fact)
    keys = sorted((r.trip_date.day, r.pickup_location_id, r.trip_count) for r in fact.read(DAILY_ROUTES).collect())
    assert keys == [(2, 1, 1), (2, 6, 1)]


def test_daily_replay_equals_full_refresh(spark, fact, tmp_path):
    trips = [trip(f"2021-01-0{d} 0{h}:00:00", pu=d + h % 2, do=h) for d in (1, 2, 3) for h in (1, 2, 3)]
    trips.append(trip(None))
    data = raw(spark, *trips)
    pickup_date = F.col("tpep_pickup_datetime").cast("date")
    for day in (1, 2, 3):
        step = data.where(F.col("tpep_pickup_datetime").isNull()
                          | (pickup_date <= F.lit(dt.date(2021, 1, day))))
        daily_fact.load_daily_fact(step, fact)
    full = Warehouse(spark, str(tmp_path / "full"))
    daily_fact.load_daily_fact(data, full, full_refresh=True)
    assert sorted(map(tuple, fact.read(DAILY_ROUTES).collect())) == sorted(map(tuple, full.read(DAILY_ROUTES).collect()))


def test_replay_job_equals_full_refresh(spark, fact, tmp_path):
    trips = [trip(f"2021-01-0{d} 0{h}:00:00", pu=d + h % 2, do=h, total=float(d * h))
             for d in (1, 2, 3, 4, 5) for h in (1, 2, 3)]
    trips += [trip(None), trip(None), trip("2021-01-03 05:00:00", distance=-1.0),
              trip("2021-01-02 04:00:00", total=None), trip("2021-01-04 01:00:00", total=float("nan"))]
    data = raw(spark, *trips)
    scratch = Path(checkpoint_root(spark).removeprefix("file:")) / "farebox"
    before = set(scratch.glob("raw_by_pickup_day-*"))
    steps = daily_fact.replay_daily(data, fact)
    assert steps == 5
    assert set(scratch.glob("raw_by_pickup_day-*")) == before
    full = Warehouse(spark, str(tmp_path / "full"))
    daily_fact.load_daily_fact(data, full, full_refresh=True)
    got, want = fact.read(DAILY_ROUTES).collect(), full.read(DAILY_ROUTES).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))


@pytest.mark.parametrize("one_task_trips", [daily_fact.ONE_TASK_TRIPS, 0])
def test_each_replayed_load_takes_few_jobs(spark, fact, monkeypatch, one_task_trips):
    monkeypatch.setattr(daily_fact, "ONE_TASK_TRIPS", one_task_trips)
    context, load, jobs = spark.sparkContext, daily_fact.load_daily_fact, []

    def next_job():
        group = f"replay-{one_task_trips}-{len(jobs)}"
        context.setJobGroup(group, "")
        context.parallelize([1], 1).count()
        context.setLocalProperty("spark.jobGroup.id", None)
        return max(context.statusTracker().getJobIdsForGroup(group))

    def counted(*args):
        before = next_job()
        load(*args)
        jobs.append(0)
        jobs[-1] = next_job() - before - 1

    monkeypatch.setattr(daily_fact, "load_daily_fact", counted)
    days = range(1, 5)
    trips = [trip(f"2021-01-0{d} 0{h}:00:00", pu=h, do=d) for d in days for h in (1, 1, 2, 3)]
    assert daily_fact.replay_daily(raw(spark, *trips), fact) == len(jobs) == 4
    assert max(jobs) <= (3 if one_task_trips else 4)       # stored keys, (shuffle,) write, check
    found = sorted((r.trip_date.day, r.pickup_location_id, r.trip_count) for r in fact.read(DAILY_ROUTES).collect())
    assert found == [(d, pu, 2 if pu == 1 else 1) for d in days for pu in (1, 2, 3)]


def test_loads_of_different_days_share_their_compiled_code(spark, fact):
    """A date in a filter would be compiled into the code of each load's query."""
    daily_fact.load_daily_fact(raw(spark, trip("2021-01-02 08:00:00")), fact)
    now = raw(spark, trip("2021-01-02 08:00:00"), trip("2021-01-03 08:00:00"))
    rows = daily_fact.new_fact_rows(lambda mark: now, fact.begin())
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "2021-01-02" not in plan and "18629" not in plan     # the mark, also as days since 1970
    assert [r.trip_date for r in rows.collect()] == [dt.date(2021, 1, 3)]


def test_replay_step_reads_only_days_from_mark(spark, tmp_path):
    data = raw(spark, *[trip(f"2021-01-0{d} 08:00:00") for d in range(1, 8)], trip(None))
    by_day = daily_fact.store_by_pickup_day(data, str(tmp_path / "by_day"))
    step = daily_fact.replay_step_input(by_day, dt.date(2021, 1, 3), dt.date(2021, 1, 5))
    plan = step._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pickup_day" in plan
    assert step.columns == COLUMNS
    days = sorted((r.tpep_pickup_datetime.day if r.tpep_pickup_datetime else 0) for r in step.collect())
    assert days == [0, 3, 4, 5]


def test_route_grain_keeps_every_trip_first_group_does_not(spark, fact, tmp_path):
    data = raw(spark, trip("2021-01-01 08:00:00", vendor=1, total=5.0),
               trip("2021-01-01 09:00:00", vendor=2, total=7.0),
               trip("2021-01-01 10:00:00", vendor=None, total=11.0))
    daily_fact.load_daily_fact(data, fact, "route")
    other = Warehouse(spark, str(tmp_path / "first"))
    daily_fact.load_daily_fact(data, other, "first_group")
    route, first = fact.read(DAILY_ROUTES).first(), other.read(DAILY_ROUTES).first()
    assert (route.trip_count, route.total_revenue, route.vendor_id) == (3, 23.0, None)
    assert (first.trip_count, first.total_revenue, first.vendor_id) == (1, 5.0, 1)


def test_empty_fact_checks_and_mark(spark, fact):
    run_change(fact, lambda change: change.clear(DAILY_ROUTES))
    report = {r.check_name: r.failures for r in quality.fact_checks(fact.read(DAILY_ROUTES)).collect()}
    assert report == {"not_empty": 1, "no_null_trip_date": 0, "no_duplicates": 0}
    from farebox.operators.incremental import mark_value
    assert mark_value(fact.read(DAILY_ROUTES)) == dt.date(1900, 1, 1)


def test_one_writer_at_a_time(spark, fact):
    batch = raw(spark, trip("2021-01-01 08:00:00"))
    other = Warehouse(spark, fact.path)
    with pytest.raises(ConflictError):
        daily_fact.load_daily_fact(batch, fact, before_commit=lambda _: daily_fact.load_daily_fact(batch, other))
    assert fact.read(DAILY_ROUTES).count() == 1


def test_a_load_that_starts_just_before_another_publishes_fails(spark, fact):
    batch = raw(spark, trip("2021-01-01 08:00:00"))
    first, second = fact.begin(), fact.begin()
    daily_fact.add_new_keys(first, batch)
    daily_fact.add_new_keys(second, batch)
    first.commit()
    with pytest.raises(ConflictError):
        second.commit()
    assert fact.read(DAILY_ROUTES).count() == 1


def test_a_killed_load_does_not_stop_the_next(spark, fact):
    batch = raw(spark, trip("2021-01-01 08:00:00"))
    daily_fact.add_new_keys(fact.begin(), batch)            # a process that dies here never commits
    daily_fact.load_daily_fact(batch, fact)
    assert fact.read(DAILY_ROUTES).count() == 1


def test_a_load_groups_only_dates_from_the_mark_on_and_catches_repeated_keys(spark, fact):
    daily_fact.load_daily_fact(raw(spark, trip("2021-01-01 08:00:00"), trip("2021-01-02 08:00:00")), fact)
    before = dict(fact.begin().parts(DAILY_ROUTES)["2021-01-01"])
    daily_fact.load_daily_fact(raw(spark, trip("2021-01-02 08:00:00", pu=3), trip("2021-01-03 08:00:00")), fact)
    assert fact.begin().parts(DAILY_ROUTES)["2021-01-01"] == before
    again = fact.read(DAILY_ROUTES, ["2021-01-03"])

    def repeat(change):
        return daily_fact.check_fact(change, daily_fact.store_days(change, again))

    with pytest.raises(quality.QualityCheckError, match="no_duplicates"):
        run_change(fact, repeat)
    assert fact.read(DAILY_ROUTES).count() == 4


def test_failed_refresh_keeps_old_rows_and_failed_first_load_leaves_no_table(spark, fact):
    def stop(_change):
        raise RuntimeError("stopped")

    batch = raw(spark, trip("2021-01-01 08:00:00"))
    with pytest.raises(RuntimeError, match="stopped"):
        daily_fact.load_daily_fact(batch, fact, full_refresh=True, before_commit=stop)
    assert fact.newest() == 0
    daily_fact.load_daily_fact(batch, fact)
    with pytest.raises(RuntimeError, match="stopped"):
        daily_fact.load_daily_fact(batch, fact, full_refresh=True, before_commit=stop)
    assert fact.read(DAILY_ROUTES).count() == 1


def test_stop_before_publishing_leaves_table_unchanged(spark, fact):
    daily_fact.load_daily_fact(raw(spark, trip("2021-01-01 08:00:00")), fact)

    def stop(_change):
        raise RuntimeError("stopped")

    batch = raw(spark, trip("2021-01-02 08:00:00"))
    with pytest.raises(RuntimeError, match="stopped"):
        daily_fact.load_daily_fact(batch, fact, before_commit=stop)
    assert fact.read(DAILY_ROUTES).count() == 1
    daily_fact.load_daily_fact(batch, fact)
    assert fact.read(DAILY_ROUTES).count() == 2


def test_touched_days_are_recomputed_and_others_keep_their_files(spark, fact):
    stored = raw(spark, trip("2021-01-01 08:00:00", pu=8), trip("2021-01-02 08:00:00", pu=9), trip("2021-01-03 08:00:00"))
    daily_fact.load_daily_fact(stored, fact)
    before = fact.begin().parts(DAILY_ROUTES)
    now = raw(spark, trip("2021-01-01 08:00:00"), trip("2021-01-02 09:00:00"), trip("2021-01-02 10:00:00", month="2021-02"),
              trip("2019-05-05 10:00:00", month="2021-02"), trip("2021-01-03 10:00:00", total=-1.0, month="2021-02"))
    days = daily_fact.valid_trip_days(now.where("load_month = '2021-02'"))
    for _ in range(2):      # a rerun leaves the fact as it is
        run_change(fact, lambda change: daily_fact.recompute_days(change, now, days))
        after = fact.begin().parts(DAILY_ROUTES)
        assert {d: after[d] for d in ("2021-01-01", "2021-01-03")} == {d: before[d] for d in ("2021-01-01", "2021-01-03")}
        found = sorted((r.trip_date.isoformat(), r.pickup_location_id, r.trip_count) for r in fact.read(DAILY_ROUTES).collect())
        assert found == [("2019-05-05", 1, 1), ("2021-01-01", 8, 1), ("2021-01-02", 1, 2), ("2021-01-03", 1, 1)]
    lost = raw(spark, trip("2021-01-02 10:00:00", do=None))
    with pytest.raises(quality.QualityCheckError, match="dropoff_location_id"):
        run_change(fact, lambda change: daily_fact.recompute_days(change, lost, days))
    assert fact.read(DAILY_ROUTES).count() == 4
