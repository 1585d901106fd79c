"""Laws of whole runs over the warehouse, on small made-up trips and files."""

import pytest
from pyspark.sql import functions as F

from farebox.operators import quality
from farebox.operators.profiling import audit_rows
from farebox.operators.trips import settled_trip_fact, trip_fact
from farebox.plans import daily_fact, group_fact, ingest, schedule, trip_fact as trip_fact_plan
from farebox.plans.daily_fact import DAILY_ROUTES
from farebox.plans.ingest import RAW_TRIPS
from farebox.plans.quality_history import HISTORY, record_month
from farebox.plans.trip_fact import TRIP_FACT
from farebox.sources.csv_files import MissingMonthFile
from farebox.sources.sinks import append_table
from farebox.sources.warehouse import Warehouse, run_change
from tests.test_daily_fact import raw, trip
from tests.test_fixture_batches import FEBRUARY, JANUARY, write_month


def rows(df):
    return sorted(map(repr, df.collect()))


def full_refresh(spark, data, path):
    fresh = Warehouse(spark, str(path))
    daily_fact.load_daily_fact(data, fresh, full_refresh=True)
    return rows(fresh.read(DAILY_ROUTES))


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    write_month(folder, "2021-01", JANUARY)
    write_month(folder, "2021-02", FEBRUARY)
    return folder


def test_a_missing_month_stops_the_schedule_and_keeps_earlier_months(spark, landing, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    with pytest.raises(MissingMonthFile, match="2021-03"):
        schedule.run_months(spark, str(landing), warehouse, ["2021-01", "2021-02", "2021-03"])
    assert warehouse.read(ingest.NOTED_TRIPS).count() == 13
    assert warehouse.read(DAILY_ROUTES).count() == 5
    assert warehouse.read(TRIP_FACT).count() == 0
    report = schedule.run_months(spark, str(landing), warehouse, ["2021-01", "2021-02"])
    assert (report.count(), warehouse.read(TRIP_FACT).count(), warehouse.read(DAILY_ROUTES).count()) == (18, 13, 5)


def test_a_corrected_month_changes_all_tables_together(spark, landing, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    stored = raw(spark, trip("2021-01-05 08:00:00"), trip("2021-02-03 08:00:00", month="2021-02"),
                 trip("2021-01-05 09:00:00", pu=4, month="2021-02"))
    run_change(warehouse, lambda change: append_table(stored, change, ingest.RAW_TRIPS))
    run_change(warehouse, trip_fact_plan.refresh_months)
    daily_fact.load_daily_fact(warehouse.read(ingest.RAW_TRIPS), warehouse)
    january = warehouse.begin().parts(TRIP_FACT)["2021-01"]
    write_month(landing, "2021-02", FEBRUARY + "\ncut off,")
    for _ in range(2):          # a rerun leaves every table as it is
        assert schedule.correct_month(spark, str(landing), warehouse, "2021-02").count() == 18
        now = warehouse.read(ingest.RAW_TRIPS)
        assert (now.count(), warehouse.read(ingest.QUARANTINE).count()) == (5, 1)
        assert rows(warehouse.read(TRIP_FACT).drop("load_month")) == rows(trip_fact(now))
    assert warehouse.begin().parts(TRIP_FACT)["2021-01"] == january
    assert rows(warehouse.read(DAILY_ROUTES)) == full_refresh(spark, now, tmp_path / "fresh")
    # A valid trip without a location stops the run, and nothing changes.
    before = warehouse.newest()
    write_month(landing, "2021-02", FEBRUARY.replace(",N,30,40", ",N,,40"))
    with pytest.raises(quality.QualityCheckError, match="pickup_location_id"):
        schedule.correct_month(spark, str(landing), warehouse, "2021-02")
    assert warehouse.newest() == before


def test_overlapping_backfills_equal_a_full_refresh(spark, tmp_path):
    data = raw(spark, *[trip(f"2021-0{m}-0{d} 08:00:00", pu=d, month=f"2021-0{load}")
                        for load in (1, 2, 3) for m in range(1, load + 1) for d in (1, 2)])
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    months = ["2021-01", "2021-02", "2021-03"]
    schedule.backfill_months(warehouse, data, months)
    expected = full_refresh(spark, data, tmp_path / "fresh")
    assert rows(warehouse.read(DAILY_ROUTES)) == expected
    schedule.backfill_months(warehouse, data, months[:1])
    assert rows(warehouse.read(DAILY_ROUTES)) == expected
    bad = data.unionByName(raw(spark, trip("2021-04-01 08:00:00", pu=None, month="2021-04")))
    with pytest.raises(quality.QualityCheckError):
        schedule.backfill_months(warehouse, bad, [*months, "2021-04"])
    assert rows(warehouse.read(DAILY_ROUTES)) == expected


def test_overlapping_loads_read_their_month_and_update_the_fact_once(spark, tmp_path, monkeypatch):
    warehouse, seen, updates = Warehouse(spark, str(tmp_path / "w")), spark.sparkContext.accumulator(0), []

    def counted(row):
        seen.add(1)
        return row

    def update(*args):
        updates.append(args)
        return daily_fact.recompute_days(*args)

    monkeypatch.setattr(schedule, "recompute_days", update)
    trips = [trip("2021-01-01 08:00:00", month=m) for m in ("2021-01", "2021-02", "2021-03")]
    data = spark.createDataFrame(spark.sparkContext.parallelize(trips, 1).map(counted), RAW_TRIPS.schema)
    schedule.backfill_months(warehouse, data, ["2021-01", "2021-02", "2021-03"])
    assert (len(updates), seen.value) == (3, 9)
    assert warehouse.read(DAILY_ROUTES).first().trip_count == 3


def test_a_load_starts_over_if_another_publishes_first(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    january, february = (raw(spark, trip("2021-01-05 08:00:00", month=m), trip(None, month=m)) for m in ("2021-01", "2021-02"))
    between = [february]

    def update(*args):
        while between:
            schedule.load_month(warehouse, between.pop(), "2021-02")
        return daily_fact.recompute_days(*args)

    monkeypatch.setattr(schedule, "recompute_days", update)
    schedule.load_month(warehouse, january, "2021-01", attempts=2)
    assert warehouse.read(DAILY_ROUTES).first().trip_count == 2
    assert warehouse.read(RAW_TRIPS).count() == 4
    schedule.load_month(warehouse, january.where("false"), "2021-01")        # an empty delivery empties the month
    assert warehouse.read(DAILY_ROUTES).first().trip_count == 1


def test_a_refresh_rewrites_only_replaced_months(spark, tables_dir):
    source = spark.read.parquet(f"{tables_dir}/trip_records.parquet").where("load_month <> '2021-02'")
    landed = ingest.ingest_monthly_files(spark, tables_dir).where("load_month = '2021-02'")
    expected = trip_fact(source.unionByName(landed))
    found = trip_fact_plan.trip_fact_month_refresh(spark, tables_dir)
    assert rows(found.drop("load_month")) == rows(expected)


def test_history_shows_which_month_broke_which_test(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    once, twice, other = trip("2021-01-01 08:00:00"), trip("2021-01-01 09:00:00"), trip("2021-01-01 10:00:00", vendor=None)
    months = {"2021-01": [once, twice, twice], "2021-02": [once, twice, other], "2021-03": [once, other, other]}
    for month, trips in [*months.items(), ("2021-03", months["2021-03"])]:
        run_change(warehouse, lambda change: record_month(change, raw(spark, *trips), month))
    history = warehouse.read(HISTORY)
    assert history.count() == 54
    unique = history.where("check_name = 'unique'").orderBy("load_month").collect()
    assert [(r.failures, r.new_failures, r.passed) for r in unique] == [(1, 1, False), (2, 1, False), (3, 1, False)]
    vendors = history.where("relation = 'raw_trips' AND column_name = 'vendorid'").orderBy("load_month").collect()
    assert [(r.failures, r.new_failures, r.passed) for r in vendors] == [(0, 0, True), (1, 1, False), (3, 2, False)]


def test_a_months_trips_are_read_once_for_all_its_tests(spark, tmp_path):
    warehouse, seen = Warehouse(spark, str(tmp_path / "w")), spark.sparkContext.accumulator(0)

    def counted(row):
        seen.add(1)
        return row

    trips = [trip("2021-01-01 08:00:00"), trip("2021-01-01 08:00:00"), trip("2021-01-01 09:00:00", vendor=None)]
    rows = spark.createDataFrame(spark.sparkContext.parallelize(trips, 2).map(counted), RAW_TRIPS.schema)
    run_change(warehouse, lambda change: record_month(change, rows, "2021-01"))
    assert seen.value == len(trips)
    assert warehouse.read(HISTORY).where("NOT passed").count() == 4


def test_history_of_empty_months_and_of_ids_with_nulls(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    nameless = trip(None, vendor=None, pu=None)
    for month, trips in {"2021-01": [], "2021-02": [nameless], "2021-03": [], "2021-04": [nameless, nameless]}.items():
        run_change(warehouse, lambda change: record_month(change, raw(spark, *trips), month))
    history = warehouse.read(HISTORY).orderBy("load_month").collect()
    assert len(history) == 72
    assert [(r.failures, r.new_failures) for r in history if r.check_name == "unique"] == [(0, 0), (0, 0), (0, 0), (1, 1)]
    assert [(r.failures, r.new_failures) for r in history if (r.relation, r.column_name) == ("fact_trips", "vendor_id")] \
        == [(0, 0), (1, 1), (1, 0), (3, 2)]


def test_audit_finds_rows_stored_too_often_or_never(spark):
    a, b, c = trip("2021-01-01 08:00:00"), trip("2021-01-01 09:00:00", total=float("nan")), trip("2021-01-01 10:00:00", vendor=None)
    negative_zero = trip("2021-01-01 11:00:00", distance=-0.0), trip("2021-01-01 11:00:00", distance=0.0)
    found = audit_rows(raw(spark, a, a, b, b, c, negative_zero[0]), raw(spark, a, a, b, a, negative_zero[1]))
    assert sorted((r.tpep_pickup_datetime.hour, r.file_copies, r.table_copies) for r in found.collect()) == [(8, 2, 3), (9, 2, 1), (10, 1, 0)]


def test_trips_settle_to_one_row_an_id(spark):
    ride, back = trip("2021-01-01 08:00:00"), trip("2021-01-01 08:00:00", total=-10.0)
    row = settled_trip_fact(raw(spark, ride, ride, back)).first()
    assert (row.fare_amount, row.total_amount, row.raw_rows) == (0.0, 0.0, 3)
    assert quality.duplicate_keys(settled_trip_fact(raw(spark, ride, ride, back)), ["trip_id"]).count() == 0


def test_groups_with_null_keys_load_once_and_wide_ids_fail(spark, tmp_path):
    name = "daily_groups_test"
    group_fact.create_group_fact(spark, name, str(tmp_path / "groups"))
    try:
        data = raw(spark, trip("2021-01-01 08:00:00", vendor=None, pu=None), trip("2021-01-01 09:00:00", payment=None),
                   trip("2021-01-01 09:00:00", payment=2))
        for _ in range(2):
            group_fact.load_group_fact(data, name)
            assert sorted(r.trip_count for r in spark.table(name).collect()) == [1, 1, 1]
        wide = spark.table(name).withColumn("vendor_id", F.lit(7.4)).where("payment_type = 2")
        group_fact.load_groups(wide, name)
        assert spark.table(name).where("vendor_id = 7").count() == 1
        with pytest.raises(Exception, match="(?i)overflow"):
            group_fact.load_groups(wide.withColumn("vendor_id", F.lit(3e9)), name)
        assert spark.table(name).count() == 4
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
