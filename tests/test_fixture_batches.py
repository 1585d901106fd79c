"""Golden tests on two small hand-written monthly files (made up for the tests)."""

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from farebox.operators import incremental, rollups, staging, suite, trips
from farebox.plans import daily_fact, ingest
from farebox.sources import csv_files
from farebox.sources.warehouse import Warehouse

HEADER = (" VendorID ,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
          "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,"
          "tip_amount,total_amount")
JANUARY = """1,2021-01-01 08:00:00,2021-01-01 08:10:00,1,2.0,1,N,10,20,1,10.0,2.0,12.5
1.0,2021-01-01 09:00:00,2021-01-01 09:20:00,2,3.5,1,N,10,20,1,15.0,,15.5
2,2021-01-01 10:00:00,2021-01-01 10:05:00,1,1.0,1,Y,10,20,2,6.0,0.0,6.5
,2021-01-01 23:59:59,2021-01-02 00:15:00,,4.0,,,11,21,,20.0,,20.5
1,2021-01-02 07:00:00,2021-01-02 07:00:00,0,0.0,1,N,10,10,1,0.0,0.0,0.0
1,2021-01-01 08:00:00,2021-01-01 08:10:00,1,2.0,1,N,10,20,1,-10.0,-2.0,-12.5
2,,2021-01-02 08:00:00,1,1.0,1,N,12,22,1,5.0,0.0,5.5
2,2021-01-02 09:00:00,2021-01-02 09:30:00,1,-1.0,1,N,12,22,1,5.0,0.0,5.5
2,2021-01-02 10:00:00,,1,NaN,1,N,12,22,1,5.0,0.0,5.5"""
FEBRUARY = """1,2021-01-01 12:00:00,2021-01-01 12:10:00,1,1.0,1,N,30,40,1,5.0,1.0,6.5
1,2021-01-02 12:00:00,2021-01-02 12:10:00,1,1.0,1,N,10,10,1,5.0,1.0,6.5
1,2021-01-02 13:00:00,2021-01-02 13:10:00,1,1.0,1,N,30,40,1,5.0,1.0,6.5
2,2021-02-01 08:00:00,2021-02-01 08:10:00,1,1.0,1,N,10,20,1,5.0,1.0,6.5"""

D1, D2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)


def write_month(folder, month, body, header=HEADER, raw_bytes=None):
    path = folder / f"output_{month}.csv.gz"
    data = raw_bytes if raw_bytes is not None else (header + "\n" + body + "\n").encode()
    path.write_bytes(gzip.compress(data) if raw_bytes is None else data)
    return path


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    write_month(folder, "2021-01", JANUARY)
    return folder


@pytest.fixture()
def raw_january(spark, landing, tmp_path):
    table = Warehouse(spark, str(tmp_path / "raw"))
    counts, _ = ingest.ingest_landed_files(spark, str(landing), table, ["2021-01"], ingest.RAW_TRIPS)
    assert counts == {"2021-01": 9}
    return table.read(ingest.RAW_TRIPS)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_daily_trip_rollup_golden(raw_january):
    a1 = rollups.daily_trip_rollup(staging.stage_valid_trips(raw_january))
    assert rows(a1, *a1.columns) == sorted([
        (D1, 1, 10, 20, 1, 2, 3, 5.5, 25.0, 2.0, 28.0),
        (D1, 2, 10, 20, 2, 1, 1, 1.0, 6.0, 0.0, 6.5),
        (D1, None, 11, 21, None, 1, 0, 4.0, 20.0, 0.0, 20.5),
        (D2, 1, 10, 10, 1, 1, 0, 0.0, 0.0, 0.0, 0.0),
    ], key=repr)


def test_daily_route_rollup_golden(raw_january):
    a2 = rollups.daily_route_rollup(staging.stage_valid_trips(raw_january))
    assert rows(a2, *a2.columns) == sorted([
        (D1, 10, 20, 3, 4, 6.5, 31.0, 2.0, 34.5),
        (D1, 11, 21, 1, 0, 4.0, 20.0, 0.0, 20.5),
        (D2, 10, 10, 1, 0, 0.0, 0.0, 0.0, 0.0),
    ], key=repr)


def test_first_group_discards_second_vendor(raw_january):
    a1 = rollups.daily_trip_rollup(staging.stage_valid_trips(raw_january))
    kept = incremental.first_group_per_route_day(a1)
    assert kept.agg(F.sum("total_revenue")).first()[0] == pytest.approx(48.5)
    assert a1.agg(F.sum("total_revenue")).first()[0] == pytest.approx(55.0)


def test_invalid_rows_reasons(raw_january):
    reasons = rows(staging.invalid_trip_rows(raw_january), "reason")
    assert reasons == [("bad_distance",), ("bad_distance",), ("bad_total",), ("no_pickup",)]


def test_declared_tests_golden(raw_january):
    stg = staging.stage_trips(raw_january)
    report = {(r.relation, r.column_name, r.check_name): r.failures
              for r in suite.declared_tests(raw_january, stg, trips.trip_fact_from_staged(stg)).collect()}
    assert len(report) == 18
    zero = {("stg_trips", "pickup_location_id"), ("stg_trips", "dropoff_location_id"),
            ("fact_trips", "pickup_location_id"), ("fact_trips", "dropoff_location_id"),
            ("fact_trips", "trip_id")}
    for (rel, col, check), failures in report.items():
        if check == "unique":
            assert failures == 1
        else:
            assert failures == (0 if (rel, col) in zero else 1), (rel, col)
    assert sum(1 for f in report.values() if f) == 13


def test_february_incremental_load(spark, landing, tmp_path):
    write_month(landing, "2021-02", FEBRUARY)
    table = Warehouse(spark, str(tmp_path / "raw"))
    ingest.ingest_landed_files(spark, str(landing), table, ["2021-01"], ingest.RAW_TRIPS)
    fact = Warehouse(spark, str(tmp_path / "fact"))
    daily_fact.load_daily_fact(table.read(ingest.RAW_TRIPS), fact)
    assert fact.read(daily_fact.DAILY_ROUTES).count() == 3
    ingest.ingest_landed_files(spark, str(landing), table, ["2021-02"], ingest.RAW_TRIPS)
    raw = table.read(ingest.RAW_TRIPS)
    daily_fact.load_daily_fact(raw, fact)
    after = fact.read(daily_fact.DAILY_ROUTES)
    assert after.count() == 5
    kept = after.where((F.col("trip_date") == D2) & (F.col("pickup_location_id") == 10)).first()
    assert kept.total_revenue == 0.0 and kept.trip_count == 1
    daily_fact.load_daily_fact(raw, fact)
    assert fact.read(daily_fact.DAILY_ROUTES).count() == 5
    daily_fact.load_daily_fact(raw, fact, full_refresh=True)
    assert fact.read(daily_fact.DAILY_ROUTES).count() == 6


def test_columns_bind_by_name_across_months(spark, landing, tmp_path):
    names = HEADER.split(",")
    reordered = ",".join(names[::-1])
    body = "\n".join(",".join(line.split(",")[::-1]) for line in FEBRUARY.splitlines())
    write_month(landing, "2021-02", body, header=reordered)
    table = Warehouse(spark, str(tmp_path / "raw"))
    ingest.ingest_landed_files(spark, str(landing), table, ["2021-01", "2021-02"], ingest.RAW_TRIPS)
    feb = table.read(ingest.RAW_TRIPS, ["2021-02"]).orderBy("tpep_pickup_datetime").first()
    assert (feb.vendorid, feb.pulocationid, feb.total_amount) == (1, 30, 6.5)


def test_missing_month_file_fails_before_writing(spark, landing, tmp_path):
    table = Warehouse(spark, str(tmp_path / "raw"))
    with pytest.raises(csv_files.MissingMonthFile, match="2021-02"):
        ingest.ingest_landed_files(spark, str(landing), table, ["2021-01", "2021-02"], ingest.RAW_TRIPS)
    assert table.newest() == 0


def test_file_that_is_not_gzip_fails(spark, landing):
    # A saved error page landed under a .csv.gz name (made up for the test).
    write_month(landing, "2021-02", "", raw_bytes=b"<html><body>404 Not Found</body></html>")
    with pytest.raises(Exception):
        ingest.parse_landed_files(spark, str(landing), ["2021-02"])


@pytest.mark.parametrize("header, error", [("tpep_pickup_datetime,A,a", csv_files.HeaderCollisionError), ("VendorID,fare", ValueError)])
def test_files_without_a_usable_header_fail(spark, landing, header, error):
    write_month(landing, "2021-02", "1,2", header=header)
    with pytest.raises(error):
        ingest.parse_landed_files(spark, str(landing), ["2021-02"])


def test_unloadable_lines_are_quarantined_until_a_clean_reload(spark, landing, tmp_path):
    table = Warehouse(spark, str(tmp_path / "raw"))
    load = lambda: ingest.ingest_landed_files(spark, str(landing), table, ["2021-02"], ingest.RAW_TRIPS)[0]
    write_month(landing, "2021-02", FEBRUARY.replace("2021-02-01 08:00:00", "2021-02-30 25:61:00"))
    assert load() == {"2021-02": 3}
    bad = table.read(ingest.QUARANTINE).first()
    assert (bad.line_number, bad.reason, bad.bad_column, bad.file_name.rsplit("/", 1)[1]) == (
        5, "bad_value", "tpep_pickup_datetime", "output_2021-02.csv.gz")
    write_month(landing, "2021-02", FEBRUARY)
    assert load() == {"2021-02": 4}
    assert table.read(ingest.QUARANTINE).count() == 0
    write_month(landing, "2021-02", "no trip")
    assert load() == {"2021-02": 0}
    assert (table.read(ingest.RAW_TRIPS).count(), table.read(ingest.QUARANTINE).count()) == (0, 1)


def test_quoted_fields_and_open_quotes(spark, landing, tmp_path):
    # Notes made up for the test.
    trip = lambda note, total="7.50": f'1,2021-02-01 08:00:00,2021-02-01 08:10:00,1,1.0,1,"N",10,20,1,5.0,1.0,{total},{note}'
    notes = ['"gate 2, lane 3"', '"a ""big"" bag"', '"ends in \\"', '  kept  ', '"  kept  "', "one\u2028two", '"N/A"', "", '"never closed']
    header = ",".join(f'"{name.strip()}"' for name in HEADER.split(",")) + ', "Trip_Note"'
    write_month(landing, "2021-02", "\n".join([*map(trip, notes), trip("x", '"1,204.50"'), "1,2"]), header=header)
    table = Warehouse(spark, str(tmp_path / "raw"))
    counts, hook = ingest.ingest_landed_files(spark, str(landing), table, ["2021-02"], post_load_sql="SELECT COUNT(trip_note) AS n FROM {raw_trips}")
    assert (counts, hook.first().n) == ({"2021-02": 8}, 6)
    found = sorted(r.trip_note for r in table.read(ingest.NOTED_TRIPS).where("trip_note IS NOT NULL").collect())
    assert found == sorted(["gate 2, lane 3", 'a "big" bag', "ends in \\", "  kept  ", "  kept  ", "one\u2028two"])
    reasons = {r.line_number: r.reason for r in table.read(ingest.QUARANTINE).collect()}
    assert reasons == {10: "open_quote", 11: "bad_value", 12: "field_count"}
    with pytest.raises(Exception):
        ingest.ingest_landed_files(spark, str(landing), table, ["2021-02"], post_load_sql="SELECT missing FROM {raw_trips}")
    assert table.read(ingest.NOTED_TRIPS).count() == 8


def test_same_month_loaded_twice_is_unchanged(spark, landing, tmp_path):
    table = Warehouse(spark, str(tmp_path / "raw"))
    ingest.ingest_landed_files(spark, str(landing), table, ["2021-01"], ingest.RAW_TRIPS)
    ingest.ingest_landed_files(spark, str(landing), table, ["2021-01"], ingest.RAW_TRIPS)
    assert table.read(ingest.RAW_TRIPS).count() == 9
