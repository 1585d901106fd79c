"""Parsing landed CSV lines: header binding, quoting, null tokens, quarantine."""

import datetime as dt

from farebox.sources import landing

HEADER = " VendorID ,tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID,DOLocationID,total_amount,store_and_fwd_flag"
REORDERED = "total_amount,dolocationid,pulocationid,tpep_dropoff_datetime,TPEP_PICKUP_DATETIME,vendorid,store_and_fwd_flag"


def lines_frame(spark, files):
    rows, line_id = [], 0
    for name, lines in files.items():
        for n, text in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, n, text))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_number int, line string")


def test_values_bind_by_each_files_header(spark):
    df = lines_frame(spark, {
        "f/output_2021-01.csv.gz": [HEADER, "2.0,2021-01-01 08:00:00,2021-01-01 08:10:00,10,20,12.5,\"N\""],
        "f/output_2021-02.csv.gz": [REORDERED, "7.5,40,30,2021-02-01 08:10:00,2021-02-01 08:00:00,1,Y "],
    })
    got = {r.file_name[-14:-7]: r for r in landing.parse_landing_csv(df).collect()}
    jan, feb = got["2021-01"], got["2021-02"]
    assert (jan.vendorid, jan.pulocationid, jan.total_amount, jan.store_and_fwd_flag) == (2, 10, 12.5, "N")
    assert (feb.vendorid, feb.pulocationid, feb.dolocationid, feb.total_amount) == (1, 30, 40, 7.5)
    assert feb.tpep_pickup_datetime == dt.datetime(2021, 2, 1, 8) and feb.store_and_fwd_flag == "Y "


def test_bad_lines_are_quarantined_with_reason(spark):
    df = lines_frame(spark, {"f/output_2021-01.csv.gz": [
        HEADER,
        "1,2021-01-01 08:00:00,2021-01-01 08:10:00,10,20,12,50,N",        # extra field
        "1,2021-02-30 25:61:00,2021-01-01 08:10:00,10,x,12.5,N",          # two bad values
        "NA,2021-01-01 08:00:00,,N/A,20,NaN,null",                         # null tokens only
        '1,2021-01-01 08:00:00,2021-01-01 08:10:00,10,20,"1,5",N',        # quoted comma: bad number
    ]})
    bad = {r.line_number: (r.reason, r.bad_column) for r in landing.landing_bad_lines(df).collect()}
    assert bad == {2: ("field_count", None), 3: ("bad_value", "tpep_pickup_datetime"),
                   5: ("bad_value", "total_amount")}
    ok = landing.parse_landing_csv(df).collect()
    assert len(ok) == 1 and ok[0].vendorid is None and ok[0].total_amount is None


def test_non_csv_files_and_header_collisions(spark):
    df = lines_frame(spark, {
        "f/output_2021-04.csv.gz": ["<!DOCTYPE html>", "<html>not found</html>"],
        "f/output_2021-01.csv.gz": ["A, a ,tpep_pickup_datetime", "1,2,2021-01-01 00:00:00"],
    })
    assert [r.file_name for r in landing.not_csv_files(df).collect()] == ["f/output_2021-04.csv.gz"]
    flags = {(r.file_name[-14:-7], r.field_position): r.collides
             for r in landing.normalize_headers(df).collect()}
    assert flags[("2021-01", 1)] and flags[("2021-01", 2)] and not flags[("2021-01", 3)]
    inv = {r.file_name: (r.is_csv, r.loaded_lines, r.bad_lines)
           for r in landing.landing_file_inventory(df).collect()}
    assert inv["f/output_2021-04.csv.gz"] == (False, 0, 0)


def test_missing_month_files(spark):
    df = lines_frame(spark, {"a/output_2021-01.csv.gz": [HEADER], "b/output_2021-02.csv.gz": [HEADER]})
    got = sorted(tuple(r) for r in landing.missing_month_files(df, ["2021-01", "2021-02"]).collect())
    assert got == [("a", "2021-02"), ("b", "2021-01")]
