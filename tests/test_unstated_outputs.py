"""Jobs whose result SQL cannot state exactly, checked against brute-force versions."""

import os

import pytest
from pyspark.sql import functions as F

from farebox.functions.keys import trip_id
from farebox.operators import staging
from farebox.plans import daily_fact, ingest, reports, trip_fact
from farebox.session import scratch_path
from farebox.streaming import trips as stream_trips
from farebox.streaming.publish import run_until_caught_up
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def mid_tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_trip_ids_within_two_percent(spark, mid_tables):
    raw = spark.read.parquet(f"{mid_tables}/trip_records.parquet")
    exact = {r.load_month: (r.n, r.d) for r in raw.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct(trip_id("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                "pulocationid", "dolocationid")).alias("d")).collect()}
    got = reports.approx_distinct_trip_ids(spark, mid_tables).collect()
    assert {r.load_month for r in got} == set(exact)
    for r in got:
        n, d = exact[r.load_month]
        assert r.row_count == n
        assert abs(r.distinct_trip_ids - d) <= 0.02 * d


def test_approx_route_days_within_two_percent(spark, mid_tables):
    valid = staging.stage_valid_trips(spark.read.parquet(f"{mid_tables}/trip_records.parquet"))
    keyed = valid.withColumn("trip_month", F.date_format("trip_date", "yyyy-MM"))
    exact = {r.trip_month: (r.n, r.d) for r in keyed.groupBy("trip_month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct("trip_date", "pickup_location_id", "dropoff_location_id")).alias("d")
    ).collect()}
    for r in reports.approx_route_days(spark, mid_tables).collect():
        n, d = exact[r.trip_month]
        assert r.valid_rows == n and abs(r.route_days_est - d) <= 0.02 * d


def test_quality_suite_agrees_with_individual_checks(spark, tables_dir):
    suite = {r.rule_id: r for r in reports.quality_suite(spark, tables_dir).collect()}
    rebuilt = {(r.relation, r.check_name, r.column_name): r.failures
               for r in trip_fact.trip_fact_rebuild(spark, tables_dir).collect()}
    fact = {r.check_name: r.failures for r in reports.daily_fact_quality_checks(spark, tables_dir).collect()}
    checked = 0
    for r in suite.values():
        if r.relation == "fact_daily_routes":
            name = {"not_empty": "not_empty", "not_null": "no_null_trip_date",
                    "no_duplicates": "no_duplicates"}[r.check_name]
            assert r.failures == fact[name]
        else:
            assert r.failures == rebuilt[(r.relation, r.check_name, r.column_name)]
        assert r.passed == (r.failures == 0)
        checked += 1
    assert checked == 21


def test_check_sql_statement_reports_each_check(spark, tables_dir):
    got = {r.check_name: r.passed for r in reports.check_sql_statement(spark, tables_dir).collect()}
    assert got == {"revenue_only_with_trips": True, "no_day_missing": True, "tips_within_revenue": True}


def test_post_load_transform_summary(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/trip_records.parquet")
    expected = {r.load_month: r.n for r in raw.groupBy("load_month").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.load_month: r.rows_loaded for r in ingest.post_load_transform(spark, tables_dir).collect()}
    assert got == expected


def test_streamed_fact_load_equals_loads_per_arriving_file(spark, tables_dir, tmp_path):
    raw = spark.read.parquet(f"{tables_dir}/trip_records.parquet")
    src = str(tmp_path / "arriving")
    months = [r[0] for r in raw.select("load_month").distinct().orderBy("load_month").collect()]
    parts = [raw.where(F.col("load_month") == m) for m in months]
    for part in parts:  # one file per month, written in month order (oldest file first)
        part.coalesce(1).write.mode("append").parquet(src)

    streamed = daily_fact.seeded_fact(spark, tables_dir)
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(src)
    run_until_caught_up(stream_trips.start_fact_load(stream, streamed, scratch_path(spark, "ckpt")))

    batched = daily_fact.seeded_fact(spark, tables_dir)
    for part in parts:
        daily_fact.load_daily_fact(part, batched)
    assert_same_rows(streamed.read(daily_fact.DAILY_ROUTES).collect(), batched.read(daily_fact.DAILY_ROUTES).collect())
