"""Data-quality checks: passing and failing cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators import quality, suite
from farebox.schema import TRIP_FACT_SCHEMA


def test_check_sql_first_row_semantics(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    cases = {"SELECT COUNT(*) > 0 FROM {t}": True, "SELECT COUNT(*) = 0 FROM {t}": False,
             "SELECT 0 FROM {t}": False, "SELECT NULL FROM {t}": False,
             "SELECT x FROM {t} WHERE x > 5": False, "SELECT 'yes' FROM {t}": True,
             "SELECT '' FROM {t}": False}
    for sql, passed in cases.items():
        assert quality.check_sql(spark, "c", sql, t=df).first().passed is passed, sql


def test_null_keys_count_as_duplicates_but_not_for_unique(spark):
    df = spark.createDataFrame([(None, 1), (None, 1)], "k string, v int")
    assert quality.check_no_duplicates(df, "r", ["k", "v"]).first().failures == 1
    assert quality.check_unique(df, "r", "k").first().failures == 0


def test_not_null_counts_one_pass(spark):
    df = spark.createDataFrame([(None, "", float("nan")), ("a", None, None)], "a string, b string, c double")
    report = {r.column_name: r.failures for r in quality.check_not_null_columns(df, "r", ["a", "b", "c"]).collect()}
    assert report == {"a": 1, "b": 1, "c": 1}


def test_the_trip_fact_is_read_once_for_its_tests(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(row):
        seen.add(1)
        return row

    def failures(rows):
        fact = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), TRIP_FACT_SCHEMA)
        report = suite.declared_tests(None, None, fact, relations=("fact_trips",)).collect()
        assert all(r.passed == (r.failures == 0) for r in report)
        return {(r.check_name, r.column_name): r.failures for r in report if r.failures}, len(report)

    ids, vendors = ("a", "a", "a", "b", None, None), (1, None, None, 1, None, 1)
    at = dt.datetime(2021, 1, 1)
    found = failures([(i, v, 1, 1, at, at, 1.0, 1.0, "2021-01") for i, v in zip(ids, vendors)])
    assert found == ({("unique", "trip_id"): 1, ("not_null", "trip_id"): 2, ("not_null", "vendor_id"): 3}, 7)
    assert seen.value == len(ids)
    assert failures([]) == ({}, 7)


def test_rules_reject_unknown_relation_and_column(spark):
    rel = {"t": spark.createDataFrame([(1,)], "x int")}
    with pytest.raises(ValueError, match="unknown relation"):
        suite.run_rules([{"rule_id": 1, "relation": "u", "column_names": ["x"], "test": "not_null"}], rel)
    with pytest.raises(ValueError, match="unknown column"):
        suite.run_rules([{"rule_id": 1, "relation": "t", "column_names": ["y"], "test": "not_null"}], rel)


def test_rules_report(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "b")], "x int, y string")
    rules = [{"rule_id": 1, "relation": "t", "column_names": ["y"], "test": "not_null"},
             {"rule_id": 2, "relation": "t", "column_names": ["x"], "test": "unique"},
             {"rule_id": 3, "relation": "t", "column_names": [], "test": "not_empty"},
             {"rule_id": 4, "relation": "t", "column_names": ["x", "y"], "test": "no_duplicates"}]
    got = {r.rule_id: (r.failures, r.passed, r.column_name)
           for r in suite.run_rules(rules, {"t": df}).collect()}
    assert got == {1: (1, False, "y"), 2: (1, False, "x"), 3: (0, True, ""), 4: (0, True, "x,y")}


def test_enforce_constraints_reports_each_column(spark):
    batch = spark.createDataFrame([(1, None), (1, 2)], "k int, m int")
    got = {(r.check_name, r.column_name): r.failures
           for r in quality.enforce_constraints(batch, ["k", "m"], ["k"]).collect()}
    assert got == {("not_null", "k"): 0, ("not_null", "m"): 1, ("primary_key", "k"): 1}


def test_raise_on_failure(spark):
    df = spark.createDataFrame([(None,)], "trip_date date")
    with pytest.raises(quality.QualityCheckError, match="no_null_trip_date"):
        quality.raise_on_failure(quality.fact_checks(df.withColumn("pickup_location_id", F.lit(1))
                                                     .withColumn("dropoff_location_id", F.lit(1))
                                                     .withColumn("payment_type", F.lit(1))))
