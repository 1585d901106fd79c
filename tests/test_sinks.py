"""Appends by name, typed catalog tables with defaults, post-load hooks, lazy mark."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from farebox.operators import incremental
from farebox.schema import FACT_DAILY_ROUTES_SCHEMA, MEASURE_COLUMNS
from farebox.sources import sinks
from farebox.sources.warehouse import Table, Warehouse, run_change

TARGET = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])


def test_append_aligns_by_name_and_keeps_duplicates(spark, tmp_path):
    warehouse, table = Warehouse(spark, str(tmp_path / "w")), Table("t", TARGET, "a")
    append = lambda df: run_change(warehouse, lambda change: sinks.append_table(df, change, table))
    df = spark.createDataFrame([("x", 1)], "b string, a int")
    assert append(df) == 1
    assert append(spark.createDataFrame([(1,)], "a int")) == 1
    append(df)
    rows = sorted(map(tuple, warehouse.read(table).collect()), key=repr)
    assert rows == sorted([(1, "x"), (1, None), (1, "x")], key=repr)
    with pytest.raises(sinks.SchemaMismatchError):
        append(spark.createDataFrame([(1, 2)], "a int, c int"))
    assert warehouse.read(table).count() == 3


def test_typed_table_defaults_and_insert_by_name(spark, tmp_path):
    sinks.create_typed_table(spark, "fact_daily_routes_test", sinks.declared_columns(
        FACT_DAILY_ROUTES_SCHEMA, ("trip_date", *MEASURE_COLUMNS), MEASURE_COLUMNS),
                             location=str(tmp_path / "fact"))
    try:
        rows = spark.createDataFrame([(1, 2, dt.date(2021, 1, 1), 3)],
                                     "dropoff_location_id int, pickup_location_id int, trip_date date, "
                                     "trip_count bigint")
        sinks.insert_select(spark, rows, "fact_daily_routes_test")
        got = spark.table("fact_daily_routes_test").first()
        assert (got.pickup_location_id, got.dropoff_location_id, got.trip_count) == (2, 1, 3)
        assert got.total_revenue == 0.0 and got.total_passengers == 0
    finally:
        spark.sql("DROP TABLE IF EXISTS fact_daily_routes_test")


def test_post_load_hook_binds_tables(spark):
    df = spark.createDataFrame([("2021-01",), ("2021-01",)], "load_month string")
    out = sinks.post_load_sql(spark, "SELECT load_month, COUNT(*) AS n FROM {raw} GROUP BY 1", raw=df)
    assert out.first().n == 2


def test_lazy_mark_matches_collected_mark(spark):
    fact = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2021, 1, 5),)], "trip_date date")
    trips = spark.createDataFrame([(dt.date(2021, 1, d),) for d in range(1, 8)], "trip_date date")
    lazy = incremental.incremental_filter(trips, incremental.mark_column(fact)).count()
    eager = incremental.incremental_filter(trips, incremental.mark_value(fact)).count()
    assert lazy == eager == 3


def test_sql_view_sees_later_appends(spark, tmp_path):
    from farebox.plans.trip_fact import staging_view_sql
    from farebox.schema import RAW_TABLE_SCHEMA
    path = str(tmp_path / "raw")
    row = tuple([1] + [None] * (len(RAW_TABLE_SCHEMA.fields) - 2) + ["2021-01"])
    spark.createDataFrame([row], RAW_TABLE_SCHEMA).write.parquet(path)
    view = sinks.materialize_view(spark, staging_view_sql(path), "stg_trips_test")
    assert view.count() == 1
    spark.createDataFrame([row, row], RAW_TABLE_SCHEMA).write.mode("append").parquet(path)
    assert spark.table("stg_trips_test").count() == 3
    assert spark.table("stg_trips_test").columns[0] == "vendor_id"
