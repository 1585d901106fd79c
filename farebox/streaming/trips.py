"""Streaming jobs over raw trips arriving as files.

* rollups (route grain and five-key grain): a stateful streaming
  aggregation with no watermark, since late rows of any age must count; the
  state is bounded by the number of keys (days x routes), not by rows.
  Updated groups are published per micro-batch and readers take each key's
  newest version.
* trip fact and quarantine: stateless maps appended through the file sink,
  whose commit log makes every row land exactly once across restarts.
* quality counts: one global aggregation for the 17 null counts, and one
  per-trip-id count whose repeated ids are published as they appear.
* insert-if-absent fact load: each micro-batch runs the incremental daily
  fact load, which is idempotent, so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.keys import trip_id
from farebox.operators.rollups import trip_measures
from farebox.operators.staging import invalid_trip_rows, stage_trips, stage_valid_trips
from farebox.operators.trips import trip_fact
from farebox.plans import daily_fact
from farebox.schema import DECLARED_NOT_NULL, MEASURE_COLUMNS, ROUTE_KEY, TRIP_ROLLUP_KEY
from farebox.session import scratch_path
from farebox.sources.tables import is_directory, table_stream
from farebox.streaming.publish import latest_per_key, run_until_caught_up, write_batch_partition


def _checkpoint(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"stream-{name}-checkpoint")


# Rollups --------------------------------------------------------------------------

def start_rollup(raw_stream: DataFrame, keys, out_path: str, checkpoint: str,
                 available_now: bool = True):
    """Start the streaming rollup of valid trips by ``keys``; returns the query."""
    agg = stage_valid_trips(raw_stream).groupBy(*keys).agg(*trip_measures())
    writer = (agg.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch_partition(df, batch_id, out_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_rollup(spark: SparkSession, out_path: str, keys) -> DataFrame:
    return latest_per_key(spark, out_path, keys, MEASURE_COLUMNS)


def _rollup_job(spark: SparkSession, tables_dir: str, keys, name: str) -> DataFrame:
    out = scratch_path(spark, name)
    run_until_caught_up(start_rollup(table_stream(spark, tables_dir, "trip_records"), keys, out,
                                     _checkpoint(spark, name)))
    return read_rollup(spark, out, keys)


def stream_daily_route_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily route rollup maintained over raw trips arriving as a stream."""
    return _rollup_job(spark, tables_dir, ROUTE_KEY, "daily_route_rollup")


def stream_daily_trip_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-key daily trip rollup maintained over raw trips arriving as a stream."""
    return _rollup_job(spark, tables_dir, TRIP_ROLLUP_KEY, "daily_trip_rollup")


# Appends --------------------------------------------------------------------------

def start_append(rows: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append a stream of rows to a Parquet folder, exactly once across restarts."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _append_job(spark: SparkSession, tables_dir: str, transform, name: str) -> DataFrame:
    out = scratch_path(spark, name)
    rows = transform(table_stream(spark, tables_dir, "trip_records"))
    run_until_caught_up(start_append(rows, out, _checkpoint(spark, name)))
    # Reading the sink folder honours its commit log: only committed files count.
    return spark.read.schema(rows.schema).parquet(out)


def stream_trip_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip fact rows with hashed ids appended as raw trips arrive."""
    return _append_job(spark, tables_dir, trip_fact, "fact_trips")


def stream_invalid_trip_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips failing the validity rules, appended to a quarantine table as they arrive."""
    return _append_job(spark, tables_dir, invalid_trip_rows, "invalid_trips")


# Quality counts -----------------------------------------------------------------------

def _null_count_columns(raw: DataFrame) -> DataFrame:
    """The 17 declared null tests as one row of counts over raw trips."""
    stg = stage_trips(raw, "tpep_pickup_datetime", "store_and_fwd_flag", "ratecodeid")
    fact = stg.select("*", trip_id().alias("trip_id"))
    source = {"raw_trips": {"vendorid": "vendor_id", "tpep_pickup_datetime": "pickup_datetime",
                            "tpep_dropoff_datetime": "dropoff_datetime",
                            "store_and_fwd_flag": "store_and_fwd_flag",
                            "ratecodeid": "ratecodeid", "passenger_count": "passenger_count"}}
    aggs = []
    for rel, col in DECLARED_NOT_NULL:
        staged = source.get(rel, {}).get(col, col)
        aggs.append(F.count_if(F.col(staged).isNull()).alias(f"{rel}.{col}"))
    return fact.agg(*aggs)


def start_quality_counts(raw_stream: DataFrame, null_path: str, repeated_path: str,
                         checkpoint: str, available_now: bool = True):
    """Start the two streams behind the 18 declared tests; returns both queries."""
    counts = _null_count_columns(raw_stream)
    q1 = (counts.writeStream.outputMode("complete")
          .foreachBatch(lambda df, b: write_batch_partition(df, b, null_path))
          .option("checkpointLocation", checkpoint + "/null_counts"))
    ids = stage_trips(raw_stream).select(trip_id().alias("trip_id")).groupBy("trip_id").count()
    q2 = (ids.writeStream.outputMode("update")
          .foreachBatch(lambda df, b: write_batch_partition(
              df.where(F.col("count") > 1).select("trip_id"), b, repeated_path))
          .option("checkpointLocation", checkpoint + "/trip_id_counts"))
    if available_now:
        q1, q2 = q1.trigger(availableNow=True), q2.trigger(availableNow=True)
    return q1.start(), q2.start()


def read_quality_counts(spark: SparkSession, null_path: str, repeated_path: str) -> DataFrame:
    """The 18-row report from the published counts."""
    latest = None
    if is_directory(spark, null_path):
        published = spark.read.parquet(null_path)
        newest = published.agg(F.max("batch_id")).first()[0]
        if newest is not None:
            latest = published.where(F.col("batch_id") == newest)
    parts = []
    for rel, col in DECLARED_NOT_NULL:
        failures = (F.col(f"`{rel}.{col}`") if latest is not None else F.lit(0)).cast("long")
        src = latest if latest is not None else spark.range(1)
        parts.append(src.select(F.lit(rel).alias("relation"), F.lit("not_null").alias("check_name"),
                                F.lit(col).alias("column_name"), failures.alias("failures")))
    if is_directory(spark, repeated_path):
        repeated = (spark.read.schema("trip_id string, batch_id bigint").parquet(repeated_path)
                    .agg(F.countDistinct("trip_id").alias("failures")))
    else:  # no micro-batch has run yet
        repeated = spark.range(1).select(F.lit(0).cast("long").alias("failures"))
    parts.append(repeated.select(F.lit("fact_trips").alias("relation"), F.lit("unique").alias("check_name"),
                                 F.lit("trip_id").alias("column_name"),
                                 F.col("failures").cast("long").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def stream_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 declared test results kept current while raw trips stream in."""
    null_path, repeated_path = scratch_path(spark, "null_counts"), scratch_path(spark, "repeated_ids")
    for q in start_quality_counts(table_stream(spark, tables_dir, "trip_records"), null_path,
                                  repeated_path, _checkpoint(spark, "quality")):
        run_until_caught_up(q)
    return read_quality_counts(spark, null_path, repeated_path)


# Insert-if-absent fact load ---------------------------------------------------------------

def start_fact_load(raw_stream: DataFrame, fact, checkpoint: str, available_now: bool = True):
    """Run the incremental route-grain fact load on every micro-batch of raw trips."""
    def load(batch, _batch_id):
        daily_fact.load_daily_fact(batch, fact, "route")
    writer = raw_stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_route_fact_insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily route fact loaded from a stream of raw trips, new keys only."""
    fact = daily_fact.seeded_fact(spark, tables_dir)
    run_until_caught_up(start_fact_load(table_stream(spark, tables_dir, "trip_records"), fact,
                                        _checkpoint(spark, "route_fact")))
    return fact.read(daily_fact.DAILY_ROUTES)
