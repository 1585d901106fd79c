"""Streams: results equal the batch jobs, across batches, restarts and out-of-order lines."""

import os

from pyspark.sql import functions as F

from farebox.operators import rollups, staging
from farebox.schema import ROUTE_KEY
from farebox.plans import ingest
from farebox.sources.warehouse import Warehouse
from farebox.streaming import ingest as stream_ingest
from farebox.streaming import trips as stream_trips
from farebox.streaming.publish import run_until_caught_up
from tests.helpers import assert_same_rows


def split_into_files(df, folder, parts, seed):
    df.orderBy(F.rand(seed)).repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_route_rollup_survives_restart(spark, tables_dir, tmp_path):
    raw = spark.read.parquet(f"{tables_dir}/trip_records.parquet")
    staged = str(tmp_path / "all")
    files = split_into_files(raw, staged, 4, 3)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(str(incoming))
        run_until_caught_up(stream_trips.start_rollup(stream, ROUTE_KEY, out, ckpt))

    for f in files[:2]:
        os.link(f, incoming / os.path.basename(f))
    run()
    for f in files[2:]:
        os.link(f, incoming / os.path.basename(f))
    run()  # a restart from the same checkpoint
    run()  # nothing new: nothing changes
    expected = rollups.daily_route_rollup(staging.stage_valid_trips(raw))
    got = stream_trips.read_rollup(spark, out, ROUTE_KEY).select(*expected.columns)
    assert_same_rows(got.collect(), expected.collect())


def test_trip_ingest_with_lines_out_of_order(spark, tables_dir, tmp_path):
    lines = spark.read.parquet(f"{tables_dir}/landing_lines.parquet")
    src = str(tmp_path / "lines")
    split_into_files(lines, src, 5, 11)
    job = stream_ingest.StreamingIngest(spark, str(tmp_path / "ingest"))
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
    run_until_caught_up(job.start(stream))
    table = Warehouse(spark, str(tmp_path / "batch_raw"))
    ingest.ingest_months(lines, table)
    assert_same_rows(job.read_raw().collect(), table.read(ingest.RAW_TRIPS).collect())
