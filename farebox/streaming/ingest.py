"""Streaming ingest of landed CSV lines into the raw trip table.

Lines of a file can arrive in any order and any micro-batch, and a data
line can be typed only once its file's header is known.  Each micro-batch:

1. publishes the headers it carries, tagged with the batch id;
2. types the data lines whose header is already known;
3. parks the other data lines in a pending table;
4. types the parked lines whose header arrived in this very batch.

So every line is loaded in exactly one batch, the first one in which both
the line and its header have arrived.  All outputs of batch ``n`` go to
``batch_id=n`` partitions, which a replay of that batch overwrites, so a
restart neither loses nor doubles a line.  Nothing is grouped per file: a
huge file is spread over all tasks like any other lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.joins import broadcast_if_small
from farebox.plans.ingest import loadable_rows, quarantined_rows
from farebox.plans.landing import LOAD_MONTHS
from farebox.schema import RAW_COLUMNS, RAW_TABLE_COLUMNS, RAW_TABLE_SCHEMA
from farebox.session import scratch_path
from farebox.sources import landing
from farebox.sources.tables import is_directory, table_stream
from farebox.streaming.publish import run_until_caught_up, write_batch_partition

LINE_COLUMNS = ("line_id", "file_name", "line_number", "line")
LINE_SCHEMA = "line_id bigint, file_name string, line_number int, line string, batch_id bigint"


class StreamingIngest:
    """Folders of one streaming ingest: raw table, quarantine, headers, pending lines."""

    def __init__(self, spark: SparkSession, root: str, months=LOAD_MONTHS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.months = tuple(months)
        self.raw = f"{self.root}/raw_trips"
        self.quarantine = f"{self.root}/quarantine"
        self.headers = f"{self.root}/headers"
        self.pending = f"{self.root}/pending_lines"
        self.checkpoint = f"{self.root}/_checkpoint"

    def _read(self, path: str, batch_id: int, upto: bool = True) -> DataFrame | None:
        if not is_directory(self.spark, path):
            return None
        df = self.spark.read.schema(LINE_SCHEMA).parquet(path)
        return df.where(F.col("batch_id") <= batch_id) if upto else df

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = landing.month_files(batch.select(*LINE_COLUMNS), self.months).persist()
        try:
            self._process(lines, batch_id)
        finally:
            lines.unpersist()

    def _process(self, lines: DataFrame, batch_id: int) -> None:
        new_headers = lines.where(F.col("line_number") == 1).select(*LINE_COLUMNS)
        write_batch_partition(new_headers, batch_id, self.headers)
        known = self._read(self.headers, batch_id)
        # A header published by an earlier run of this batch id counts as this batch's.
        known = known.groupBy("file_name").agg(
            F.min_by(F.struct(*LINE_COLUMNS), F.col("batch_id")).alias("h"),
            F.min("batch_id").alias("header_batch")) \
            .select("h.*", "header_batch")
        known_files = broadcast_if_small(known.select("file_name", "header_batch"))

        data = lines.where(F.col("line_number") > 1)
        tagged = data.join(known_files, "file_name", "left")
        ready_now = tagged.where(F.col("header_batch").isNotNull()).select(*LINE_COLUMNS)
        parked = tagged.where(F.col("header_batch").isNull()).select(*LINE_COLUMNS)
        write_batch_partition(parked, batch_id, self.pending)

        arrived = known_files.where(F.col("header_batch") == batch_id).select("file_name")
        pending = self._read(self.pending, batch_id - 1)
        released = (pending.join(arrived, "file_name", "left_semi").select(*LINE_COLUMNS)
                    if pending is not None else None)
        ready = ready_now if released is None else ready_now.unionByName(released)

        header_rows = known.select(*LINE_COLUMNS)
        parsed = landing.parse_data_lines(ready.unionByName(header_rows), RAW_COLUMNS) \
            .withColumn("load_month", landing.file_month(F.col("file_name")))
        write_batch_partition(loadable_rows(parsed), batch_id, self.raw, ["load_month"])
        write_batch_partition(quarantined_rows(parsed), batch_id, self.quarantine)

    def start(self, line_stream: DataFrame, available_now: bool = True):
        writer = (line_stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def read_raw(self) -> DataFrame:
        if not is_directory(self.spark, self.raw):
            return self.spark.createDataFrame([], RAW_TABLE_SCHEMA)
        return self.spark.read.parquet(self.raw).select(
            *[F.col(f.name).cast(f.dataType) for f in RAW_TABLE_SCHEMA.fields]).select(*RAW_TABLE_COLUMNS)


def stream_trip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV lines ingested continuously into the raw trip table."""
    job = StreamingIngest(spark, scratch_path(spark, "stream_ingest"))
    run_until_caught_up(job.start(table_stream(spark, tables_dir, "landing_lines")))
    return job.read_raw()
