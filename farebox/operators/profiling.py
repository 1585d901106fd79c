"""Profiles and anomaly reports over the raw trip table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.dates import month_label
from farebox.functions.numbers import count_rows, sum_or_zero
from farebox.operators.joins import broadcast_if_small
from farebox.operators.staging import valid_trip_condition
from farebox.schema import ROUTE_KEY, STG_VALID_COLUMNS

# Relative standard deviation of the HyperLogLog++ sketches: 0.5%, so the
# 2% accuracy target sits at four standard errors.
APPROX_RSD = 0.005


def raw_null_profile(raw: DataFrame, group_col: str = "load_month") -> DataFrame:
    """Nulls (and NaN for double columns) per column and load month, in one pass."""
    cols = [f for f in raw.schema.fields if f.name != group_col]
    aggs = [count_rows().alias("__rows")]
    for f in cols:
        aggs.append(F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"__n{len(aggs)}"))
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        aggs.append((F.count_if(F.isnan(F.col(f"`{f.name}`"))) if is_double else F.lit(0).cast("long"))
                    .alias(f"__n{len(aggs)}"))
    wide = raw.groupBy(group_col).agg(*aggs)
    entries = ", ".join(
        f"'{f.name}', __n{1 + 2 * i}, __n{2 + 2 * i}" for i, f in enumerate(cols))
    return wide.selectExpr(
        group_col, f"stack({len(cols)}, {entries}) as (column_name, nulls, nans)", "__rows as row_count"
    ).select(group_col, "column_name", "row_count",
             F.col("nulls").cast("long").alias("nulls"), F.col("nans").cast("long").alias("nans"))


def rows_of_hashes(rows: DataFrame, columns: list[str], *counts: Column, where: Column) -> DataFrame:
    """The rows whose hash over ``columns`` meets ``where``, a condition on ``counts`` per hash.

    Only hashes cross the shuffle to be counted.  Different rows can share one, so
    callers compare the few rows that are left in full.
    """
    values = [F.col(f"`{c}`") for c in columns]
    # Hashing passes over nulls, so where they are counts as a value of its own.
    hashed = rows.withColumn("__hash", F.xxhash64(*values, *[v.isNull() for v in values]))
    wanted = hashed.groupBy("__hash").agg(*counts).where(where).select("__hash")
    return hashed.join(broadcast_if_small(wanted), "__hash", "left_semi").drop("__hash")


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, every column equal (null = null, NaN = NaN)."""
    likely = rows_of_hashes(raw, raw.columns, count_rows().alias("n"), where=F.col("n") > 1)
    return (likely.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(count_rows().alias("copies"))
            .where(F.col("copies") > 1))


def audit_rows(files: DataFrame, table: DataFrame) -> DataFrame:
    """Distinct rows that the landed files and the stored table hold a different number of times.

    ``file_copies`` and ``table_copies`` count each side.  Rows are equal as in
    :func:`exact_duplicate_rows`.  Of two equal sides, only hashes are ever shuffled.
    """
    columns = files.columns
    both = files.withColumn("__side", F.lit(1)).unionByName(table.select(*columns).withColumn("__side", F.lit(-1)))
    differing = rows_of_hashes(both, columns, F.sum("__side").alias("more"), where=F.col("more") != 0)
    return differing.groupBy(*columns).agg(
        F.count_if(F.col("__side") == 1).alias("file_copies"),
        F.count_if(F.col("__side") == -1).alias("table_copies")).where("file_copies <> table_copies")


def payment_type_mix(raw: DataFrame) -> DataFrame:
    """Rows, share of the month's rows and revenue per load month and payment type."""
    groups = raw.groupBy("load_month", "payment_type").agg(count_rows().alias("trips"), sum_or_zero("total_amount").alias("revenue"))
    month = F.sum("trips").over(Window.partitionBy("load_month"))
    return groups.select("load_month", "payment_type", "trips", (F.col("trips") / month).alias("trip_share"), "revenue")


def load_month_mismatch(raw: DataFrame) -> DataFrame:
    """Raw trips whose pickup month differs from their load month (null pickup differs)."""
    pickup_month = month_label("tpep_pickup_datetime")
    return (raw.select("load_month", pickup_month.alias("pickup_month"))
            .where(F.col("pickup_month").isNull() | (F.col("pickup_month") != F.col("load_month")))
            .groupBy("load_month", "pickup_month").agg(count_rows().alias("trips")))


def future_dated_pickups(valid_with_month: DataFrame, last_month: str) -> DataFrame:
    """Valid trips dated after the last day of ``last_month`` (a ``yyyy-MM`` label)."""
    year, month = (int(x) for x in last_month.split("-"))
    first_next = dt.date(year + (month == 12), month % 12 + 1, 1)
    return (valid_with_month.where(F.col("trip_date") >= F.lit(first_next))
            .select("load_month", *STG_VALID_COLUMNS))


def monthly_load_summary(raw: DataFrame) -> DataFrame:
    """Rows, valid and invalid rows, missing vendor rows and valid revenue per load month."""
    valid = valid_trip_condition()
    return (raw.groupBy("load_month").agg(
        count_rows().alias("row_count"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(F.col("vendorid").isNull()).alias("null_vendor_rows"),
        sum_or_zero(F.when(valid, F.col("total_amount"))).alias("valid_revenue"))
        .select("load_month", "row_count", "valid_rows",
                (F.col("row_count") - F.col("valid_rows")).alias("invalid_rows"),
                "null_vendor_rows", "valid_revenue"))


def reversal_pairs(fact: DataFrame) -> DataFrame:
    """Trip ids carrying both a positive charge and a negative reversal.

    NaN totals are neither charges nor reversals (Spark would order NaN
    above zero), but they still count as rows and poison the net total.
    """
    amount = F.col("total_amount")
    positive = (amount > 0) & ~F.isnan(amount)
    return (fact.groupBy("trip_id").agg(
        count_rows().alias("row_count"),
        F.count_if(positive).alias("charges"),
        F.count_if(amount < 0).alias("reversals"),
        F.sum(amount).alias("net_total"))
        .where((F.col("charges") > 0) & (F.col("reversals") > 0)))


def approx_distinct_per_group(df: DataFrame, group_col: str, value: F.Column,
                              count_name: str, estimate_name: str) -> DataFrame:
    """Exact row count and a HyperLogLog++ distinct estimate per group."""
    return df.groupBy(group_col).agg(
        count_rows().alias(count_name),
        F.approx_count_distinct(value, APPROX_RSD).cast("double").alias(estimate_name))


def approx_route_days(valid: DataFrame) -> DataFrame:
    """Estimated distinct (date, pickup, dropoff) keys per pickup month; nulls equal."""
    keyed = valid.withColumn("trip_month", month_label("trip_date"))
    return approx_distinct_per_group(keyed, "trip_month", F.struct(*ROUTE_KEY),
                                     "valid_rows", "route_days_est")


def fact_reconciliation(stored: DataFrame, fresh: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Stored route fact against a fresh rollup, key by key.

    ``fresh`` should already be limited to the stored date range.  A full
    outer join on the route key classifies each key as match, differs,
    missing_fresh or missing_stored.
    """
    s = stored.select(*ROUTE_KEY, F.col("trip_count").alias("stored_trips"),
                      F.col("total_revenue").alias("stored_revenue"), F.lit(True).alias("__s"))
    f = fresh.select(*ROUTE_KEY, F.col("trip_count").alias("fresh_trips"),
                     F.col("total_revenue").alias("fresh_revenue"), F.lit(True).alias("__f"))
    joined = s.join(f, list(ROUTE_KEY), "full")
    status = (F.when(F.col("__f").isNull(), "missing_fresh")
              .when(F.col("__s").isNull(), "missing_stored")
              .when((F.col("stored_trips") == F.col("fresh_trips"))
                    & (F.abs(F.col("stored_revenue") - F.col("fresh_revenue")) <= tolerance), "match")
              .otherwise("differs"))
    return joined.select(*ROUTE_KEY, "stored_trips", "fresh_trips", "stored_revenue",
                         "fresh_revenue", status.alias("status"))


def trip_duration_anomalies(raw: DataFrame, max_hours: int = 24) -> DataFrame:
    """Trips whose dropoff precedes pickup, or that last longer than ``max_hours``.

    One row per load month, vendor and anomaly (nulls in vendor form a group),
    with trips and the sum of their total (nulls ignored, 0 if none).
    """
    # Wall-clock times are subtracted as such, so the session's time zone has no say.
    lasted = F.col("tpep_dropoff_datetime") - F.col("tpep_pickup_datetime")
    anomaly = (F.when(F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime"), "dropoff_before_pickup")
               .when(lasted > F.make_dt_interval(hours=F.lit(max_hours)), "longer_than_a_day"))
    return (raw.select("load_month", F.col("vendorid").alias("vendor_id"), "total_amount",
                       anomaly.alias("anomaly"))
            .where(F.col("anomaly").isNotNull())
            .groupBy("load_month", "vendor_id", "anomaly")
            .agg(count_rows().alias("trips"), sum_or_zero("total_amount").alias("total_revenue")))


def late_arrival_lag(raw: DataFrame) -> DataFrame:
    """Trips and revenue per load month by how late their file delivered them.

    ``lag_months`` is the load month minus the pickup month: 0 for a trip in
    its own month's file, positive for a late arrival (such trips fall below
    the daily fact's high-water mark), negative for a pickup dated after its
    file's month, and null when the pickup time is missing.  Revenue sums the
    total amount (nulls ignored, 0 if none).  One aggregation; the partial
    sums combine before the shuffle, so a hot month does not land in one task
    whole.
    """
    load_first = F.to_date(F.concat(F.col("load_month"), F.lit("-01")))
    pickup_first = F.trunc(F.col("tpep_pickup_datetime").cast("date"), "month")
    lag = F.months_between(load_first, pickup_first).cast("int")
    return (raw.select("load_month", lag.alias("lag_months"), "total_amount")
            .groupBy("load_month", "lag_months")
            .agg(count_rows().alias("trips"), sum_or_zero("total_amount").alias("total_revenue")))


def flag_value_variants(raw: DataFrame) -> DataFrame:
    """Every spelling of the store-and-forward flag per load month, with its clean value.

    ``clean_flag`` is the spelling with outer white space (no-break spaces
    included) removed and uppercased when that gives Y or N, else null.
    Null flags form their own row.
    """
    clean = F.upper(F.regexp_replace("store_and_fwd_flag", r"^[\s\u00a0]+|[\s\u00a0]+$", ""))
    return (raw.groupBy("load_month", "store_and_fwd_flag").agg(count_rows().alias("trips"))
            .select("load_month", "store_and_fwd_flag",
                    F.when(clean.isin("Y", "N"), clean).alias("clean_flag"), "trips"))


def pickup_zone_share(valid: DataFrame) -> DataFrame:
    """Valid trips per pickup month and zone, and the zone's share of the month's trips.

    Shows how concentrated pickups are (one zone can hold a large share),
    which sizes skew handling for joins and aggregations keyed by zone.
    """
    per_zone = (valid.withColumn("trip_month", month_label("trip_date"))
                .groupBy("trip_month", "pickup_location_id").agg(count_rows().alias("trips")))
    per_month = per_zone.groupBy("trip_month").agg(F.sum("trips").alias("month_trips"))
    return (per_zone.join(per_month, "trip_month")
            .select("trip_month", "pickup_location_id", "trips",
                    (F.col("trips") / F.col("month_trips")).alias("share")))
