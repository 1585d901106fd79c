"""Declared test suites: the 18 dbt-style tests and rule-table driven suites."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.numbers import count_rows
from farebox.operators.quality import duplicate_keys, union_reports
from farebox.schema import DECLARED_NOT_NULL


def _rows(failures, relation: str, check: str, column: str, rule_id=None):
    failures = F.coalesce(failures.cast("long"), F.lit(0).cast("long"))
    cols = [F.lit(relation).alias("relation"), F.lit(check).alias("check_name"),
            F.lit(column).alias("column_name"), failures.alias("failures"),
            (failures == 0).alias("passed")]
    if rule_id is not None:
        cols.insert(0, F.lit(rule_id).cast("long").alias("rule_id"))
    return cols


def declared_tests(raw: DataFrame, stg: DataFrame, fact: DataFrame,
                   include_unique: bool = True,
                   relations: tuple[str, ...] = ("raw_trips", "stg_trips", "fact_trips")) -> DataFrame:
    """The 17 declared not-null tests (and the unique trip_id test) as a report.

    Null counts of each relation come from one aggregation over it; those of the trip
    fact come with its unique test, if that is included, so the fact is read once.
    ``relations`` limits the not-null tests to some of the layers.
    """
    frames = {"raw_trips": raw, "stg_trips": stg, "fact_trips": fact}
    parts = []
    declared = {n: [c for rel, c in DECLARED_NOT_NULL if rel == n] for n in relations}
    with_unique = declared.pop("fact_trips", []) if include_unique else []
    for name, cols in declared.items():
        df = frames[name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        entries = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
        parts.append(counts.selectExpr(f"stack({len(cols)}, {entries}) as (column_name, failures)")
                     .select(F.lit(name).alias("relation"), F.lit("not_null").alias("check_name"),
                             "column_name", F.col("failures").cast("long").alias("failures"),
                             (F.col("failures") == 0).alias("passed")))
    if include_unique:
        parts.append(unique_report(fact, not_null=with_unique))
    return union_reports(parts)


# Raw column behind each staged or trip-fact column (the layers only rename).
_RAW_SOURCE = {
    "vendor_id": "vendorid", "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime", "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
}


def declared_null_counts(relations: Sequence[str] = ("raw_trips", "stg_trips", "fact_trips"),
                         fact_trip_id: Column | None = None) -> list[Column]:
    """The null counts behind :func:`declared_null_tests_from_raw`, as aggregates over raw columns.

    A pass that reads the raw rows for another purpose can observe them on its way.
    """
    exprs = []
    for i, (rel, col) in enumerate(t for t in DECLARED_NOT_NULL if t[0] in relations):
        if rel == "fact_trips" and col == "trip_id":
            src = fact_trip_id
        else:
            src = F.col(col if rel == "raw_trips" else _RAW_SOURCE.get(col, col))
        exprs.append(F.count_if(src.isNull()).alias(f"n{i}"))
    return exprs


def declared_null_tests_from_raw(raw: DataFrame, relations=("raw_trips", "stg_trips", "fact_trips"),
                                 fact_trip_id: Column | None = None,
                                 observed: Mapping[str, int] | None = None) -> DataFrame:
    """The declared not-null tests of the layers derived from ``raw``, in one scan.

    Staging and the trip fact rename raw columns without changing a value,
    so their null counts are counts over raw columns; one aggregation over
    the raw table serves every layer instead of one scan per layer.
    ``fact_trip_id`` is the trip id expression over raw columns.  Where an earlier
    pass has ``observed`` the :func:`declared_null_counts`, ``raw`` is not read again.
    """
    tests = [(rel, col) for rel, col in DECLARED_NOT_NULL if rel in relations]
    if observed is None:
        counts = raw.agg(*declared_null_counts(relations, fact_trip_id))
    else:
        counts = raw.sparkSession.range(1).select(*[F.lit(n).alias(name) for name, n in observed.items()])
    entries = ", ".join(f"'{rel}', '{col}', n{i}" for i, (rel, col) in enumerate(tests))
    return counts.selectExpr(f"stack({len(tests)}, {entries}) as (relation, column_name, failures)") \
        .select("relation", F.lit("not_null").alias("check_name"), "column_name",
                F.col("failures").cast("long").alias("failures"),
                (F.col("failures") == 0).alias("passed"))


def unique_report(fact: DataFrame, col: str = "trip_id", relation: str = "fact_trips",
                  not_null: Sequence[str] = ()) -> DataFrame:
    """dbt ``unique``: distinct non-null values of ``col`` held by more than one row.

    The not-null tests of the ``not_null`` columns can share its scan and its grouping.
    Beside its value of ``col``, which is a hash, a row then counts for the text
    ``null <column>`` once for each column that is null in it.
    """
    gaps = [f"null {c}" for c in not_null]
    if gaps:
        missing = [F.when(F.col(c).isNull(), F.lit(gap)) for c, gap in zip(not_null, gaps)]
        fact = fact.select(F.explode(F.array(F.col(col), *missing)).alias(col))
    is_gap = F.col(col).isin(gaps) if gaps else F.lit(False)
    groups = duplicate_keys(fact.where(F.col(col).isNotNull()), [col], "n", also=is_gap)
    counts = groups.agg(*[F.sum(F.when(F.col(col) == gap, F.col("n"))).alias(f"n{i}") for i, gap in enumerate(gaps)],
                        F.count_if(~is_gap).alias(f"n{len(gaps)}"))
    tests = [*[("not_null", c) for c in not_null], ("unique", col)]
    entries = ", ".join(f"'{check}', '{c}', n{i}" for i, (check, c) in enumerate(tests))
    return (counts.selectExpr(f"stack({len(tests)}, {entries}) as (check_name, column_name, failures)")
            .select(F.lit(relation).alias("relation"), "check_name", "column_name",
                    F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))
            .withColumn("passed", F.col("failures") == 0))


def run_rules(rules: Sequence[Mapping], relations: Mapping[str, DataFrame],
              frames: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Evaluate declared tests against named relations; one report row per rule.

    ``rules`` are small metadata rows with rule_id, relation, column_names and
    test (not_null, unique, not_empty or no_duplicates).  Rules are checked
    against ``relations`` (an unknown relation, column or test raises before
    any job runs).  ``frames`` may map relations to the DataFrame to evaluate
    them on: relations given the same frame (for example layers that only
    rename columns of one table, projected side by side) share its scan.
    Every null count and the row count of a frame come from one aggregation;
    unique and no_duplicates tests each add one grouped aggregation.
    """
    frames = dict(frames or {})
    by_frame: dict[int, tuple[DataFrame, list[Mapping]]] = {}
    for r in rules:
        rel = r["relation"]
        if rel not in relations:
            raise ValueError(f"rule {r['rule_id']}: unknown relation {rel!r}")
        missing = [c for c in r["column_names"] if c not in relations[rel].columns]
        if missing:
            raise ValueError(f"rule {r['rule_id']}: unknown column(s) {missing} in {rel}")
        if r["test"] not in ("not_null", "unique", "not_empty", "no_duplicates"):
            raise ValueError(f"rule {r['rule_id']}: unknown test {r['test']!r}")
        if r["test"] in ("not_null", "unique") and len(r["column_names"]) != 1:
            raise ValueError(f"rule {r['rule_id']}: {r['test']} takes one column")
        frame = frames.get(rel, relations[rel])
        by_frame.setdefault(id(frame), (frame, []))[1].append(r)

    parts = []
    for df, frame_rules in by_frame.values():
        null_cols = sorted({r["column_names"][0] for r in frame_rules if r["test"] == "not_null"})
        single = [r for r in frame_rules if r["test"] in ("not_null", "not_empty")]
        if single:
            # One aggregation, unpivoted into one report row per rule.
            one_pass = df.agg(count_rows().alias("__rows"),
                              *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}")
                                for i, c in enumerate(null_cols)])
            entries = []
            for r in single:
                if r["test"] == "not_null":
                    value = f"__null_{null_cols.index(r['column_names'][0])}"
                else:
                    value = "CAST(CASE WHEN __rows = 0 THEN 1 ELSE 0 END AS BIGINT)"
                entries.append(f"{int(r['rule_id'])}L, {_sql_text(r['relation'])}, "
                               f"{_sql_text(r['test'])}, {_sql_text(','.join(r['column_names']))}, {value}")
            parts.append(one_pass.selectExpr(
                f"stack({len(entries)}, {', '.join(entries)}) "
                "as (rule_id, relation, check_name, column_name, failures)"))
        for r in frame_rules:
            if r["test"] not in ("unique", "no_duplicates"):
                continue
            scoped = df
            if r["test"] == "unique":
                scoped = df.where(F.col(r["column_names"][0]).isNotNull())
            src = duplicate_keys(scoped, list(r["column_names"])).agg(count_rows().alias("__dups"))
            parts.append(src.select(*_rows(F.col("__dups"), r["relation"], r["test"],
                                           ",".join(r["column_names"]), r["rule_id"])))
    parts = [p.select(F.col("rule_id").cast("long").alias("rule_id"), "relation", "check_name",
                      "column_name", F.coalesce(F.col("failures").cast("long"), F.lit(0).cast("long"))
                      .alias("failures")) for p in parts]
    if not parts:
        return next(iter(relations.values())).sparkSession.createDataFrame(
            [], "rule_id long, relation string, check_name string, column_name string, failures long, passed boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def _sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
