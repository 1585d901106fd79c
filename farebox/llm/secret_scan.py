"""Secret scans: known credential forms, and strings whose characters look random.

Known forms (``KINDS``) are found by pattern.  Beyond those, every run of
``WINDOW`` or more characters of one class (hexadecimal, base64) is a candidate.
A window slides over it; the counts of the characters inside are kept up to date,
one leaving and one entering at a time, and with them the sum that gives the
window's Shannon entropy.  A candidate whose richest window reaches its class's
threshold is reported, unless an allow-list pattern matches it or it lies within a
known form.

Everything is built from DataFrame functions and works row by row: nothing is
shuffled, and no text leaves the JVM.

Defined results: a null text is read as the empty one, with no spans.  Spans
count code points, the end exclusive.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.scratch import free_name
from farebox.sources.tables import read_table

# Known forms: pattern, the group whose length counts, and its least length.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

WINDOW = 24
# Character classes: pattern of a candidate, its characters, and the least entropy in bits a character.
CLASSES = {
    "random_hex": (r"\b[0-9a-fA-F]{24,}\b", "0123456789abcdefABCDEF", 3.0),
    "random_base64": (r"[A-Za-z0-9+/_-]{24,}",
                      "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 4.0),
}

# Candidates that are no secrets.
ALLOWED = "|".join((
    r"^[0-9]+$",                          # numbers
    r"^[^0-9]+$",                         # words, also several joined by signs
    r"^/?(?:[a-z0-9]{1,12}+[/_-])++[a-z0-9]{0,12}$",   # lower-case paths and identifiers, of any length
    r"(?i)example|sample|placeholder",
))

REDACTED = "[REDACTED]"
_FOUND = "array<struct<start:int,end:int,match:string>>"


def find_matches(text: Column, pattern: str) -> Column:
    """Start, end and text of the leftmost, non-overlapping matches of ``pattern``."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"), matches.alias("match"))

    def place(found: Column, x: Column) -> Column:
        start = F.coalesce(F.try_element_at(found, F.lit(-1))["end"], F.lit(0)) + x["gap"]
        return F.when(x["match"].isNull(), found).otherwise(F.concat(found, F.array(F.struct(
            start.alias("start"), (start + F.char_length(x["match"])).alias("end"), x["match"].alias("match")))))

    nothing = F.array().cast(_FOUND)
    return F.when(text.rlike(pattern), F.aggregate(pairs, nothing, place)).otherwise(nothing)


def as_spans(found: Column, rank: int, kind: str) -> Column:
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"),
                                                 x["end"].alias("end"), F.lit(kind).alias("kind")))


def richest_window(candidate: Column, characters: str) -> Column:
    """The highest Shannon entropy of ``WINDOW`` neighbouring characters of a candidate."""
    # n equal characters add n log2(n) to a window's sum; its entropy is log2(WINDOW) - sum / WINDOW.
    weight = [n * log2(n) if n else 0.0 for n in range(WINDOW + 1)]
    added = F.array(*[F.lit(b - a) for a, b in zip(weight, weight[1:])])
    symbols = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(characters), c))
    entering = F.filter(symbols, lambda s: s > 0)
    leaving = F.concat(F.array_repeat(F.lit(0), WINDOW), entering)

    def slide(now: Column, x: Column) -> Column:
        out, into = x["out"], x["into"]
        less = F.when(out > 0, added[now["counts"][out] - 1]).otherwise(0.0)
        more = added[now["counts"][into] - (out == into).cast("int")]
        total = now["total"] - less + more
        return F.struct(
            F.transform(now["counts"], lambda n, i: n + (i == into).cast("int") - (i == out).cast("int")).alias("counts"),
            total.alias("total"), (now["at"] + 1).alias("at"),
            F.when(now["at"] + 1 < WINDOW, now["least"]).otherwise(F.least(now["least"], total)).alias("least"))

    start = F.struct(F.array_repeat(F.lit(0), len(characters) + 1).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0).alias("at"), F.lit(weight[-1]).alias("least"))
    steps = F.arrays_zip(entering.alias("into"), F.slice(leaving, F.lit(1), F.size(entering)).alias("out"))
    return log2(WINDOW) - F.aggregate(steps, start, slide)["least"] / WINDOW


def secret_spans(docs: DataFrame, into: str, text: str = "text") -> DataFrame:
    """``docs`` with ``into``: all spans as (start, rank of the kind, end, kind), in order."""
    known, body = free_name(docs, "known"), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    base = [as_spans(F.filter(find_matches(body, pattern),
                              lambda x: F.char_length(F.regexp_extract(x["match"], pattern, group)) >= least),
                     rank, kind)
            for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items())]
    random = []
    for rank, (kind, (pattern, characters, least)) in enumerate(CLASSES.items(), len(KINDS)):
        likely = F.filter(find_matches(body, pattern), lambda x: ~x["match"].rlike(ALLOWED) & ~F.exists(
            F.col(known), lambda k: (k["start"] <= x["start"]) & (x["end"] <= k["end"])))
        random.append(as_spans(F.filter(likely, lambda x: richest_window(x["match"], characters) >= least),
                               rank, kind))
    return (docs.withColumn(known, F.concat(*base))
            .withColumn(into, F.array_sort(F.concat(F.col(known), *random))).drop(known))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "found")
    known = F.filter("found", lambda s: s["rank"] < len(KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(span_list(known).cast("binary"), 256).alias("base_sha256"),
                        span_list(F.col("found")).alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents, all kept, with each secret in their texts replaced by ``REDACTED``."""
    found = free_name(docs, "found")

    def cut(done: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.when(span["start"] < done["at"], done["text"]).otherwise(F.concat(done["text"], before, F.lit(REDACTED))).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"))

    cleaned = F.aggregate(F.col(found), F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), cut,
                          lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.char_length("text"))))
    return (secret_spans(docs, found)
            .withColumn("text", F.when(F.size(found) > 0, cleaned).otherwise(F.col("text"))).select(*[F.col(f"`{c}`") for c in docs.columns]))
