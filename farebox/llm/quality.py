"""Quality rules: text statistics, and robust multivariate outliers among them.

Base rules reject texts that are very short or repeat themselves.  The other texts
are compared with their own kind: for each language and source, a
minimum-covariance-determinant estimate gives the centre and spread of the
transformed statistics over the most central ``CORE`` of the documents, and a text
whose squared Mahalanobis distance exceeds ``MAX_DISTANCE`` is rejected.

The estimate has two starts, medians with quartiles and plain means with covariances.
From each it takes concentration steps (keep the share of documents nearest to the
current centre, estimate anew from those) until determinants stop falling, and the
start with the smaller determinant counts.  Distances, quantiles and covariances are
plain aggregates over all documents that combine before any shuffle, and estimates
are broadcast while they are few, so a source with a third of the corpus is no burden.
Everything is built from DataFrame functions.

Defined results: a null text has no words and fails the base rules.  Missing
languages or sources form groups like any other.  A group of fewer than
``MIN_GROUP`` documents that pass the base rules says too little about its kind:
its texts are compared with all of their language, and where those are too few as
well, with the whole corpus, however small that is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.scratch import stored
from farebox.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

CORE = 0.75                  # share of a group that estimates rest on
CORE_SPREAD = 1.486          # by how much that share of a normal vector of four understates its covariance
SETTLED = 0.01               # a step that lowers no group's log-determinant by more is the last
MAX_STEPS = 20
MIN_GROUP = 30
MAX_DISTANCE = 40.0          # wider than for normal vectors, as lengths of ordinary texts have long tails
FEW_ESTIMATES = 50_000       # groups whose estimates every task may hold, at about 200 bytes each

# Transformed statistics, and the least spread that each keeps once those before it are known.
# Without it, groups of uniform texts would reject harmless differences.  Word lengths are
# taken with 20 words of five characters more, because in short texts they vary by chance.
VECTOR = {
    "length": ("ln(1 + ln(1 + n_words))", 0.05),
    "word_length": ("ln((word_chars + 100) / (n_words + 20))", 0.04),
    "symbols": ("sqrt(n_symbols / greatest(word_chars, 1))", 0.04),
    "repetition": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.08),
}
_AXES = list(VECTOR)
_PAIRS = [(a, b) for i, a in enumerate(_AXES) for b in _AXES[:i + 1]]

# What a text is compared with, and the least number of documents there; the first that suffices counts.
KINDS = (
    (["lang_group", "source_group"], MIN_GROUP),
    (["lang_group"], MIN_GROUP),
    (["corpus"], 1),
)
_KEYS = ["lang_group", "source_group", "corpus"]


# Statistics of a text --------------------------------------------------------

def repeated_words(windows: Column) -> Column:
    """Words inside windows that occur more than once, from the hashes of a text's windows in order."""
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    others = F.size(windows) - 1
    repeated = F.flatten(F.zip_with(F.slice(pairs, 1, others), F.slice(pairs, 2, others), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>"))))
    covered = F.aggregate(
        F.array_sort(F.array_distinct(repeated)), F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, at: F.struct((at + WINDOW).alias("end"),
                                  (done["words"] + F.least(F.lit(WINDOW), at + WINDOW - done["end"])).alias("words")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered["words"])


def text_statistics(docs: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """``columns`` of each document with the statistics of its whole text."""
    blank = r"[\x20\x09-\x0D]"
    body = docs.select(*columns, F.coalesce(F.col(text), F.lit("")).alias("body"))
    split = body.select("*", F.array_remove(F.split("body", blank + "+"), "").alias("words"),
                        F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    starts = F.sequence(F.lit(1), F.size("words") - WINDOW + 1)
    hashes = F.when(F.size("words") >= WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    counted = split.select(
        *columns, F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("body") - F.char_length(F.regexp_replace("body", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        hashes.alias("windows"))
    return counted.withColumn("n_repeat_words", F.coalesce(repeated_words(F.col("windows")), F.lit(0)).cast("long")).drop("windows")


# Minimum covariance determinant ------------------------------------------------

def with_factor(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Per group the centre, the Cholesky factor of the covariance, and half its log-determinant as ``size``."""
    out = moments
    for a, b in _PAIRS:
        rest = F.col(f"cov_{b}_{a}")
        for c in _AXES[:_AXES.index(b)]:
            rest = rest - F.col(f"f_{a}_{c}") * F.col(f"f_{b}_{c}")
        out = out.withColumn(f"f_{a}_{b}", F.sqrt(F.greatest(rest, F.lit(VECTOR[a][1] ** 2))) if a == b
                             else rest / F.col(f"f_{b}_{b}"))
    size = F.ln(F.lit(1.0))
    for a in _AXES:
        size = size + F.ln(f"f_{a}_{a}")
    return out.select(*keys, size.alias("size"), *[f"mean_{a}" for a in _AXES], *[f"f_{a}_{b}" for a, b in _PAIRS])


def moments(scale: float = 1.0) -> list[Column]:
    """Aggregates for the means and covariances of the transformed statistics."""
    return [*[F.avg(a).alias(f"mean_{a}") for a in _AXES],
            *[(scale * F.covar_pop(b, a)).alias(f"cov_{b}_{a}") for a, b in _PAIRS]]


def spread_out(table: DataFrame, few: bool) -> DataFrame:
    """``table``, sent whole to every task if its rows are few, so that a large group need not meet in one place."""
    return F.broadcast(table) if few else table


def with_distance(vectors: DataFrame, estimate: DataFrame, group: list[str], few: bool, how: str = "left") -> DataFrame:
    """Each vector's squared Mahalanobis ``distance`` from its group's centre; null where the group has no estimate."""
    out, distance = vectors.join(spread_out(estimate, few), group, how), F.lit(0.0)
    for i, a in enumerate(_AXES):
        rest = F.col(a) - F.col(f"mean_{a}")
        for b in _AXES[:i]:
            rest = rest - F.col(f"f_{a}_{b}") * F.col(f"z_{b}")
        out = out.withColumn(f"z_{a}", rest / F.col(f"f_{a}_{a}"))
        distance = distance + F.col(f"z_{a}") * F.col(f"z_{a}")
    return out.withColumn("distance", distance)


def first_estimates(vectors: DataFrame, group: list[str], least: int) -> DataFrame:
    """Two estimates of each group of at least ``least`` ``vectors``, told apart by ``start``."""
    whole = stored(vectors.groupBy(*group).agg(
        F.count("*").alias("members"), *moments(),
        *[F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(f"quartiles_{a}") for a in _AXES],
    ).where(F.col("members") >= least), "moments")
    spread = lambda q: F.pow((q[2] - q[0]) / 1.349, F.lit(2.0))
    robust = whole.select(*group, F.lit(0).alias("start"), *[F.col(f"quartiles_{a}")[1].alias(f"mean_{a}") for a in _AXES],
                          *[(spread(F.col(f"quartiles_{a}")) if a == b else F.lit(0.0)).alias(f"cov_{b}_{a}") for a, b in _PAIRS])
    plain = whole.withColumn("start", F.lit(1)).select(robust.columns)
    return stored(with_factor(robust.union(plain), [*group, "start"]), "centre")


def central_estimate(vectors: DataFrame, group: list[str], least: int = MIN_GROUP) -> tuple[DataFrame, bool]:
    """Minimum-covariance-determinant estimate of each group of at least ``least`` ``vectors``, and whether they are few."""
    keys = [*group, "start"]
    estimate = first_estimates(vectors, group, least)
    few = estimate.count() <= 2 * FEW_ESTIMATES
    for step in range(MAX_STEPS):
        measured = with_distance(vectors, estimate, group, few, "inner").select(*keys, *_AXES, "distance")
        reach = measured.groupBy(*keys).agg(F.percentile_approx("distance", CORE, 1000).alias("reach"))
        core = measured.join(spread_out(reach, few), keys).where("distance <= reach")
        before, estimate = estimate, stored(with_factor(core.groupBy(*keys).agg(*moments(CORE_SPREAD)), keys), "centre")
        # The first estimates rest on all of a group and not on its core, so they are no measure yet.
        if step and (estimate.join(before.select(*keys, F.col("size").alias("before")), keys)
                     .where(F.col("before") - F.col("size") > SETTLED).isEmpty()):
            break
    best = estimate.groupBy(*group).agg(F.min_by(F.struct(*estimate.columns[len(keys):]), F.struct("size", "start")).alias("e"))
    return stored(best.select(*group, "e.*").drop("size"), "centre"), few


def judge_quality(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each document with its statistics, ``base_failed`` and ``kept``."""
    counted = text_statistics(docs.withColumns({"lang_group": F.coalesce("lang", F.lit("")),
                                                "source_group": F.coalesce("source", F.lit("")),
                                                "corpus": F.lit(0)}), [*columns, *_KEYS])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    vectors = stored(counted.select("*", failed.alias("base_failed"),
                                    *[F.expr(formula).alias(a) for a, (formula, _) in VECTOR.items()]), "statistics")
    passed = vectors.where(~F.col("base_failed")).select(*_KEYS, *_AXES)
    judged, waiting, distances = vectors, passed.select(*_KEYS).distinct(), []
    for group, least in KINDS:
        estimate, few = central_estimate(passed, group, least)
        distances.append(f"distance_{len(distances)}")
        judged = with_distance(judged, estimate, group, few).select(*judged.columns, F.col("distance").alias(distances[-1]))
        waiting = waiting.join(estimate, group, "left_anti")
        if waiting.isEmpty():
            break
    return (judged.withColumn("distance", F.coalesce(*distances)).drop(*distances)
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs, ["doc_id"]).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                  "n_repeat_words", "base_failed", "kept", "distance")
