"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of ``WINDOW`` bytes, once forwards and once
backwards, labels every byte with a probability for each language, and the
document's probabilities are the means over all of its bytes.  It is trained in
numpy by backpropagation through time on a bounded sample of labelled windows
(``windows_per_language``); prediction runs inside Arrow batches, so every text
is read whole, wherever its row lies.

Each cell keeps a state ``h`` and moves it by a gate: ``h += g * (n - h)`` with
``g = sigmoid(byte, h)`` and ``n = tanh(byte, h)``.

Defined results: a text that is null or holds no letter is ``und`` with score 0,
as is every text when there is nothing to learn from.  Rows that repeat get the
same answer.  Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.scratch import bound_batches, free_name
from farebox.sources.tables import read_table

WINDOW = 64                  # bytes the network reads before its state starts afresh
HIDDEN = 8                   # state size of each direction
WINDOWS_PER_LANGUAGE = 400   # bound of the training sample
MAX_PER_DOCUMENT = 8         # windows taken from one document where documents are few
STEPS = 140                  # training steps, each over ``batch`` windows
UNKNOWN = "und"
MIN_LEAD = 1 / 15            # how far from chance to certainty a score must come for a text to be in a language
LANES = 1024                 # windows run side by side

# Upper-case ASCII letters read as lower-case ones.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


# The network ---------------------------------------------------------------

def new_weights(languages: int, seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: (rng.normal(size=shape) * scale).astype("f4")
    weights = {"out": draw(2 * HIDDEN, languages, scale=0.3), "bias": np.zeros(languages, "f4")}
    for way in ("forward", "backward"):
        for part in ("gate", "new"):
            weights[f"{way}_{part}_byte"] = draw(256, HIDDEN, scale=0.5)
            weights[f"{way}_{part}_state"] = draw(HIDDEN, HIDDEN, scale=0.3)
    return weights


def run_direction(weights: dict, way: str, codes: np.ndarray, trace: bool = False):
    """States after each byte for ``codes`` (time, lanes); with ``trace``, gates and candidates too."""
    gate_byte, gate_state = weights[f"{way}_gate_byte"], weights[f"{way}_gate_state"]
    new_byte, new_state = weights[f"{way}_new_byte"], weights[f"{way}_new_state"]
    steps, lanes = codes.shape
    states = np.zeros((steps + 1, lanes, HIDDEN), "f4")
    kept = np.empty((2, steps, lanes, HIDDEN), "f4") if trace else None
    gate, new, recur = (np.empty((lanes, HIDDEN), "f4") for _ in range(3))
    for t in range(steps):
        h = states[t]
        np.take(gate_byte, codes[t], axis=0, out=gate, mode="clip")
        gate += np.matmul(h, gate_state, out=recur)
        np.tanh(gate, out=gate)          # sigmoid(2x) = (tanh(x) + 1) / 2
        gate += 1
        gate *= 0.5
        np.take(new_byte, codes[t], axis=0, out=new, mode="clip")
        new += np.matmul(h, new_state, out=recur)
        np.tanh(new, out=new)
        if trace:
            kept[0, t], kept[1, t] = gate, new
        np.subtract(new, h, out=new)
        new *= gate
        np.add(h, new, out=states[t + 1])
    return (states, kept) if trace else states[1:]


def label_bytes(weights: dict, codes: np.ndarray) -> np.ndarray:
    """Probability of each language at each byte of ``codes`` (time, lanes)."""
    ahead = run_direction(weights, "forward", codes)
    back = run_direction(weights, "backward", codes[::-1])[::-1]
    scores = ahead @ weights["out"][:HIDDEN]
    scores += back @ weights["out"][HIDDEN:]
    scores += weights["bias"]
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=2, keepdims=True)
    return scores


def gradients(weights: dict, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Backpropagation through time of the mean cross-entropy over all bytes that are not padding."""
    steps, lanes = codes.shape
    traces = {"forward": (codes, *run_direction(weights, "forward", codes, trace=True)),
              "backward": (codes[::-1], *run_direction(weights, "backward", codes[::-1], trace=True))}
    both = np.concatenate([traces["forward"][1][1:], traces["backward"][1][:0:-1]], axis=2)
    scores = both @ weights["out"] + weights["bias"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    error = scores / scores.sum(axis=2, keepdims=True)
    error[:, np.arange(lanes), labels] -= 1
    error *= (codes != 0)[:, :, None] / max(1, np.count_nonzero(codes))
    found = {"out": np.einsum("tlh,tlk->hk", both, error, optimize=True), "bias": error.sum((0, 1))}
    to_states = error @ weights["out"].T
    for way, of_states in (("forward", to_states[:, :, :HIDDEN]), ("backward", to_states[::-1, :, HIDDEN:])):
        order, states, (gates, news) = traces[way]
        errors = {part: np.empty((steps, lanes, HIDDEN), "f4") for part in ("gate", "new")}
        carried = np.zeros((lanes, HIDDEN), "f4")
        for t in range(steps - 1, -1, -1):
            carried = carried + of_states[t]
            h, gate, new = states[t], gates[t], news[t]
            errors["gate"][t] = carried * (new - h) * gate * (1 - gate) * 2
            errors["new"][t] = carried * gate * (1 - new * new)
            carried = carried * (1 - gate)
            for part in errors:
                carried += errors[part][t] @ weights[f"{way}_{part}_state"].T
        for part, at in errors.items():
            by_unit = at.reshape(-1, HIDDEN).T
            found[f"{way}_{part}_byte"] = np.stack(
                [np.bincount(order.ravel(), unit, 256) for unit in by_unit], axis=1).astype("f4")
            found[f"{way}_{part}_state"] = states[:-1].reshape(-1, HIDDEN).T @ by_unit.T
    return found


def train(windows: list[bytes], labels: list[int], languages: int, steps: int = STEPS,
          batch: int = 128, rate: float = 0.02, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network to labelled windows of text with Adam."""
    codes = np.zeros((len(windows), WINDOW), np.intp)
    for i, window in enumerate(windows):
        window = window.translate(_FOLD)[:WINDOW]
        codes[i, :len(window)] = np.frombuffer(window, np.uint8)
    wanted, weights, rng = np.asarray(labels), new_weights(languages, seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    spread = {k: np.zeros_like(v) for k, v in weights.items()}
    epochs = -(-steps * batch // len(windows))
    order = np.concatenate([rng.permutation(len(windows)) for _ in range(epochs)])
    for step in range(1, steps + 1):
        rows = order[(step - 1) * batch:step * batch]
        for k, g in gradients(weights, np.ascontiguousarray(codes[rows].T), wanted[rows]).items():
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.01 * (g * g - spread[k])
            pace = rate * (1 - step / steps) / (1 - 0.9 ** step)
            weights[k] -= (pace * mean[k] / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-6)).astype("f4")
    return weights


def pool_documents(weights: dict, texts: list[bytes]) -> np.ndarray:
    """Mean probability of each language over all bytes of each text."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    flat = np.zeros(counts.sum() * WINDOW, np.uint8)
    for text, start in zip(texts, starts * WINDOW):
        flat[start:start + len(text)] = np.frombuffer(text.translate(_FOLD), np.uint8)
    windows = flat.reshape(-1, WINDOW)
    sums = np.empty((len(windows), len(weights["bias"])))
    for at in range(0, len(windows), LANES):
        codes = np.ascontiguousarray(windows[at:at + LANES].T).astype(np.intp)
        sums[at:at + LANES] = np.einsum("tlk,tl->lk", label_bytes(weights, codes), (codes != 0).astype("f4"))
    total = np.add.reduceat(sums, starts, axis=0)
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


# On Spark ------------------------------------------------------------------

def sample_windows(labelled: DataFrame, text: str, lang: str, key: str,
                   per_language: int = WINDOWS_PER_LANGUAGE) -> list[tuple[str, bytes]]:
    """A bounded sample: about ``per_language`` windows of each label, from anywhere in the texts.

    Rows and window positions are chosen by a hash of ``key``, so copies of one
    text give different windows and the sample does not depend on partitions.
    Every label is learned; they name languages, so there are thousands at most.
    """
    counts = labelled.groupBy(F.col(lang).alias("lang")).count().orderBy("lang").collect()
    if not counts:
        return []
    steps = 1 << 30
    shares = F.create_map(*[F.lit(x) for r in counts
                            for x in (r["lang"], min(steps, int(steps * 1.2 * per_language / r["count"]) + 1))])
    each = F.create_map(*[F.lit(x) for r in counts
                          for x in (r["lang"], min(MAX_PER_DOCUMENT, -(-per_language // r["count"])))])
    draw = F.xxhash64(F.col(key), F.lit("windows"))
    start = F.pmod(F.xxhash64(F.col(key), F.lit("start"), F.col("turn")),
                   F.greatest(F.lit(1), F.char_length(text) - WINDOW + 1)).cast("int") + 1
    rows = (labelled.where(F.pmod(draw, F.lit(steps)) < shares[F.col(lang)])
            .select(lang, key, text, F.explode(F.sequence(F.lit(1), each[F.col(lang)])).alias("turn"))
            .select(F.col(lang).alias("lang"), F.col(text).substr(start, F.lit(WINDOW)).cast("binary").alias("window"),
                    draw.alias("draw"))
            .orderBy("draw", "lang", "window").limit(2 * per_language * len(counts)).collect())
    return sorted((r["lang"], bytes(r["window"])) for r in rows)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> tuple[list[str], dict]:
    """The labels learned and the trained weights."""
    has_words = F.col(lang).isNotNull() & F.col(key).isNotNull() & F.col(text).rlike(r"\p{L}")
    sample = sample_windows(labelled.where(has_words), text, lang, key)
    languages = sorted({label for label, _ in sample})
    if not languages:
        return [], {}
    return languages, train([w for _, w in sample], [languages.index(label) for label, _ in sample], len(languages))


def predict(text: Column, languages: list[str], weights: dict) -> Column:
    """``struct(lang, score)`` of each whole text."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not languages:
        return unknown
    bound_batches(SparkSession.active())

    @F.pandas_udf("lang string, score double")
    def labels(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, group, size = [], [], 0
            for text in batch:
                group.append(text or b"")
                size += len(group[-1])
                if size >= 1 << 20:
                    best.append(pool_documents(weights, group))
                    group, size = [], 0
            if group:
                best.append(pool_documents(weights, group))
            shares = np.concatenate(best) if best else np.zeros((0, len(languages)))
            yield pd.DataFrame({"lang": [languages[i] for i in shares.argmax(axis=1)],
                                "score": shares.max(axis=1).clip(0, 1)})

    return F.when(text.rlike(r"\p{L}"), labels(text.cast("binary"))).otherwise(unknown)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    languages, weights = learn(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predict(F.col("text"), languages, weights).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def least_score(languages: int, lead: float = MIN_LEAD) -> float:
    """The score that the best of ``languages`` must reach, which even by chance has an equal share."""
    chance = 1 / languages
    return min(chance + lead * (1 - chance), 0.99)


def keep_known_languages(docs: DataFrame, lead: float = MIN_LEAD) -> DataFrame:
    """Drop documents without a recognisable language; fill in a missing ``lang`` of the others.

    A document goes if it holds no letter or its best language does no better than
    chance by ``lead``.  Where nothing can be learned, only texts without letters go.
    """
    languages, weights = learn(docs.where(~held_out(F.col("doc_id"))))
    found = free_name(docs, "found")
    scored = docs.withColumn(found, predict(F.col("text"), languages, weights))
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (scored.where((F.col(found)["lang"] != UNKNOWN) & (F.col(found)["score"] >= least_score(len(languages), lead)))
            .select(*[F.coalesce("lang", F.col(found)["lang"]).alias("lang") if c == "lang" else F.col(f"`{c}`")
                      for c in docs.columns]))
