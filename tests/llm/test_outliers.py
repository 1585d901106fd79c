"""The covariance estimate of the quality rules against a plain one in numpy, and what it decides."""

import math

import numpy as np

from farebox.llm import quality

AXES = list(quality.VECTOR)
LEAST = [least for _, least in quality.VECTOR.values()]


def plain_factor(covariance):
    factor = np.zeros((4, 4))
    for i in range(4):
        for j in range(i + 1):
            rest = covariance[i, j] - factor[i, :j] @ factor[j, :j]
            factor[i, j] = max(rest, LEAST[i] ** 2) ** 0.5 if i == j else rest / factor[j, j]
    return factor


def plain_distances(x):
    """Squared distances of all rows from the estimate with the smallest determinant."""
    cut = lambda values, share: np.quantile(values, share, axis=0, method="inverted_cdf")
    spread = (cut(x, 0.75) - cut(x, 0.25)) / 1.349
    found = []
    for centre, covariance in ((cut(x, 0.5), np.diag(spread ** 2)), (x.mean(0), np.cov(x.T, bias=True))):
        factor, size = plain_factor(covariance), math.inf
        while True:
            distance = (np.linalg.solve(factor, (x - centre).T) ** 2).sum(0)
            core = x[distance <= cut(distance, quality.CORE)]
            centre, factor = core.mean(0), plain_factor(np.cov(core.T, bias=True) * quality.CORE_SPREAD)
            before, size = size, np.log(np.diag(factor)).sum()
            if before - size < 1e-9:
                break
        found.append((size, (np.linalg.solve(factor, (x - centre).T) ** 2).sum(0)))
    return min(found, key=lambda f: f[0])[1]


def test_distances_match_a_plain_estimate(spark, monkeypatch):
    monkeypatch.setattr(quality, "SETTLED", 1e-6)
    rng = np.random.default_rng(3)
    groups = {"a": rng.normal(size=(90, 4)) @ rng.normal(size=(4, 4)), "b": rng.normal(size=(60, 4)) * [1, 0.5, 0, 0.2]}
    groups["a"][:15] += 9
    rows = [(name, i, *map(float, x)) for name, xs in groups.items() for i, x in enumerate(xs)]
    vectors = spark.createDataFrame(rows + [("few", 0, 1.0, 1.0, 1.0, 1.0)], ["kind", "i", *AXES])
    for few in (quality.FEW_ESTIMATES, 0):       # estimates sent to every task, and joined by a shuffle
        monkeypatch.setattr(quality, "FEW_ESTIMATES", few)
        estimate, sent = quality.central_estimate(vectors, ["kind"])
        assert sent == (few > 0)
        got = {(r["kind"], r["i"]): r["distance"]
               for r in quality.with_distance(vectors, estimate, ["kind"], sent).collect()}
        assert got.pop(("few", 0)) is None
        for name, xs in groups.items():
            assert np.allclose([got[name, i] for i in range(len(xs))], plain_distances(xs), rtol=1e-6)


def test_a_text_that_breaks_its_groups_correlation_is_rejected(spark):
    # Made-up texts of one source: the longer the text, the longer its words.
    def text(length, letters):
        words = round(math.exp(math.exp(length) - 1)) - 1
        return " ".join(f"{i:0{math.floor(letters + i / words)}d}" for i in range(words))

    usual = [(i, text(1.6 + i / 200, 4 * 2 ** (i / 80)), "en", "s") for i in range(80)]
    docs = spark.createDataFrame(usual + [(100, text(1.65, 7.5), "en", "s"), (101, text(1.95, 4.2), "en", "s")],
                                 "doc_id long, text string, lang string, source string")
    assert sorted(r["doc_id"] for r in quality.judge_quality(docs, ["doc_id"]).where("NOT kept").collect()) == [100, 101]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality.judge_quality(docs, ["doc_id"]).collect() == []
