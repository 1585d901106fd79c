"""Exact duplicates against a plain grouping of made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.llm import exact_dedup

SCHEMA = "doc_id long, text string, digest string"      # a column named like an internal one


def plain_duplicates(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), key is None, key))
    return sorted((repr(key), repr(min(members)[2]), len(members), key == min(members)[2], hashlib.sha256(content.encode()).hexdigest())
                  for content, members in groups.items() for _, _, key in members)


def found(docs, **options):
    return sorted((repr(r[0]), repr(r[1]), *r[2:]) for r in exact_dedup.find_exact_duplicates(docs, **options).collect())


@pytest.mark.parametrize("hot_rows", [3, None])
def test_groups_match_a_plain_grouping(spark, hot_rows):
    rng = random.Random(11)
    texts = [None, "", " \n", "a b", "ab", "a b", "Ab", "é" * 3, "é é é", "x" * 300_000, "x " * 300_000]
    rows = [(i, rng.choice(texts)) for i in range(200)] + [(1000 + i, "one very common text" + " " * (i % 5)) for i in range(150)]
    rows += [(7000, "ab"), (7000, "ab"), (None, "a  b"), (-5, "a  b"), (-2**63 + 1, "alone")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA).repartition(5)
    assert found(docs, hot_rows=hot_rows) == plain_duplicates(rows)


def test_texts_of_equal_digest_are_never_merged(spark):
    docs = spark.createDataFrame([(1, "one", ""), (2, "two", "")], SCHEMA)
    with pytest.raises(Exception, match="different texts have the same digest"):
        exact_dedup.find_exact_duplicates(docs, digest=lambda text: F.lit("same")).collect()


def test_no_documents(spark):
    assert exact_dedup.find_exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
