"""Turns raw documents into training tokens, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps,
with the columns they came with; the last one adds their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm.bpe import with_tokens
from farebox.llm.decontaminate import drop_contaminated
from farebox.llm.language import keep_known_languages
from farebox.llm.scratch import stored
from farebox.llm.secret_scan import redact_secrets
from farebox.llm.simhash import keep_one_of_each_group
from farebox.sources.tables import read_table


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return redact_secrets(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return with_tokens(docs)


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
