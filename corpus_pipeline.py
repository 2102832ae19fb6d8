"""A training corpus from raw documents, in five stages.

Documents of poor form are dropped, then exact and near copies, the sources are mixed to their
target weights, and what remains is tokenized.  Every stage takes ``(spark, docs, tables_dir)``
and returns a DataFrame; ``run`` writes each result as Parquet in the session's shared folder
and hands the table it reads back to the next stage, so that a lost executor never repeats more
than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pvsignals.llm import bpe, exact_dedup, jobs, mixing, near_dedup, quality_rules
from pvsignals.plans.tables import new_run_dir, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by similar word shingles."""
    return near_dedup.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mixing.take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, jobs.tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", filter_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    root, docs = new_run_dir(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
