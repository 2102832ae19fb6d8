"""The operators with production settings, over a folder of tables.

Each job takes ``(spark, tables_dir)`` and returns one row per document unless it says
otherwise.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsignals.llm import (
    bpe,
    chat_format,
    divergence,
    exact_dedup,
    language_crf,
    lm_score,
    merkle,
    mixing,
    near_dedup,
    passages,
    pu_quality,
    quality_rules,
    secret_scan,
)
from pvsignals.plans.tables import new_run_dir, read_table


def judge_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the rule cascade keeps it."""
    judged = quality_rules.judge(read_table(spark, tables_dir, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", *quality_rules.MEASURES, base_failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by"
    )


def group_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    return exact_dedup.text_groups(read_table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix to the target weights takes."""
    mixed = mixing.mix(mixing.document_sizes(read_table(spark, tables_dir, "documents")))
    return mixed.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with weak finds where their counterparts stand close by."""
    return secret_scan.scan(read_table(spark, tables_dir, "documents"))


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number from a document's id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the labels of the held-out fold."""
    path = new_run_dir(spark, "quality-features")
    pu_quality.with_features(read_table(spark, tables_dir, "documents")).write.parquet(path)
    features = spark.read.parquet(path)
    held_out = fold("doc_id", 3) == 1
    learn = features.filter(~held_out)
    good = read_table(spark, tables_dir, "labels").filter("quality = 1").select("doc_id").distinct()
    model = pu_quality.fit(
        pu_quality.sampled(learn.join(good, "doc_id", "left_semi"), "doc_id", pu_quality.SAMPLE_ROWS),
        pu_quality.sampled(learn, "doc_id", pu_quality.SAMPLE_ROWS),
    )
    scored = pu_quality.score(features, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document resembles the trusted good ones than the whole corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    good = read_table(spark, tables_dir, "labels").filter("quality = 1 AND toxic = 0").select("doc_id").distinct()
    return lm_score.score_within(docs, good)


def format_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation repaired to a legal order of roles and rendered; one row per turn."""
    return chat_format.format_chats(read_table(spark, tables_dir, "conversations"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a model fitted on the other folds' texts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = language_crf.fit(*language_crf.sample_texts(docs.filter(~held_out), "doc_id", "text", "lang"))
    labelled = language_crf.label(docs, model)
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "runs")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the smallest id among the documents that similar shingles link to it."""
    return near_dedup.similar_groups(read_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    decoded = bpe.encode(read_table(spark, tables_dir, "documents"), tokenizer_path(), with_decoded=True)
    return decoded.select(
        "doc_id",
        F.expr("CAST(octet_length(ids) DIV 4 AS BIGINT)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's hash and proof in a tree over the table, and whether a copy in hand still fits the root.

    To show what the check finds, the copy of each third document has its capital letters lowered.
    """
    docs = read_table(spark, tables_dir, "documents")
    altered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    copy = merkle.leaf_hash([altered if c == "text" else c for c in merkle.COLUMNS])
    proven = merkle.manifest(docs, claimed=F.when(fold("doc_id", 3) == 0, copy))
    siblings = F.array_join(F.zip_with("before", "after", lambda left, right: F.concat(left, right)), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), merkle.fold("claimed").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return divergence.compare_sources(read_table(spark, tables_dir, "documents"))


def remove_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and the digest of what remains."""
    cleaned = passages.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
