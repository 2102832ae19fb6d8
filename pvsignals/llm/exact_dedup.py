"""Exact deduplication of texts that stays even when one text fills a third of the table.

Hashes are counted first, so that only texts whose hash occurs twice have to travel.  Copies
then meet in three steps.  Every task first merges the copies it holds (the map-side part of the
aggregation).  Their survivors are merged per hash and salt, so one popular text is spread over
many reducers, and at last the few salt winners of each text are merged.  These steps group by
the content itself, not only by its hash; the winners then find the rows of their text by its
digest.

Defined results: a missing text equals an empty one; texts are compared after replacing each
run of white space by one space; of equal texts the smallest id stays.  Rows without an id
join the group of their text and stay only if no copy has an id.  Rows that repeat an id
within a group share its verdict; ``deduplicate`` returns one of them.  Other columns, also
ones named like the results, are ignored by ``text_groups``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvsignals.llm.words import numbered, renamed_back, squeeze_spaces
from pvsignals.plans.tables import new_run_dir

SALTS = 64  # one bit of a long for each


def _present(salts: str) -> str:
    """The salts whose bits are set."""
    return f"filter(sequence(0L, {SALTS - 1}L), s -> shiftright({salts}, CAST(s AS INT)) & 1L = 1L)"


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and the digest of its text."""
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "exact-copies")
    texts = docs.select(F.col(id_col).alias("id"), squeeze_spaces(F.col(text_col)).alias("content")).withColumns(
        {"check": F.xxhash64("content"), "salt": F.pmod(F.xxhash64("id"), F.lit(SALTS))}
    )
    texts.select("id", F.unhex(F.sha2("content", 256)).alias("digest"), "check", "salt").write.parquet(f"{run}/digests")
    keyed = spark.read.parquet(f"{run}/digests")
    all_salts = F.bit_or(F.expr("shiftleft(1L, CAST(salt AS INT))")).alias("salts")
    repeated = keyed.groupBy("check", "salt").agg(F.count("*").alias("n")).groupBy("check").agg(F.sum("n").alias("n"), all_salts).filter("n > 1")
    repeated.select("check", F.explode(F.expr(_present("salts"))).alias("salt")).write.parquet(f"{run}/repeated")
    copies = texts.join(spark.read.parquet(f"{run}/repeated"), ["check", "salt"], "left_semi")
    salted = copies.groupBy("check", "content", "salt").agg(F.min("id").alias("keep_id"), F.count("*").alias("n"))
    groups = salted.groupBy("check", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), all_salts)
    # A popular text tells its members once per salt.
    winners = groups.filter("group_size > 1").select(
        F.unhex(F.sha2("content", 256)).alias("digest"), "check", "keep_id", "group_size", F.explode(F.expr(_present("salts"))).alias("salt")
    )
    return keyed.join(winners, ["digest", "check", "salt"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without later copies of a text, with all their columns.

    Ids of dropped rows are written and joined back, so that Spark knows their size and moves the
    documents only if there are too many ids to send to every task.  Only where ids repeat is the
    digest part of the join key, since a dropped id may then also have a row with another text.
    """
    path, (named, names) = new_run_dir(docs.sparkSession, "dropped-copies"), numbered(docs)
    key, text = names[id_col], names[text_col]
    dropped = text_groups(named, key, text).filter(~F.col("kept"))
    dropped.select(F.col(key).alias("id"), F.unhex("text_sha256").alias("digest")).distinct().write.parquet(path)
    gone, same_id = docs.sparkSession.read.parquet(path), F.col(key).eqNullSafe(F.col("id"))
    if named.groupBy(key).count().filter("count > 1").isEmpty():
        return renamed_back(named.join(gone.select("id"), same_id, "left_anti"), names)
    marked = named.withColumn("text_digest", F.unhex(F.sha2(squeeze_spaces(F.col(text)), 256)))
    left = marked.join(gone, same_id & (F.col("text_digest") == F.col("digest")), "left_anti")
    return renamed_back(left.dropDuplicates([key, "text_digest"]), names)
