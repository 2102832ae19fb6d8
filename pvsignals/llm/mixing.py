"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words.  Its documents are repeated a whole number of
times, and one more copy of some of them makes up the rest.  Which ones is drawn by the cube
method: the inclusion probabilities of a few documents at a time move along a direction that
changes neither the expected words nor the expected documents, until one of them is 0 or 1.
Documents are dealt into blocks, each block leaves a few undecided, and these are gathered
into new blocks until one per source remains.  There the last dozen documents are rounded in
the way that keeps both totals closest.

Defined results: a missing or empty text has size 0 and is taken zero times; missing sources
form one source, last in order; rows equal in id, source and size share one decision; an
empty table gives an empty result.  Draws depend only on the ids and the seed, so reruns agree.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pvsignals.llm.words import numbered, renamed_back, word_count
from pvsignals.plans.tables import new_run_dir

BLOCK_ROWS = 4_000
MOST_COPIES = 3
LANDING = 12  # documents whose rounding is tried in every way


def source_targets(sizes: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """One row per source: source, source_size and target.

    Sources in code-point order weigh 1, 2, 3, repeating, and share the size of all sources.
    A target stops at ``most_copies`` times its source's size, and what it leaves is shared
    again by weight.  Sources that stop are those with the least room per weight, so one
    ordered pass over the sources finds the share at which the others settle.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn("room", F.lit(most_copies) * F.col("source_size"))
    everything = W.partitionBy(F.lit(0))
    in_order = everything.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    by_room = in_order.rowsBetween(W.unboundedPreceding, -1)
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(by_room), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_room), F.lit(0))
    )
    fits = F.when(F.col("share") * F.col("weight") <= F.col("room"), F.struct("place", "share"))
    settled = F.min(fits).over(everything)["share"]
    return (
        weighed.withColumns({"share": share, "place": F.row_number().over(in_order)})
        .withColumn("settled", settled)
        .select("source", "source_size", F.least(F.col("room").cast("double"), F.col("settled") * F.col("weight")).alias("target"))
    )


def settle(chances: list[float], sizes: list[float], rng: random.Random, land: bool) -> list[float]:
    """Move inclusion probabilities until at most ``LANDING`` are fractional, or none if ``land``.

    The flight holds both the expected words and the expected documents.  Landing tries every
    way to round the last few and takes the one that keeps both totals closest.
    """
    out = list(chances)
    waiting = [i for i, p in enumerate(chances) if 0.0 < p < 1.0]
    waiting.reverse()
    active: list[int] = []
    while len(waiting) + len(active) > LANDING:
        while len(active) < 3:
            active.append(waiting.pop())
        a, b, c = (sizes[i] for i in active)
        move = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        up = min(((1 - out[i]) if m > 0 else -out[i]) / m for i, m in zip(active, move) if m)
        down = min((out[i] if m > 0 else out[i] - 1) / m for i, m in zip(active, move) if m)
        step = up if rng.random() * (up + down) < down else -down
        for i, m in zip(active, move):
            p = out[i] + step * m
            out[i] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        active = [i for i in active if 0.0 < out[i] < 1.0]
    last = active + waiting
    if land and last:
        ways = (np.arange(2 ** len(last))[:, None] >> np.arange(len(last))) & 1
        moved = ways - np.array([out[i] for i in last])
        words = np.array([sizes[i] for i in last])
        best = np.argmin(np.abs(moved @ words) + words.min() * np.abs(moved.sum(axis=1)))
        for i, taken in zip(last, ways[best]):
            out[i] = float(taken)
    return out


def _settle_blocks(units: DataFrame, seed: int, level: int, block_rows: int) -> DataFrame:
    """Settle the units of each source in blocks of about ``block_rows``; one block lands."""
    counts = units.groupBy("source").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    dealt = units.join(counts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("unit", F.lit(level)), F.col("blocks")))

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["words", "unit"], ignore_index=True)
        first = block.iloc[0]
        rng = random.Random(f"{seed}/{level}/{first['source']}/{first['block']}")
        block["chance"] = settle(block["chance"].tolist(), block["words"].tolist(), rng, land=bool(first["blocks"] == 1))
        return block[["source", "unit", "words", "chance"]]

    return dealt.groupBy("source", "block").applyInPandas(run, "source string, unit binary, words double, chance double")


def mix(sizes: DataFrame, seed: int = 11, block_rows: int = BLOCK_ROWS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add source_size, target and copies to a table of id, source and size."""
    spark, run = sizes.sparkSession, new_run_dir(sizes.sparkSession, "mixing")
    targets = source_targets(sizes, most_copies).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_copies)))).otherwise(0.0)
    unit = F.unhex(F.md5(F.concat_ws("/", F.coalesce(F.col("id").cast("string"), F.lit("-")), "size")))
    planned = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumns({"unit": unit, "whole": F.when(F.col("size") > 0, F.floor(rate)).otherwise(0), "chance": rate - F.floor(rate)})
    )
    planned.write.parquet(f"{run}/planned")
    planned = spark.read.parquet(f"{run}/planned")
    units = planned.filter("size > 0").groupBy("source", "unit").agg(F.sum("size").cast("double").alias("words"), F.first("chance").alias("chance"))
    settled, level = [], 0
    while True:
        _settle_blocks(units, seed, level, block_rows).write.parquet(f"{run}/level-{level}")
        done = spark.read.parquet(f"{run}/level-{level}")
        open_units = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(done.filter(~open_units))
        units, level = done.filter(open_units), level + 1
        if units.isEmpty():
            break
    extra = settled[0]
    for more in settled[1:]:
        extra = extra.unionByName(more)
    extra = extra.select(F.col("source").alias("_source"), F.col("unit").alias("_unit"), F.col("chance").alias("extra"))
    return (
        planned.join(extra, F.col("source").eqNullSafe(F.col("_source")) & (F.col("unit") == F.col("_unit")), "left")
        .withColumn("copies", (F.col("whole") + F.coalesce("extra", F.lit(0.0))).cast("int"))
        .select("id", "source", "size", "source_size", "target", "copies")
    )


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """id, source and size (words) of every document."""
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns."""
    named, names = numbered(docs)
    key, text, source = (names[c] for c in (id_col, text_col, source_col))
    taken = mix(document_sizes(named, key, text, source)).filter("copies > 0").distinct()
    match = F.col(key).eqNullSafe(F.col("id")) & F.col(source).eqNullSafe(F.col("source")) & (word_count(F.col(text)) == F.col("size"))
    return renamed_back(named.join(taken, match).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), names)
