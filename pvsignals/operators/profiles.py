"""Per-drug profile texts, their upsert into a stored profile table, and embedding refresh.

A profile is a short, byte-exact text listing a drug's strongest signals at one cutoff.
Each drug contributes at most ``top_n`` lines, so the per-drug collection that renders
the text is bounded no matter how many reactions a drug has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvsignals.functions.embedding import STUB_MODEL, stub_embedding
from pvsignals.functions.numbers import python_repr_6

PROFILE_VERSION = 1
KEY = ["cutoff_quarter", "rxcui"]
STORED_COLUMNS = [
    "cutoff_quarter", "rxcui", "display_name", "profile_text", "profile_sha256", "embedding", "embedded_sha", "model",
]


def _signal_line(pt: Column, a: Column, low: Column) -> Column:
    value = F.coalesce(python_repr_6(low), F.lit("n/a"))
    return F.concat(F.lit("- "), pt, F.lit(" (a="), a.cast("string"), F.lit(", ror_ci_low="), value, F.lit(")"))


def render_profiles(top_per_drug: DataFrame, names: DataFrame, cutoff: Column) -> DataFrame:
    """One text per drug from its ranked top signals, with the SHA-256 of its UTF-8 bytes.

    ``top_per_drug`` has ``(rxcui, rank, pt, a, ror_ci_low)``; ``names`` has
    ``(rxcui, display_name)``; a drug without a name shows its id.
    """
    lines = top_per_drug.select("rxcui", F.struct("rank", _signal_line(F.col("pt"), F.col("a"), F.col("ror_ci_low")).alias("line")).alias("l"))
    per_drug = lines.groupBy("rxcui").agg(F.array_sort(F.collect_list("l")).alias("ls"))
    body = F.array_join(F.transform("ls", lambda x: x["line"]), "\n")
    text = F.concat(
        F.lit(f"profile-version: {PROFILE_VERSION}\nrxcui: "), F.col("rxcui").cast("string"),
        F.lit("\ndrug: "), F.col("display_name"),
        F.lit("\ncutoff: "), F.col("cutoff_quarter"),
        F.lit("\nsignals: "), F.size("ls").cast("string"),
        F.lit("\ntop reactions by ror_ci_low:\n"), body, F.lit("\n"),
    )
    return (
        per_drug.join(names, "rxcui", "left")
        .withColumn("display_name", F.coalesce("display_name", F.col("rxcui").cast("string")))
        .withColumn("cutoff_quarter", cutoff)
        .withColumn("profile_text", text)
        .select("cutoff_quarter", "rxcui", "display_name", "profile_text", F.sha2(F.col("profile_text"), 256).alias("profile_sha256"))
    )


def distinct_profiles(stored: DataFrame) -> DataFrame:
    """Stored profiles with repeated copies of a ``(cutoff_quarter, rxcui)`` row removed."""
    return stored.dropDuplicates(KEY)


def sync_profiles(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh profiles of one cutoff upserted into the stored ones.

    Rows of other cutoffs stay as they are; fresh rows keep the stored embedding, its text
    hash and model when the same ``(cutoff, rxcui)`` was stored; stored rows of the fresh
    cutoff that are no longer fresh are dropped.  ``fresh`` must hold a single cutoff.
    """
    stored = distinct_profiles(stored).select(*STORED_COLUMNS)
    cutoffs = fresh.select("cutoff_quarter").distinct()
    others = stored.join(cutoffs, "cutoff_quarter", "left_anti")
    kept = stored.select(*KEY, "embedding", "embedded_sha", "model")
    upserted = fresh.select("cutoff_quarter", "rxcui", "display_name", "profile_text", "profile_sha256").join(
        kept, KEY, "left"
    )
    return others.unionByName(upserted.select(*STORED_COLUMNS))


def sync_counts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """``built`` (fresh profiles written) and ``removed`` (stored profiles of the cutoff that vanished)."""
    stored = distinct_profiles(stored)
    cutoffs = fresh.select("cutoff_quarter").distinct()
    removed = stored.join(cutoffs, "cutoff_quarter").join(fresh.select(*KEY), KEY, "left_anti")
    return fresh.agg(F.count(F.lit(1)).alias("built")).select(
        "built", removed.select(F.count(F.lit(1))).scalar().alias("removed")
    )


def needs_embedding(model: str) -> Column:
    """True when a stored vector is missing, stale for its text, or from another model."""
    return (
        F.col("embedding").isNull()
        | F.col("embedded_sha").isNull()
        | (F.col("embedded_sha") != F.col("profile_sha256"))
        | F.col("model").isNull()
        | (F.col("model") != F.lit(model))
    )


def refresh_embeddings(profiles: DataFrame, model: str = STUB_MODEL, embed=None) -> DataFrame:
    """Re-embed only the profiles that need it; the others keep their stored values.

    ``embed`` maps a text column to a vector column (default: the stub model).  Rows that
    are up to date never reach the embedder: the two sides are separate branches of one
    plan, so a re-run over the result embeds nothing.
    """
    embed = embed or (lambda text: stub_embedding(F.lit(model), text))
    base = distinct_profiles(profiles).withColumn("refreshed", needs_embedding(model))
    fresh = base.where("refreshed").withColumns(
        {"embedding": embed(F.col("profile_text")), "embedded_sha": F.col("profile_sha256"), "model": F.lit(model)}
    )
    same = base.where(~F.col("refreshed"))
    return same.unionByName(fresh)


def embed_profiles(profiles: DataFrame, model: str = STUB_MODEL) -> DataFrame:
    """Every distinct profile text embedded with ``model``'s stub vectors."""
    return distinct_profiles(profiles).select(*KEY, stub_embedding(F.lit(model), F.col("profile_text")).alias("embedding"))
