"""Drug-name mapping: clean raw names into keys, resolve new keys against a vocabulary,
and extend the cached drug map without touching earlier answers.

A cached ``no_match`` is an answer and is never retried; only absent keys are pending.
Raw names are grouped before any lookup, so a name that fills a tenth of all drug rows
costs one lookup row, not a tenth of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvsignals.functions.names import candidates, clean_name, name_key

MATCHED = "matched"
NO_MATCH = "no_match"
VIA_EXACT = "exact"
VIA_SALT = "salt_stripped"
BATCH_SIZE = 200
FREQUENT_PAIRS = 1_000  # name pairs sent to every task


def clean_drug_names(drugs: DataFrame) -> DataFrame:
    """One row per distinct non-null raw ``drugname`` with its key (NULL when empty)."""
    raw = drugs.select("drugname").where(F.col("drugname").isNotNull()).distinct()
    return raw.select("drugname", name_key(F.col("drugname")).alias("name_key"))


def distinct_name_keys(drugs: DataFrame) -> DataFrame:
    """Distinct non-empty keys from ingredient and drug-name fields together."""
    raw = (
        drugs.select(F.explode(F.array("prod_ai", "drugname")).alias("raw"))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    return raw.select(name_key(F.col("raw")).alias("name_key")).where(F.col("name_key").isNotNull()).distinct()


def name_candidates(keys: DataFrame) -> DataFrame:
    return keys.select("name_key", candidates(F.col("name_key")).alias("candidates"))


def pending_name_keys(keys: DataFrame, drug_map: DataFrame) -> DataFrame:
    """Keys with no cached answer; a cached miss counts as an answer."""
    return keys.join(drug_map.select("name_key"), "name_key", "left_anti")


def pending_name_batch(pending: DataFrame, limit: int = BATCH_SIZE) -> DataFrame:
    """The first ``limit`` pending keys in binary order; the rest stay pending."""
    first = pending.orderBy("name_key").limit(limit)
    return first.select(F.row_number().over(Window.orderBy("name_key")).alias("position"), "name_key")


def vocabulary_index(vocabulary: DataFrame) -> DataFrame:
    """One row per vocabulary name with its smallest id; names compare as stored."""
    return vocabulary.groupBy("name").agg(F.min("rxcui").alias("rxcui"))


def _no_key(*spread: str) -> Column:
    """A key that no name has, in place of a missing one; missing keys would all meet in one task."""
    return F.concat(F.lit("\0"), F.xxhash64(*spread).cast("string"))


def resolve_names(keys: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Exact match on the key, then on its salt-stripped form, else ``no_match``."""
    vocab = vocabulary_index(vocabulary)
    stripped = F.coalesce(F.get(F.col("candidates"), 1), _no_key("name_key"))
    cand = name_candidates(keys).select("name_key", stripped.alias("stripped"))
    exact = vocab.select(F.col("name").alias("name_key"), F.col("rxcui").alias("exact_rxcui"))
    salt = vocab.select(F.col("name").alias("stripped"), F.col("rxcui").alias("salt_rxcui"))
    joined = cand.join(exact, "name_key", "left").join(salt, "stripped", "left")
    rxcui = F.coalesce("exact_rxcui", "salt_rxcui")
    return joined.select(
        "name_key",
        rxcui.alias("rxcui"),
        F.when(rxcui.isNotNull(), MATCHED).otherwise(NO_MATCH).alias("status"),
        F.when(F.col("exact_rxcui").isNotNull(), VIA_EXACT)
        .when(F.col("salt_rxcui").isNotNull(), VIA_SALT)
        .alias("matched_via"),
    )


def extend_drug_map(drug_map: DataFrame, resolved: DataFrame) -> DataFrame:
    """Cached answers unchanged, plus answers for keys not cached yet."""
    cols = ["name_key", "rxcui", "status", "matched_via"]
    new = resolved.select(*cols).join(drug_map.select("name_key"), "name_key", "left_anti")
    return drug_map.select(*cols).unionByName(new)


def name_pairs(drugs: DataFrame) -> DataFrame:
    """Drug rows grouped by their raw ``(prod_ai, drugname)`` pair, with the row count."""
    return drugs.groupBy("prod_ai", "drugname").agg(F.count(F.lit(1)).alias("rows"))


def map_pairs(pairs: DataFrame, drug_map: DataFrame) -> DataFrame:
    """Add ``rxcui_ai`` and ``rxcui_dn``: the matched ids of the cleaned ingredient and name,
    and ``rxcui``: the ingredient's id if matched, else the name's."""
    matched = drug_map.where(F.col("status") == MATCHED).select("name_key", "rxcui")
    ai = matched.select(F.col("name_key").alias("key_ai"), F.col("rxcui").alias("rxcui_ai"))
    dn = matched.select(F.col("name_key").alias("key_dn"), F.col("rxcui").alias("rxcui_dn"))
    keys = {"key_ai": name_key(F.col("prod_ai")), "key_dn": name_key(F.col("drugname"))}
    keyed = pairs.withColumns({name: F.coalesce(key, _no_key("prod_ai", "drugname")) for name, key in keys.items()})
    out = keyed.join(ai, "key_ai", "left").join(dn, "key_dn", "left")
    return out.withColumn("rxcui", F.coalesce("rxcui_ai", "rxcui_dn"))


def mapping_coverage(drugs: DataFrame, drug_map: DataFrame, keys: DataFrame) -> DataFrame:
    """Row-weighted share of drug rows that map to an id, over all rows, repeats included."""
    mapped = map_pairs(name_pairs(drugs), drug_map)
    totals = mapped.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_drug_rows"),
        F.coalesce(F.sum(F.when(F.col("rxcui").isNotNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("mapped_rows"),
        F.coalesce(F.sum(F.when(F.col("rxcui_ai").isNotNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("mapped_via_prod_ai"),
        F.coalesce(
            F.sum(F.when(F.col("rxcui_ai").isNull() & F.col("rxcui_dn").isNotNull(), F.col("rows"))), F.lit(0)
        ).cast("bigint").alias("mapped_via_drugname"),
    )
    rate = F.when(F.col("total_drug_rows") > 0, F.col("mapped_rows") / F.col("total_drug_rows")).otherwise(F.lit(0.0))
    return totals.select(
        "total_drug_rows",
        "mapped_rows",
        "mapped_via_prod_ai",
        "mapped_via_drugname",
        F.bround(rate, 4).alias("mapped_rate"),
        (rate >= 0.8).alias("meets_80pct_target"),
        keys.select(F.count(F.lit(1))).scalar().alias("distinct_keys"),
        drug_map.where(F.col("status") == NO_MATCH).select(F.count(F.lit(1))).scalar().alias("no_match_keys"),
    )


def top_unmapped_names(drugs: DataFrame, drug_map: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most frequent raw names that map to no id, by rows then name."""
    mapped = map_pairs(name_pairs(drugs), drug_map)
    counts = mapped.where(F.col("rxcui").isNull()).groupBy("drugname").agg(F.sum("rows").cast("bigint").alias("rows"))
    top = counts.orderBy(F.desc("rows"), "drugname").limit(n)
    w = Window.orderBy(F.desc("rows"), "drugname")
    return top.select(F.row_number().over(w).alias("rank"), "drugname", "rows")


def drug_row_ids(drug_rows: DataFrame, drugs: DataFrame, drug_map: DataFrame) -> DataFrame:
    """Add ``rxcui`` to drug rows through their name pair; rows that map to nothing get NULL.

    ``drugs`` is the staged table that the rows come from: counting its pairs takes one narrow
    scan, while ``drug_rows`` may be costly to compute twice.

    The most frequent pairs, which may hold a large share of all rows, are looked up in every
    task.  The other rows meet their pair in a join; rows that have their answer take part with
    a key that no pair has, which spreads them evenly.
    """
    ids = map_pairs(name_pairs(drugs), drug_map)
    frequent = ids.orderBy(F.desc("rows"), "prod_ai", "drugname").limit(FREQUENT_PAIRS)
    frequent = frequent.select(_pair_key().alias("pair"), F.struct("rxcui").alias("known"))
    keyed = drug_rows.withColumn("pair", _pair_key()).join(F.broadcast(frequent), "pair", "left")
    keyed = keyed.withColumn("pair", F.when(F.col("known").isNull(), F.col("pair")).otherwise(_no_key("quarter", "primaryid")))
    rest = keyed.join(ids.select(_pair_key().alias("pair"), F.col("rxcui").alias("found")), "pair", "left")
    return rest.select(*drug_rows.columns, F.coalesce("known.rxcui", "found").alias("rxcui"))


def _pair_key() -> Column:
    """A name pair as one text, with missing and empty names apart."""
    marked = [F.coalesce(F.concat(F.lit("="), c), F.lit("-")) for c in ("prod_ai", "drugname")]
    return F.concat_ws("\0", *marked)
