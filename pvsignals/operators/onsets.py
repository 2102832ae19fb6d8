"""When each drug-reaction pair became a signal, from one pass over the history.

Scoring the cases as they stood at the end of a quarter needs the versions and deletions known
by then.  Instead of repeating the whole run for every quarter, the history of each case is cut
into spells: from one quarter until another, one version was the current one.  A spell adds its
drugs, reactions and pairs to the counts when it begins and takes them away when it ends.  The
changes per quarter, added up, give every count at every cutoff.

Cutoffs are the quarters in which anything was staged, so their number is bounded by the
calendar; the counts of a pair at all cutoffs fit in one short array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvsignals.functions.quarters import era_rank, label_of, quarter_key
from pvsignals.functions.stats import DECIMALS, ror
from pvsignals.operators.cases import sightings
from pvsignals.operators.signals import MIN_COUNT, SIGNAL_BOUND


def cutoffs(demo: DataFrame, deletions: DataFrame) -> list[int]:
    """The keys of all quarters with sightings or deletions, in order."""
    keys = demo.select("quarter").union(deletions.select("quarter")).distinct().select(quarter_key(F.col("quarter")).alias("q"))
    return sorted({r["q"] for r in keys.where("q IS NOT NULL").collect()})


def case_spells(demo: DataFrame, deletions: DataFrame) -> DataFrame:
    """``(caseid, since, until, quarter, primaryid)``: from ``since`` until before ``until`` the
    case was live and this report was its current version.  ``until`` is NULL for current cases.

    Winners and deletions follow the case merge.  Sightings are merged per quarter first, so a
    case reaches its window with one row per quarter at most.
    """
    seen = sightings(demo)
    best = F.struct(era_rank(F.col("qkey")).alias("era_rank"), "version_int", "qkey", "primaryid", "quarter")
    gone = deletions.select("caseid", quarter_key(F.col("quarter")).alias("qkey"), F.lit(True).alias("deleted"))
    events = (
        seen.select("caseid", "qkey", best.alias("w")).unionByName(gone, allowMissingColumns=True)
        .groupBy("caseid", "qkey").agg(F.max("w").alias("w"), F.max("deleted").alias("deleted"))
    )
    order = Window.partitionBy("caseid").orderBy("qkey")
    known = events.select(
        "caseid",
        "qkey",
        F.max("w").over(order).alias("w"),
        F.max(F.when(F.col("w").isNotNull(), F.col("qkey"))).over(order).alias("last_seen"),
        F.max(F.when(F.col("deleted"), F.col("qkey"))).over(order).alias("last_deleted"),
    )
    live = F.coalesce(F.col("last_deleted") < F.col("last_seen"), F.col("w").isNotNull())
    states = known.withColumn("state", F.when(live, F.struct("w.quarter", "w.primaryid")))
    changes = states.withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")))
    spells = changes.withColumn("until", F.lead("qkey").over(order)).where("state IS NOT NULL")
    return spells.select("caseid", F.col("qkey").alias("since"), "until", "state.quarter", "state.primaryid")


def running_counts(spells: DataFrame, keys: list[str], quarters: list[int], name: str) -> DataFrame:
    """For each key, the number of spells that cover each cutoff, as an array in their order."""
    ends = F.array(F.struct(F.col("spell.since").alias("q"), F.lit(1).alias("change")), F.struct(F.col("spell.until").alias("q"), F.lit(-1).alias("change")))
    changes = spells.select(*keys, F.explode(ends).alias("e")).where("e.q IS NOT NULL").groupBy(*keys, F.col("e.q").alias("q")).agg(F.sum("e.change").alias("change"))
    listed = changes.groupBy(*keys).agg(F.collect_list(F.struct("q", "change")).alias("changes"))
    at = F.transform(F.array(*map(F.lit, quarters)), lambda q: F.aggregate(
        "changes", F.lit(0).cast("long"), lambda n, c: n + F.when(c["q"] <= q, c["change"]).otherwise(F.lit(0).cast("long"))
    ))
    return listed.select(*keys, at.alias(name))


def signal_onsets(spells: DataFrame, spell_drugs: DataFrame, spell_reactions: DataFrame, quarters: list[int], min_count: int = MIN_COUNT) -> DataFrame:
    """One row per pair that is a signal at some cutoff: first and last one, their number, and the first values.

    ``spell`` is a struct of ``caseid, since, until`` in all three tables.  A pair is a signal
    with ``min_count`` cases and a lower ROR bound above 1.
    """
    pairs = running_counts(spell_drugs.join(spell_reactions, "spell"), ["rxcui", "pt"], quarters, "both")
    pairs = pairs.where(F.array_max("both") >= min_count)
    counted = pairs.join(running_counts(spell_drugs, ["rxcui"], quarters, "drug"), "rxcui").join(running_counts(spell_reactions, ["pt"], quarters, "reaction"), "pt")
    total = running_counts(spells, [], quarters, "total").scalar()

    def cells(i):
        a, drug, reaction = (F.get(c, i) for c in ("both", "drug", "reaction"))
        low = ror(a, drug - a, reaction - a, F.get("total", i) - drug - reaction + a)[1]
        return F.struct(F.get(F.array(*map(F.lit, quarters)), i).alias("q"), a.alias("a"), F.bround(low, DECIMALS).alias("low"))

    scored = counted.withColumn("total", total).withColumn("cells", F.transform(F.sequence(F.lit(0), F.lit(len(quarters) - 1)), cells))
    found = scored.select("rxcui", "pt", F.filter("cells", lambda c: (c["a"] >= min_count) & (c["low"] > SIGNAL_BOUND)).alias("at")).where(F.size("at") > 0)
    first, last = F.get("at", F.lit(0)), F.element_at("at", -1)
    return found.select(
        "rxcui",
        "pt",
        label_of(first["q"]).alias("first_quarter"),
        label_of(last["q"]).alias("last_quarter"),
        F.size("at").alias("signal_quarters"),
        first["a"].alias("first_a"),
        first["low"].alias("first_ror_ci_low"),
        (last["q"] == quarters[-1]).alias("is_current"),
    )
