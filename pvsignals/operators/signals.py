"""Contingency counts and disproportionality signals over current cases.

For drug ``r`` and reaction ``p`` over the N current cases: ``a`` counts cases with both,
``b`` cases with the drug but not the reaction, ``c`` the reaction but not the drug and
``d`` neither.  Everything is counted per case, never per row.

Pairs come from joining distinct ``(caseid, rxcui)`` to distinct ``(caseid, pt)`` on the
case, a sparse product that never forms the drug x reaction grid.  The pair count is
aggregated map-side, so a drug or reaction that appears in a large share of the cases
reaches each reducer as partial counts; a case with unusually many rows is split by
adaptive skew-join handling.  The threshold is applied before the margins are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvsignals.functions.quarters import label_of, quarter_key
from pvsignals.functions.stats import with_statistics
from pvsignals.operators.cases import current_rows, sightings
from pvsignals.operators.names import MATCHED, drug_row_ids

MIN_COUNT = 3
SIGNAL_BOUND = 1  # a pair is a signal if its lower ROR bound lies above
TOP_PER_DRUG = 20
TOP_OVERALL = 25
DISCLAIMER = (
    "Disproportionality scores flag drug-reaction pairs for review; they do not measure "
    "risk, establish causation or give medical advice."
)


def case_drug_rows(current: DataFrame, drugs: DataFrame, drug_map: DataFrame, *extra: str) -> DataFrame:
    """Drug rows of current cases with the case id from the pointer, the mapped ``rxcui`` and ``extra`` columns."""
    rows = current_rows(current, drugs, ["prod_ai", "drugname", *extra])
    return drug_row_ids(rows, drugs, drug_map)


def case_drugs(rows_with_ids: DataFrame) -> DataFrame:
    """Distinct ``(caseid, rxcui)``; rows that map to nothing are left out."""
    return rows_with_ids.where(F.col("rxcui").isNotNull()).select("caseid", "rxcui").distinct()


def case_drug_counts(rows_with_ids: DataFrame) -> DataFrame:
    """Drug rows of every ``(caseid, rxcui)``; those that map to nothing are counted under a NULL id."""
    return rows_with_ids.groupBy("caseid", "rxcui").agg(F.count(F.lit(1)).alias("rows"))


def case_drug_roles(rows_with_ids: DataFrame) -> DataFrame:
    """Distinct ``(caseid, rxcui)`` and whether a row names the drug as the primary suspect."""
    suspect = F.coalesce(F.bool_or(F.col("role_cod") == "PS"), F.lit(False)).alias("primary_suspect")
    return rows_with_ids.where(F.col("rxcui").isNotNull()).groupBy("caseid", "rxcui").agg(suspect)


def case_reactions(current: DataFrame, reactions: DataFrame) -> DataFrame:
    """Distinct ``(caseid, pt)`` with terms kept exactly as stored."""
    rows = current_rows(current, reactions.where(F.col("pt").isNotNull()), ["pt"])
    return rows.select("caseid", "pt").distinct()


def pair_counts(cdrugs: DataFrame, creactions: DataFrame) -> DataFrame:
    """``a`` for every observed ``(rxcui, pt)``."""
    return cdrugs.join(creactions, "caseid").groupBy("rxcui", "pt").agg(F.count(F.lit(1)).alias("a"))


def contingency(
    cdrugs: DataFrame, creactions: DataFrame, current: DataFrame, min_count: int = MIN_COUNT, pairs: DataFrame | None = None
) -> DataFrame:
    """2x2 cells per ``(rxcui, pt)`` with ``a >= min_count``; margins are taken before the filter."""
    n = case_totals(current)["n"]
    drug_tot = cdrugs.groupBy("rxcui").agg(F.count(F.lit(1)).alias("n_drug"))
    reac_tot = creactions.groupBy("pt").agg(F.count(F.lit(1)).alias("n_reac"))
    pairs = pair_counts(cdrugs, creactions) if pairs is None else pairs
    kept = pairs.where(F.col("a") >= min_count)
    cells = kept.join(drug_tot, "rxcui").join(reac_tot, "pt")
    b = F.col("n_drug") - F.col("a")
    c = F.col("n_reac") - F.col("a")
    return cells.select(
        "rxcui",
        "pt",
        F.col("a").cast("bigint").alias("a"),
        b.cast("bigint").alias("b"),
        c.cast("bigint").alias("c"),
        (n - F.col("a") - b - c).cast("bigint").alias("d"),
    )


def case_totals(current: DataFrame):
    """Scalar struct over the current cases: ``n`` (their number) and ``cutoff`` (their
    latest winning quarter, or ``none``).  One aggregate serves every use of either."""
    totals = current.select(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(label_of(F.max(quarter_key(F.col("quarter")))), F.lit("none")).alias("cutoff"),
        )
    )
    return totals.scalar()


def cutoff_quarter(current: DataFrame):
    """Scalar column: the latest winning quarter of the current cases, or ``none``."""
    return case_totals(current)["cutoff"]


def signal_stats(cells: DataFrame, current: DataFrame) -> DataFrame:
    scored = with_statistics(cells)
    return scored.select(
        cutoff_quarter(current).alias("cutoff_quarter"),
        "rxcui", "pt", "a", "b", "c", "d",
        "prr", "prr_ci_low", "prr_ci_high", "ror", "ror_ci_low", "ror_ci_high", "chi_square",
    )


def top_signals_per_drug(stats: DataFrame, n: int = TOP_PER_DRUG) -> DataFrame:
    """Each drug's ``n`` reactions by ``ror_ci_low`` descending (NULLs last), then ``pt``."""
    w = Window.partitionBy("rxcui").orderBy(F.desc_nulls_last("ror_ci_low"), F.asc("pt"))
    ranked = stats.select("rxcui", "pt", "a", "ror_ci_low", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= n).select("rxcui", "rank", "pt", "a", "ror_ci_low")


def top_signals(stats: DataFrame, n: int = TOP_OVERALL) -> DataFrame:
    """The ``n`` strongest pairs overall by rounded ``ror_ci_low``, then ``rxcui``, ``pt``."""
    order = [F.desc("ror_ci_low"), F.asc("rxcui"), F.asc("pt")]
    top = stats.where(F.col("ror_ci_low").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "rxcui", "pt", "a", "ror", "ror_ci_low"
    )


CASE_DETAILS = ("event_dt", "age", "age_cod", "sex", "occr_country")


def case_series(top: DataFrame, roles: DataFrame, creactions: DataFrame, current: DataFrame, demo: DataFrame) -> DataFrame:
    """Every current case behind the top signals, with what a reviewer looks at first.

    One row per signal of ``top`` and case that has its drug and its reaction.
    ``roles`` are the ``case_drug_roles``: ``primary_suspect`` tells whether the case names the drug as such.  ``other_drugs`` counts
    the case's further drug ids.  Patient details come from the case's winning sighting; where
    repeated sightings differ, each takes its smallest value.  Cases meet their reactions
    before the signals are joined, so a frequent drug is never multiplied by its signals.
    """
    per_case = roles.groupBy("caseid").agg((F.count(F.lit(1)) - 1).alias("other_drugs"))
    version = sightings(demo.withColumn("row", F.struct(*CASE_DETAILS)), "row")
    won = version.join(current, ["caseid", "version_int", "quarter", "primaryid"])
    details = won.groupBy("caseid", "quarter", "primaryid").agg(*[F.min(f"row.{c}").alias(c) for c in CASE_DETAILS])
    signals = top.select("rxcui", F.col("rank").alias("signal_rank"), "pt")
    return (
        roles.join(creactions, "caseid").join(signals, ["rxcui", "pt"])
        .join(per_case, "caseid").join(details, "caseid")
        .select("rxcui", "signal_rank", "pt", "caseid", "quarter", "primaryid", "primary_suspect", "other_drugs", *CASE_DETAILS)
    )


def case_outcomes(current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Distinct ``(caseid, outc_cod)`` of the current cases."""
    rows = current_rows(current, outcomes.where(F.col("outc_cod").isNotNull()), ["outc_cod"])
    return rows.select("caseid", "outc_cod").distinct()


def outcome_shares(cdrugs: DataFrame, coutcomes: DataFrame) -> DataFrame:
    """How many of each drug's cases report each outcome; cases without any outcome count as the drug's, too."""
    totals = cdrugs.groupBy("rxcui").agg(F.count(F.lit(1)).alias("drug_cases"))
    both = cdrugs.join(coutcomes, "caseid").groupBy("rxcui", "outc_cod").agg(F.count(F.lit(1)).alias("cases"))
    return both.join(totals, "rxcui").select("rxcui", "outc_cod", "cases", "drug_cases", (F.col("cases") / F.col("drug_cases")).alias("share"))


def matched_names(drug_map: DataFrame) -> DataFrame:
    """The smallest matched name key of every drug id of the map."""
    return drug_map.where(F.col("status") == MATCHED).groupBy("rxcui").agg(F.min("name_key").alias("display_name"))


def display_names(stats: DataFrame, drug_map: DataFrame) -> DataFrame:
    """Per drug of the stats: its smallest matched name key, else its id as text."""
    names = matched_names(drug_map)
    ids = stats.select("rxcui").distinct()
    return ids.join(names, "rxcui", "left").select(
        "rxcui", F.coalesce("display_name", F.col("rxcui").cast("string")).alias("display_name")
    )


def signal_summary(
    current: DataFrame,
    unmapped: DataFrame,
    cdrugs: DataFrame,
    creactions: DataFrame,
    min_count: int = MIN_COUNT,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """One row accounting for the run: cases, pairs, threshold and excluded drug rows.

    ``unmapped`` is a one-row frame whose ``unmapped`` column counts the drug rows of
    current cases that map to no drug id.
    """
    pairs = pair_counts(cdrugs, creactions) if pairs is None else pairs
    observed = pairs.agg(
        F.count(F.lit(1)).alias("observed_pairs"),
        F.count_if(F.col("a") >= min_count).alias("qualifying_pairs"),
    )
    return observed.select(
        case_totals(current)["n"].alias("total_cases"),
        cdrugs.select(F.count_distinct("caseid")).scalar().alias("cases_with_mapped_drug"),
        creactions.select(F.count_distinct("caseid")).scalar().alias("cases_with_reaction"),
        "observed_pairs",
        "qualifying_pairs",
        (F.col("observed_pairs") - F.col("qualifying_pairs")).alias("below_threshold_pairs"),
        unmapped.select("unmapped").scalar().alias("unmapped_drug_rows_excluded"),
        F.col("qualifying_pairs").alias("signal_rows_written"),
        F.lit(min_count).cast("int").alias("min_count"),
        cutoff_quarter(current).alias("cutoff_quarter"),
        F.lit(DISCLAIMER).alias("disclaimer"),
    )
