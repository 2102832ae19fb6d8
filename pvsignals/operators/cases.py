"""Case merge: resolve revised and deleted reports into one current version per case.

A *sighting* is one version of a case seen in one quarter.  The winner of a case is the
greatest sighting by, in order, era (2012q4 or later beats legacy), numeric version,
quarter, then report id in binary string order; an older version that arrives later
never wins.  A deletion names a case from any quarter.  A case is deleted when its last
deletion quarter D is on or after its last sighting quarter V; a later sighting revives
it.  V is the last quarter of *any* sighting, not the winner's.

Every step is an algebraic aggregate (``max``, ``count``) keyed by case, so Spark
combines map-side before the shuffle: a case that holds a huge share of the sightings
reaches the reducer as one partial row per map task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvsignals.functions.quarters import era_rank, label_of, quarter_key

STATUS_DELETED = "deleted"
STATUS_RESURRECTED = "resurrected"
STATUS_NEVER_SEEN = "never_seen"


def sightings(demo: DataFrame, *extra: str) -> DataFrame:
    """``(caseid, version_int, quarter, qkey, primaryid)`` and ``extra`` for every staged report row.

    ``version_int`` is the version read as a base-10 long (NULL as 0).  Under ANSI mode
    a version too long for a long fails the cast, and with it the merge, on purpose.
    """
    return demo.select(
        "caseid",
        F.coalesce(F.col("caseversion").cast("bigint"), F.lit(0).cast("bigint")).alias("version_int"),
        "quarter",
        quarter_key(F.col("quarter")).alias("qkey"),
        "primaryid",
        *extra,
    )


def version_history(sights: DataFrame) -> DataFrame:
    """One row per ``(caseid, version_int, quarter)`` with the greatest report id and its sighting count."""
    return sights.groupBy("caseid", "version_int", "quarter").agg(
        F.max("primaryid").alias("primaryid"),
        F.max("qkey").alias("qkey"),
        F.count(F.lit(1)).alias("sightings"),
    )


def case_state(versions: DataFrame) -> DataFrame:
    """Per case: the winning sighting, the last quarter seen and the bookkeeping counts."""
    winner = F.max(
        F.struct(
            era_rank(F.col("qkey")).alias("era_rank"),
            F.col("version_int"),
            F.col("qkey"),
            F.col("primaryid"),
            F.col("quarter"),
        )
    )
    return versions.groupBy("caseid").agg(
        winner.alias("w"),
        F.max("qkey").alias("last_seen_qkey"),
        F.count(F.lit(1)).alias("version_rows"),
        F.sum("sightings").alias("sightings"),
    )


def latest_versions(state: DataFrame) -> DataFrame:
    return state.select(
        "caseid",
        F.col("w.version_int").alias("version_int"),
        F.col("w.quarter").alias("quarter"),
        F.col("w.primaryid").alias("primaryid"),
    )


def deletion_state(deletions: DataFrame) -> DataFrame:
    """Per deleted case id: the key of its last deletion quarter."""
    return deletions.groupBy("caseid").agg(F.max(quarter_key(F.col("quarter"))).alias("deleted_qkey"))


def judged_cases(state: DataFrame, deleted: DataFrame) -> DataFrame:
    """Every seen or deleted case with its winner, V, D and deletion status (NULL if never deleted)."""
    both = state.join(deleted, "caseid", "full_outer")
    status = (
        F.when(F.col("deleted_qkey").isNull(), F.lit(None).cast("string"))
        .when(F.col("last_seen_qkey").isNull() & F.col("w").isNull(), STATUS_NEVER_SEEN)
        .when(F.col("deleted_qkey") >= F.col("last_seen_qkey"), STATUS_DELETED)
        .otherwise(STATUS_RESURRECTED)
    )
    return both.withColumn("status", status)


def judge_deletions(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("deleted_qkey").isNotNull()).select(
        "caseid",
        label_of(F.col("deleted_qkey")).alias("deleted_quarter"),
        label_of(F.col("last_seen_qkey")).alias("last_seen_quarter"),
        "status",
    )


def current_cases(judged: DataFrame) -> DataFrame:
    live = F.col("w").isNotNull() & (F.col("status").isNull() | (F.col("status") != STATUS_DELETED))
    return judged.filter(live).select(
        "caseid",
        F.col("w.version_int").alias("version_int"),
        F.col("w.quarter").alias("quarter"),
        F.col("w.primaryid").alias("primaryid"),
    )


def effective_deletions(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("status") == STATUS_DELETED).select(
        "caseid", label_of(F.col("deleted_qkey")).alias("quarter")
    )


def current_rows(current: DataFrame, staged: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of a staged child table that belong to a winning version, with the case id
    taken from the pointer (legacy child rows have none)."""
    ptr = current.select("quarter", "primaryid", "caseid")
    return staged.select("quarter", "primaryid", *cols).join(ptr, ["quarter", "primaryid"])


@dataclass
class CaseMerge:
    """The whole merge over one set of staged report rows and deletion lists, lazily."""

    demo: DataFrame
    deletions: DataFrame

    @cached_property
    def sightings(self) -> DataFrame:
        return sightings(self.demo)

    @cached_property
    def versions(self) -> DataFrame:
        return version_history(self.sightings)

    @cached_property
    def case_versions(self) -> DataFrame:
        return self.versions.select("caseid", "version_int", "quarter", "primaryid")

    @cached_property
    def state(self) -> DataFrame:
        return case_state(self.versions)

    @cached_property
    def judged(self) -> DataFrame:
        return judged_cases(self.state, deletion_state(self.deletions))

    @cached_property
    def latest(self) -> DataFrame:
        return latest_versions(self.state)

    @cached_property
    def current(self) -> DataFrame:
        return current_cases(self.judged)

    @cached_property
    def judgements(self) -> DataFrame:
        return judge_deletions(self.judged)

    @cached_property
    def effective_deletions(self) -> DataFrame:
        return effective_deletions(self.judged)

    def stats(self) -> DataFrame:
        """One row accounting for every sighting and deletion.

        Laws: duplicate + superseded + unique = sightings; current + deleted = unique.
        """
        per_case = self.judged.agg(
            F.coalesce(F.sum("sightings"), F.lit(0)).cast("bigint").alias("version_sightings"),
            F.coalesce(F.sum("version_rows"), F.lit(0)).cast("bigint").alias("version_rows"),
            F.count_if(F.col("w").isNotNull()).alias("unique_cases_seen"),
            F.count_if(F.col("w").isNotNull() & ~F.coalesce(F.col("status") == STATUS_DELETED, F.lit(False))).alias(
                "current_cases"
            ),
            F.count_if(F.col("status") == STATUS_DELETED).alias("deleted_cases"),
            F.count_if(F.col("status") == STATUS_RESURRECTED).alias("resurrected_cases"),
            F.count_if(F.col("status") == STATUS_NEVER_SEEN).alias("never_seen_deletions"),
        )
        quarters = (
            self.sightings.groupBy("quarter")
            .agg(F.max("qkey").alias("qkey"))
            .agg(F.array_sort(F.collect_list(F.struct("qkey", "quarter"))).alias("qs"))
            .select(F.transform("qs", lambda x: x["quarter"]).alias("staged_quarters"))
        )
        return per_case.select(
            "version_sightings",
            (F.col("version_sightings") - F.col("version_rows")).alias("duplicate_sightings"),
            (F.col("version_rows") - F.col("unique_cases_seen")).alias("superseded_sightings"),
            "unique_cases_seen",
            "current_cases",
            "deleted_cases",
            "resurrected_cases",
            "never_seen_deletions",
            quarters.scalar().alias("staged_quarters"),
        )

    def by_quarter(self) -> DataFrame:
        """Sightings, current cases and deletions per staged quarter."""
        seen = self.demo.groupBy("quarter").agg(F.count(F.lit(1)).alias("sightings"))
        cur = self.current.groupBy("quarter").agg(F.count(F.lit(1)).alias("current_cases"))
        dels = self.deletions.groupBy("quarter").agg(F.count(F.lit(1)).alias("deletions"))
        return (
            seen.join(cur, "quarter", "left")
            .join(dels, "quarter", "left")
            .select(
                "quarter",
                "sightings",
                F.coalesce("current_cases", F.lit(0)).cast("bigint").alias("current_cases"),
                F.coalesce("deletions", F.lit(0)).cast("bigint").alias("deletions"),
            )
        )
