"""The quarterly update: stage newly landed archives, score again, and report what changed.

Everything below ``root`` outlives the run.  Archives are staged once, by their name and the hash
of their bytes; the drug map keeps every answer; each run publishes its tables in a folder of its
own and adds its lineage.  A repeated run stages nothing and looks up no name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsignals.operators.cases import CaseMerge
from pvsignals.operators.landed import LandedLoad
from pvsignals.operators.signals import SIGNAL_BOUND
from pvsignals.plans.load import signal_job
from pvsignals.plans.signals import SignalRun
from pvsignals.plans.tables import new_run_dir, read_table
from pvsignals.sinks import deliveries
from pvsignals.sinks.parquet import write_new
from pvsignals.sources.layouts import TABLES, staging_columns

HISTORY = {
    "demo": ("demo_history", ["quarter", "primaryid", "caseid", "caseversion"]),
    "drug": ("drug_history", ["quarter", "primaryid", "prod_ai", "drugname"]),
    "reac": ("reac_history", ["quarter", "primaryid", "pt"]),
    "deleted_cases": ("deleted_history", ["quarter", "caseid"]),
}


def stage_archives(spark: SparkSession, landed: DataFrame, layouts: DataFrame, root: str) -> int:
    """Stage the archives that ``root`` doesn't hold yet with these bytes, and return their number."""
    hashed = landed.withColumn("input_sha256", F.sha2("content", 256))
    held = deliveries.last_commits(spark, root)
    new = hashed.join(F.broadcast(held.select("archive", "input_sha256")), ["archive", "input_sha256"], "left_anti")
    fresh = new.select("archive").collect()  # one row per landed archive
    if not fresh:
        return 0
    attempt = deliveries.new_attempt(root)
    load = LandedLoad(spark, new, layouts, attempt)
    load.write()
    number = held.agg(F.coalesce(F.max("number"), F.lit(-1))).first()[0] + 1
    deliveries.commit(spark.read.parquet(f"{attempt}/runs"), root, number, attempt)
    return len(fresh)


def staged_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Staged rows of a table from all archives."""
    names = staging_columns(table) if table in TABLES else ["caseid"]
    return deliveries.committed(spark, root, f"stg_{table}", ", ".join(f"{c} string" for c in ("archive", *names, "quarter")))


def changed_signals(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Pairs that are a signal in one of two runs only, with the counts and bounds of both.

    Each run has its ``signal_stats`` and the ``pair_counts`` of all observed pairs.
    """
    pair = ["rxcui", "pt"]

    def scored(run: dict[str, DataFrame], side: str) -> DataFrame:
        bounds = run["signal_stats"].select(*pair, F.col("ror_ci_low").alias(f"ror_ci_low_{side}"))
        return run["pair_counts"].select(*pair, F.col("a").alias(f"a_{side}")).join(bounds, pair, "left")

    both = scored(before, "before").join(scored(after, "after"), pair, "full_outer")
    was, is_now = (F.coalesce(F.col(f"ror_ci_low_{side}") > SIGNAL_BOUND, F.lit(False)) for side in ("before", "after"))
    return both.where(was != is_now).select(
        *pair,
        F.when(is_now, "new").otherwise("lapsed").alias("change"),
        *[F.coalesce(f"a_{side}", F.lit(0)).alias(f"a_{side}") for side in ("before", "after")],
        "ror_ci_low_before",
        "ror_ci_low_after",
    )


def update_signals(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Stage new archives below ``root``, score all cases, and return the pairs that changed against the history alone."""
    stage_archives(spark, read_table(spark, tables_dir, "landed_archives"), read_table(spark, tables_dir, "archive_layouts"), root)
    history = {t: read_table(spark, tables_dir, name).select(*columns) for t, (name, columns) in HISTORY.items()}
    whole = {t: rows.unionByName(staged_rows(spark, root, t).select(*rows.columns)) for t, rows in history.items()}
    run = f"{root}/published/{uuid.uuid4().hex}"
    after = signal_job(
        spark, whole["demo"], whole["deleted_cases"], whole["drug"], whole["reac"],
        read_table(spark, tables_dir, "drug_map_cache"), read_table(spark, tables_dir, "name_vocabulary"), run, f"{root}/drug_map",
    )
    current = write_new(CaseMerge(history["demo"], history["deleted_cases"]).current, f"{run}/before/cases")
    earlier = SignalRun(current, history["drug"], history["reac"], after["drug_map"]).materialized(f"{run}/before", write_current=False)
    changes = changed_signals({"signal_stats": earlier.stats, "pair_counts": earlier.pairs}, after)
    return write_new(changes, f"{run}/signal_alerts")


def signal_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which drug-reaction pairs became signals, or stopped being one, with the landed archives."""
    return update_signals(spark, tables_dir, new_run_dir(spark, "alerts"))
