"""End-to-end jobs: load archives into staging, merge cases, map names, score signals.

Each job writes its outputs under a fresh folder of the session's shared work root
(``spark.checkpoint.dir``) and returns what it wrote, read back.  A bad quarter is
reported with its status and loads nothing; the other quarters finish.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsignals.operators import names as N
from pvsignals.operators import quality as Q
from pvsignals.operators import signals as S
from pvsignals.operators.cases import CaseMerge
from pvsignals.operators.landed import LandedLoad
from pvsignals.operators.staging import ArchiveLoad, replace_quarters
from pvsignals.plans.signals import SignalRun
from pvsignals.plans.tables import new_run_dir, read_table
from pvsignals.sinks.parquet import CODE_VERSION, config_hash, lineage, one_row_stats, write_new
from pvsignals.sources.layouts import staging_columns

HISTORY = {"demo": "demo_history", "drug": "drug_history", "reac": "reac_history"}
STAGED_TABLES = ("demo", "drug", "reac", "outc", "rpsr", "ther", "indi")


def archive_load(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> ArchiveLoad:
    listing = read_table(spark, tables_dir, "archive_members")
    lines = read_table(spark, tables_dir, "report_lines").select("quarter", "member", "line_no", "line")
    return ArchiveLoad(spark, listing, lines, work_dir or new_run_dir(spark, "load"))


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter and table: status, rows loaded, quarantined, orphans and blank lines,
    with quarter totals (``table_name`` NULL) and deletion-list counts."""
    return archive_load(spark, tables_dir).report


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-letter table of rejected lines and rows with reasons, locator and payload."""
    return archive_load(spark, tables_dir).quarantine


def write_load(load: ArchiveLoad, root: str) -> dict[str, str]:
    """Write staging (per table, partitioned by quarter), deletions, quarantine and report."""
    paths = {}
    for t in STAGED_TABLES:
        paths[t] = f"{root}/stg_{t}"
        write_new(load.staged(t), paths[t], "quarter")
    paths["deleted"] = f"{root}/stg_deleted_cases"
    write_new(load.deletions, paths["deleted"], "quarter")
    paths["quarantine"] = f"{root}/quarantine"
    write_new(load.quarantine, paths["quarantine"], "quarter")
    paths["report"] = f"{root}/load_report"
    report = write_new(load.report, paths["report"])
    # The same counters as one JSON document per quarter and table, for people and tools.
    paths["report_json"] = f"{root}/load_report_json"
    report.orderBy("quarter", F.col("table_name").asc_nulls_first()).coalesce(1).write.mode("errorifexists").json(
        paths["report_json"]
    )
    paths["runs"] = f"{root}/runs"
    write_new(load_lineage(report), paths["runs"])
    return paths


def load_lineage(report: DataFrame) -> DataFrame:
    """One lineage row per loaded or failed quarter, from the report's quarter totals."""
    return report.where(F.col("table_name").isNull()).select(
        F.lit("load").alias("kind"), "quarter", F.current_timestamp().alias("started_at"),
        F.current_timestamp().alias("finished_at"), F.lit(CODE_VERSION).alias("code_version"),
        F.lit(config_hash({"kind": "load"})).alias("config_hash"),
        F.to_json(F.struct("status", "rows_loaded", "rows_quarantined", "join_orphans", "blank_lines",
                           "deleted_ids_listed", "deleted_ids_rejected")).alias("stats"),
    )


def load_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed archive into staging, quarantine and a report; returns the report as written."""
    root = new_run_dir(spark, "load")
    paths = write_load(archive_load(spark, tables_dir, root), root)
    return spark.read.parquet(paths["report"])


def load_landed_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed zip archives into staging and quarantine; returns a status and line counts
    per archive and table.  A bad archive or file never stops the rest."""
    landed, layouts = (read_table(spark, tables_dir, name) for name in ("landed_archives", "archive_layouts"))
    return LandedLoad(spark, landed, layouts, new_run_dir(spark, "landed")).write()


def drug_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From landed zips to an answer: how often each drug's current cases report each outcome."""
    landed, layouts, known, vocabulary = (
        read_table(spark, tables_dir, name) for name in ("landed_archives", "archive_layouts", "drug_map_cache", "name_vocabulary")
    )
    root = new_run_dir(spark, "outcomes")
    load = LandedLoad(spark, landed, layouts, root)
    demo, drugs, outcomes = (write_new(load.staged(t), f"{root}/stg_{t}", "quarter") for t in ("demo", "drug", "outc"))
    current = write_new(CaseMerge(demo, load.deletions).current, f"{root}/current_cases")
    names = map_names(spark, N.distinct_name_keys(drugs), known, vocabulary, f"{root}/drug_map")
    cdrugs = write_new(S.case_drugs(S.case_drug_rows(current, drugs, names)), f"{root}/case_drugs")
    return S.outcome_shares(cdrugs, S.case_outcomes(current, outcomes))


def _history(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A staged history table under the staging schema (columns it lacks are NULL)."""
    cols = ["quarter", *staging_columns(table)]
    if table in HISTORY:
        df = read_table(spark, tables_dir, HISTORY[table])
        return df.select(*[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in cols])
    return None


def staged_snapshot(spark: SparkSession, tables_dir: str, load: ArchiveLoad, root: str) -> dict[str, DataFrame]:
    """Staging after the load: each history table with the loaded quarters replaced,
    written as a new snapshot and read back."""
    out = {}
    quarters = load.loaded_quarters
    for t in STAGED_TABLES:
        existing = _history(spark, tables_dir, t)
        loaded = load.staged(t)
        table = loaded if existing is None else replace_quarters(existing, loaded, quarters)
        out[t] = write_new(table, f"{root}/stg_{t}", "quarter")
    certify_staged_demo(out["demo"])
    deleted = replace_quarters(read_table(spark, tables_dir, "deleted_history").select("quarter", "caseid"),
                               load.deletions, quarters)
    out["deleted"] = write_new(deleted, f"{root}/stg_deleted_cases", "quarter")
    return out


def stage_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows per table and quarter after replacing the loaded quarters in the history."""
    root = new_run_dir(spark, "staging")
    staged = staged_snapshot(spark, tables_dir, archive_load(spark, tables_dir, root), root)
    counts = [df.groupBy("quarter").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(t))
              for t, df in staged.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", "quarter", "rows")


def signal_job(spark: SparkSession, demo: DataFrame, deleted: DataFrame, drugs: DataFrame, reactions: DataFrame,
               drug_map: DataFrame, vocabulary: DataFrame, root: str, map_path: str | None = None) -> dict[str, DataFrame]:
    """Merge cases, extend the drug map, score every qualifying pair and publish each table.

    Published tables are whole replacements in new folders; the drug map only grows, and
    outlives the run if ``map_path`` names a folder to keep it in.  The
    merge and the map are read back from disk before scoring, which cuts the lineage and
    lets the scoring reuse them instead of recomputing.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    merge = CaseMerge(demo.select("quarter", "primaryid", "caseid", "caseversion"), deleted)
    merge.judged = write_new(merge.judged, f"{root}/judged_cases")
    case_versions = write_new(merge.case_versions, f"{root}/case_versions")
    current = write_new(merge.current, f"{root}/current_cases")
    merge_stats = write_new(merge.stats(), f"{root}/merge_stats")

    write_new(merge.effective_deletions, f"{root}/effective_deletions")

    keys = N.distinct_name_keys(drugs)
    dmap = map_names(spark, keys, drug_map, vocabulary, map_path or f"{root}/drug_map")
    coverage = write_new(N.mapping_coverage(drugs, dmap, keys), f"{root}/mapping_coverage")

    run = SignalRun(current, drugs.select("quarter", "primaryid", "prod_ai", "drugname"),
                    reactions.select("quarter", "primaryid", "pt"), dmap).materialized(f"{root}/gather", write_current=False)
    stats = write_new(run.stats, f"{root}/signal_stats")
    summary = write_new(run.summary(), f"{root}/signal_summary")
    runs = (
        lineage(spark, "merge", started, one_row_stats(merge_stats))
        .unionByName(lineage(spark, "map", started, one_row_stats(coverage)))
        .unionByName(lineage(spark, "signals", started, one_row_stats(summary)))
    )
    runs = write_new(runs, f"{root}/runs")
    return {"case_versions": case_versions, "current_cases": current, "drug_map": dmap, "signal_stats": stats, "pair_counts": run.pairs,
            "signal_summary": summary, "runs": runs}


def map_names(spark: SparkSession, keys: DataFrame, cached: DataFrame, vocabulary: DataFrame, map_path: str) -> DataFrame:
    """The drug map at ``map_path``, extended by answers for the keys it lacks.

    The map starts from the ``cached`` answers and outlives the run, which only appends.  Of
    several answers for a key, as after two runs at once, the first one stays valid.
    """
    columns = ["name_key", "rxcui", "status", "matched_via"]

    def append(answers: DataFrame) -> None:
        answers.select(*columns, F.lit(time.time_ns()).alias("added")).write.mode("append").parquet(map_path)

    def known() -> DataFrame:
        first = F.min(F.struct("added", *columns[1:])).alias("a")
        return spark.read.parquet(map_path).groupBy("name_key").agg(first).select("name_key", *[f"a.{c}" for c in columns[1:]])

    try:
        known()
    except AnalysisException:  # no map written yet
        append(cached)
    pending = write_new(N.pending_name_keys(keys, known()), new_run_dir(spark, "pending-names"))
    if not pending.isEmpty():
        append(N.resolve_names(pending, vocabulary))
    return known()


def compute_signals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all current cases end to end from the staged history and publish the signal table."""
    out = signal_job(
        spark,
        read_table(spark, tables_dir, "demo_history"),
        read_table(spark, tables_dir, "deleted_history"),
        read_table(spark, tables_dir, "drug_history"),
        read_table(spark, tables_dir, "reac_history"),
        read_table(spark, tables_dir, "drug_map_cache"),
        read_table(spark, tables_dir, "name_vocabulary"),
        new_run_dir(spark, "signals"),
    )
    return out["signal_stats"]


def backfill(spark: SparkSession, tables_dir: str, load: ArchiveLoad, root: str) -> DataFrame:
    """Load many quarters at once, stage them over the history, then merge, map and score.

    Returns the lineage rows: one per archive quarter with its load status and counters,
    then one each for the merge, the mapping and the signal run.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    staged = staged_snapshot(spark, tables_dir, load, f"{root}/staging")
    report = write_new(load.report, f"{root}/load_report")
    write_new(load.quarantine, f"{root}/quarantine", "quarter")
    per_quarter = load_lineage(report).withColumn("started_at", F.lit(started).cast("timestamp"))
    out = signal_job(
        spark, staged["demo"], staged["deleted"], staged["drug"], staged["reac"],
        read_table(spark, tables_dir, "drug_map_cache"), read_table(spark, tables_dir, "name_vocabulary"),
        f"{root}/published",
    )
    return per_quarter.unionByName(out["runs"])


def backfill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed quarter, merge, map and score in one run; returns its lineage rows."""
    root = new_run_dir(spark, "backfill")
    return backfill(spark, tables_dir, archive_load(spark, tables_dir, root), root)


def certify_staged_demo(demo: DataFrame) -> None:
    """Fail when the staged report table drifts from the staging layout."""
    Q.assert_certified(Q.certify(demo, ["quarter", *staging_columns("demo")], {"quarter", "primaryid", "caseid"}))
