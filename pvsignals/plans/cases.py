"""Case-merge jobs over staged report rows (``demo_history``) and deletion lists (``deleted_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvsignals.operators.cases import CaseMerge
from pvsignals.plans.tables import read_table


def case_merge(spark: SparkSession, tables_dir: str) -> CaseMerge:
    demo = read_table(spark, tables_dir, "demo_history").select("quarter", "primaryid", "caseid", "caseversion")
    return CaseMerge(demo, read_table(spark, tables_dir, "deleted_history"))


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per case, version and quarter with the greatest report id."""
    return case_merge(spark, tables_dir).case_versions


def latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning sighting of every case, deleted ones included."""
    return case_merge(spark, tables_dir).latest


def judge_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case on a deletion list as deleted, resurrected or never seen."""
    return case_merge(spark, tables_dir).judgements


def current_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current version per live case."""
    return case_merge(spark, tables_dir).current


def effective_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases a deletion removes, with the quarter of their last deletion."""
    return case_merge(spark, tables_dir).effective_deletions


def merge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row accounting for every sighting and deletion of the merge."""
    return case_merge(spark, tables_dir).stats()


def cases_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cases, sightings and deletions per staged quarter."""
    return case_merge(spark, tables_dir).by_quarter()


# Reference SQL (DuckDB) for the merge, over views named after the tables.
_SIGHTINGS = """
WITH s AS (
  SELECT caseid, COALESCE(CAST(caseversion AS BIGINT), 0) AS version_int, quarter, primaryid,
         CAST(substr(trim(quarter), 1, 4) AS INTEGER) * 10 + CAST(substr(trim(quarter), 6, 1) AS INTEGER) AS qkey
  FROM demo_history
),
d AS (
  SELECT caseid, MAX(CAST(substr(trim(quarter), 1, 4) AS INTEGER) * 10 + CAST(substr(trim(quarter), 6, 1) AS INTEGER)) AS dq
  FROM deleted_history GROUP BY caseid
),
v AS (SELECT caseid, MAX(qkey) AS vq FROM s GROUP BY caseid),
w AS (
  SELECT caseid, version_int, quarter, primaryid FROM (
    SELECT *, row_number() OVER (PARTITION BY caseid ORDER BY CASE WHEN qkey >= 20124 THEN 1 ELSE 0 END DESC,
           version_int DESC, qkey DESC, primaryid DESC, quarter DESC) AS rn FROM s) WHERE rn = 1
),
j AS (
  SELECT d.caseid, d.dq, v.vq,
         CASE WHEN v.vq IS NULL THEN 'never_seen' WHEN d.dq >= v.vq THEN 'deleted' ELSE 'resurrected' END AS status
  FROM d LEFT JOIN v USING (caseid)
),
cur AS (SELECT w.* FROM w WHERE caseid NOT IN (SELECT caseid FROM j WHERE status = 'deleted'))
"""

VERSION_HISTORY_SQL = _SIGHTINGS + """
SELECT caseid, version_int, quarter, MAX(primaryid) AS primaryid FROM s GROUP BY caseid, version_int, quarter
"""

LATEST_VERSIONS_SQL = _SIGHTINGS + "SELECT * FROM w"

JUDGE_DELETIONS_SQL = _SIGHTINGS + """
SELECT caseid, CAST(dq // 10 AS VARCHAR) || 'q' || CAST(dq % 10 AS VARCHAR) AS deleted_quarter,
       CASE WHEN vq IS NULL THEN NULL ELSE CAST(vq // 10 AS VARCHAR) || 'q' || CAST(vq % 10 AS VARCHAR) END AS last_seen_quarter,
       status
FROM j
"""

CURRENT_CASES_SQL = _SIGHTINGS + "SELECT * FROM cur"

EFFECTIVE_DELETIONS_SQL = _SIGHTINGS + """
SELECT caseid, CAST(dq // 10 AS VARCHAR) || 'q' || CAST(dq % 10 AS VARCHAR) AS quarter FROM j WHERE status = 'deleted'
"""

MERGE_STATS_SQL = _SIGHTINGS + """,
vh AS (SELECT DISTINCT caseid, version_int, quarter FROM s)
SELECT (SELECT COUNT(*) FROM s) AS version_sightings,
       (SELECT COUNT(*) FROM s) - (SELECT COUNT(*) FROM vh) AS duplicate_sightings,
       (SELECT COUNT(*) FROM vh) - (SELECT COUNT(DISTINCT caseid) FROM s) AS superseded_sightings,
       (SELECT COUNT(DISTINCT caseid) FROM s) AS unique_cases_seen,
       (SELECT COUNT(*) FROM cur) AS current_cases,
       (SELECT COUNT(*) FROM j WHERE status = 'deleted') AS deleted_cases,
       (SELECT COUNT(*) FROM j WHERE status = 'resurrected') AS resurrected_cases,
       (SELECT COUNT(*) FROM j WHERE status = 'never_seen') AS never_seen_deletions,
       (SELECT list(quarter ORDER BY qkey) FROM (SELECT DISTINCT quarter, qkey FROM s)) AS staged_quarters
"""

CASES_BY_QUARTER_SQL = _SIGHTINGS + """
SELECT q.quarter, q.sightings, COALESCE(c.n, 0) AS current_cases, COALESCE(x.n, 0) AS deletions
FROM (SELECT quarter, COUNT(*) AS sightings FROM s GROUP BY quarter) q
LEFT JOIN (SELECT quarter, COUNT(*) AS n FROM cur GROUP BY quarter) c USING (quarter)
LEFT JOIN (SELECT quarter, COUNT(*) AS n FROM deleted_history GROUP BY quarter) x USING (quarter)
"""
