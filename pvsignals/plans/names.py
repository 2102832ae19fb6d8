"""Name-mapping jobs over staged drug rows, the cached drug map and a name vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvsignals.operators import names as N
from pvsignals.plans.sqltext import clean_sql, key_sql, stripped_sql
from pvsignals.plans.tables import read_table


def _drugs(spark, tables_dir):
    return read_table(spark, tables_dir, "drug_history").select("quarter", "primaryid", "prod_ai", "drugname")


def _cache(spark, tables_dir):
    return read_table(spark, tables_dir, "drug_map_cache")


def drug_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cached map extended with every pending key resolved against the vocabulary."""
    keys = N.distinct_name_keys(_drugs(spark, tables_dir))
    cache = _cache(spark, tables_dir)
    resolved = N.resolve_names(N.pending_name_keys(keys, cache), read_table(spark, tables_dir, "name_vocabulary"))
    return N.extend_drug_map(cache, resolved)


def clean_drug_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw drug name with its lookup key."""
    return N.clean_drug_names(_drugs(spark, tables_dir))


def distinct_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys from ingredient and drug-name fields together."""
    return N.distinct_name_keys(_drugs(spark, tables_dir))


def name_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup candidates of every key."""
    return N.name_candidates(N.distinct_name_keys(_drugs(spark, tables_dir)))


def pending_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with no cached answer yet."""
    return N.pending_name_keys(N.distinct_name_keys(_drugs(spark, tables_dir)), _cache(spark, tables_dir))


def pending_name_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next batch of pending keys in sorted order."""
    return N.pending_name_batch(pending_name_keys(spark, tables_dir))


def resolve_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending keys resolved exactly, then salt-stripped, else recorded as misses."""
    return N.resolve_names(pending_name_keys(spark, tables_dir), read_table(spark, tables_dir, "name_vocabulary"))


def extend_drug_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cached drug map plus newly resolved keys."""
    return drug_map(spark, tables_dir)


def mapping_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-weighted share of staged drug rows that map to a drug id."""
    drugs = _drugs(spark, tables_dir)
    return N.mapping_coverage(drugs, drug_map(spark, tables_dir), N.distinct_name_keys(drugs))


def top_unmapped_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent raw names that map to no drug id."""
    return N.top_unmapped_names(_drugs(spark, tables_dir), drug_map(spark, tables_dir))


# Reference SQL (DuckDB).
_KEYS = f"""
WITH raw AS (
  SELECT prod_ai AS v FROM drug_history WHERE prod_ai IS NOT NULL
  UNION SELECT drugname FROM drug_history WHERE drugname IS NOT NULL
),
keys AS (SELECT DISTINCT {key_sql('v')} AS name_key FROM raw WHERE {key_sql('v')} IS NOT NULL),
pending AS (SELECT name_key FROM keys WHERE name_key NOT IN (SELECT name_key FROM drug_map_cache)),
vocab AS (SELECT name, MIN(rxcui) AS rxcui FROM name_vocabulary GROUP BY name),
resolved AS (
  SELECT p.name_key, COALESCE(e.rxcui, s.rxcui) AS rxcui,
         CASE WHEN COALESCE(e.rxcui, s.rxcui) IS NOT NULL THEN 'matched' ELSE 'no_match' END AS status,
         CASE WHEN e.rxcui IS NOT NULL THEN 'exact' WHEN s.rxcui IS NOT NULL THEN 'salt_stripped' END AS matched_via
  FROM pending p
  LEFT JOIN vocab e ON e.name = p.name_key
  LEFT JOIN vocab s ON s.name = {stripped_sql('p.name_key')}
),
dmap AS (
  SELECT name_key, rxcui, status, matched_via FROM drug_map_cache
  UNION ALL SELECT * FROM resolved
),
matched AS (SELECT name_key, rxcui FROM dmap WHERE status = 'matched'),
mapped AS (
  SELECT d.*, ai.rxcui AS rxcui_ai, dn.rxcui AS rxcui_dn, COALESCE(ai.rxcui, dn.rxcui) AS rxcui
  FROM drug_history d
  LEFT JOIN matched ai ON ai.name_key = {key_sql('d.prod_ai')}
  LEFT JOIN matched dn ON dn.name_key = {key_sql('d.drugname')}
)
"""

CLEAN_DRUG_NAMES_SQL = f"""
SELECT drugname, {key_sql('drugname')} AS name_key
FROM (SELECT DISTINCT drugname FROM drug_history WHERE drugname IS NOT NULL)
"""

DISTINCT_NAME_KEYS_SQL = _KEYS + "SELECT name_key FROM keys"

NAME_CANDIDATES_SQL = _KEYS + f"""
SELECT name_key, CASE WHEN {stripped_sql('name_key')} IS NULL THEN [name_key]
                      ELSE [name_key, {stripped_sql('name_key')}] END AS candidates
FROM keys
"""

PENDING_NAME_KEYS_SQL = _KEYS + "SELECT name_key FROM pending"

PENDING_NAME_BATCH_SQL = _KEYS + """
SELECT CAST(row_number() OVER (ORDER BY name_key) AS INTEGER) AS position, name_key
FROM pending ORDER BY name_key LIMIT 200
"""

RESOLVE_NAMES_SQL = _KEYS + "SELECT * FROM resolved"

EXTEND_DRUG_MAP_SQL = _KEYS + "SELECT * FROM dmap"

MAPPING_COVERAGE_SQL = _KEYS + """
SELECT COUNT(*) AS total_drug_rows,
       COUNT(rxcui) AS mapped_rows,
       COUNT(rxcui_ai) AS mapped_via_prod_ai,
       COUNT(*) FILTER (WHERE rxcui_ai IS NULL AND rxcui_dn IS NOT NULL) AS mapped_via_drugname,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round_even(COUNT(rxcui) / COUNT(*), 4) END AS mapped_rate,
       CASE WHEN COUNT(*) = 0 THEN false ELSE COUNT(rxcui) / COUNT(*) >= 0.8 END AS meets_80pct_target,
       (SELECT COUNT(*) FROM keys) AS distinct_keys,
       (SELECT COUNT(*) FROM dmap WHERE status = 'no_match') AS no_match_keys
FROM mapped
"""

TOP_UNMAPPED_NAMES_SQL = _KEYS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, drugname) AS INTEGER) AS rank, drugname, n AS rows
FROM (SELECT drugname, COUNT(*) AS n FROM mapped WHERE rxcui IS NULL GROUP BY drugname)
ORDER BY n DESC, drugname LIMIT 50
"""
