"""Signal jobs: from staged rows, the case merge and the drug map to scored pairs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsignals.operators import onsets
from pvsignals.operators import signals as S
from pvsignals.plans.cases import _SIGHTINGS, case_merge
from pvsignals.plans.names import _KEYS, drug_map
from pvsignals.plans.sqltext import qkey_sql
from pvsignals.plans.tables import new_run_dir, read_table
from pvsignals.sinks.parquet import write_new


@dataclass
class SignalRun:
    """The signal computation over the current cases and one drug map, as lazy DataFrames."""

    current: DataFrame
    drugs: DataFrame
    reactions: DataFrame
    drug_map: DataFrame
    min_count: int = S.MIN_COUNT

    @cached_property
    def drug_rows(self) -> DataFrame:
        return S.case_drug_rows(self.current, self.drugs, self.drug_map)

    @cached_property
    def case_drugs(self) -> DataFrame:
        return S.case_drugs(self.drug_rows)

    @cached_property
    def case_reactions(self) -> DataFrame:
        return S.case_reactions(self.current, self.reactions)

    @cached_property
    def pairs(self) -> DataFrame:
        return S.pair_counts(self.case_drugs, self.case_reactions)

    @cached_property
    def unmapped_rows(self) -> DataFrame:
        """Drug rows of current cases that map to no drug id, kept as their count."""
        return self.drug_rows.agg(F.count_if(F.col("rxcui").isNull()).alias("unmapped"))

    @cached_property
    def contingency(self) -> DataFrame:
        return S.contingency(self.case_drugs, self.case_reactions, self.current, self.min_count, self.pairs)

    def materialized(self, root: str, write_current: bool = True) -> "SignalRun":
        """The same run with its shared intermediates (current cases, case drugs, case
        reactions, pair counts) written once under ``root`` and read back, so that the signal
        table, the summary and the profiles do not each recompute the pair join.  Drug rows are
        mapped once: the case drugs are stored with their row counts, unmapped rows among them."""
        current = write_new(self.current, f"{root}/current_cases") if write_current else self.current
        run = SignalRun(current, self.drugs, self.reactions, self.drug_map,
                        self.min_count)
        counts = write_new(S.case_drug_counts(self.drug_rows), f"{root}/case_drugs")
        run.__dict__["case_drugs"] = counts.where(F.col("rxcui").isNotNull()).select("caseid", "rxcui")
        unmapped = F.coalesce(F.sum("rows"), F.lit(0)).alias("unmapped")
        run.__dict__["unmapped_rows"] = counts.where(F.col("rxcui").isNull()).agg(unmapped)
        run.__dict__["case_reactions"] = write_new(self.case_reactions, f"{root}/case_reactions")
        run.__dict__["pairs"] = write_new(run.pairs, f"{root}/pair_counts")
        return run

    @cached_property
    def stats(self) -> DataFrame:
        return S.signal_stats(self.contingency, self.current)

    def summary(self) -> DataFrame:
        return S.signal_summary(
            self.current, self.unmapped_rows, self.case_drugs, self.case_reactions, self.min_count, self.pairs
        )


def signal_run(spark: SparkSession, tables_dir: str) -> SignalRun:
    drugs = read_table(spark, tables_dir, "drug_history").select("quarter", "primaryid", "prod_ai", "drugname")
    reactions = read_table(spark, tables_dir, "reac_history").select("quarter", "primaryid", "pt")
    return SignalRun(case_merge(spark, tables_dir).current, drugs, reactions, drug_map(spark, tables_dir))


def case_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct mapped drug ids of every current case."""
    return signal_run(spark, tables_dir).case_drugs


def case_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reaction terms of every current case."""
    return signal_run(spark, tables_dir).case_reactions


def contingency_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2x2 counts per drug and reaction with a >= 3."""
    return signal_run(spark, tables_dir).contingency


def signal_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PRR, ROR and chi-square with 95% intervals for every qualifying pair."""
    return signal_run(spark, tables_dir).stats


def top_signals_per_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drug's 20 reactions with the highest lower ROR bound."""
    return S.top_signals_per_drug(signal_run(spark, tables_dir).stats)


def top_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 strongest signals overall."""
    return S.top_signals(signal_run(spark, tables_dir).stats)


def signal_case_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current report behind each drug's top signals, for case review."""
    run = signal_run(spark, tables_dir)
    root = new_run_dir(spark, "case-series")
    run.drug_map = write_new(run.drug_map, f"{root}/drug_map")
    run.current = write_new(run.current, f"{root}/current_cases")
    # Drug rows are joined to their cases and names once, for the signals and the roles together.
    rows = S.case_drug_rows(run.current, read_table(spark, tables_dir, "drug_history"), run.drug_map, "role_cod")
    roles = write_new(S.case_drug_roles(rows), f"{root}/case_drugs")
    run.__dict__["case_drugs"] = roles.select("caseid", "rxcui")
    run.__dict__["case_reactions"] = write_new(run.case_reactions, f"{root}/case_reactions")
    top = write_new(S.top_signals_per_drug(run.stats), f"{root}/top_signals")
    return S.case_series(top, roles, run.case_reactions, run.current, read_table(spark, tables_dir, "demo_history"))


def signal_onsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each pair first became a signal, and whether it still is one."""
    root = new_run_dir(spark, "onsets")
    demo = read_table(spark, tables_dir, "demo_history").select("quarter", "primaryid", "caseid", "caseversion")
    deletions = read_table(spark, tables_dir, "deleted_history")
    quarters = onsets.cutoffs(demo, deletions)
    spells = write_new(onsets.case_spells(demo, deletions), f"{root}/spells")
    spells = spells.select(F.struct("caseid", "since", "until").alias("spell"), "quarter", "primaryid")
    # A spell takes the place of a case: its report names the drugs and reactions.
    run = signal_run(spark, tables_dir)
    run = SignalRun(spells.withColumnRenamed("spell", "caseid"), run.drugs, run.reactions, write_new(run.drug_map, f"{root}/drug_map"))
    drugs = write_new(run.case_drugs, f"{root}/drugs").withColumnRenamed("caseid", "spell")
    reactions = write_new(run.case_reactions, f"{root}/reactions").withColumnRenamed("caseid", "spell")
    return onsets.signal_onsets(spells, drugs, reactions, quarters)


def signal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row account of the signal run."""
    return signal_run(spark, tables_dir).summary()


def display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A readable name per drug id of the signal table."""
    run = signal_run(spark, tables_dir)
    return S.display_names(run.stats, run.drug_map)


# Reference SQL (DuckDB): the merge and map CTEs, then the signal chain.
_SIGNALS = _SIGHTINGS + "," + _KEYS.strip()[len("WITH"):] + """,
cdr AS (
  SELECT c.caseid, m.rxcui FROM mapped m JOIN cur c ON c.quarter = m.quarter AND c.primaryid = m.primaryid
),
cd AS (SELECT DISTINCT caseid, rxcui FROM cdr WHERE rxcui IS NOT NULL),
cr AS (
  SELECT DISTINCT c.caseid, r.pt FROM reac_history r
  JOIN cur c ON c.quarter = r.quarter AND c.primaryid = r.primaryid WHERE r.pt IS NOT NULL
),
pairs AS (SELECT cd.rxcui, cr.pt, COUNT(*) AS a FROM cd JOIN cr USING (caseid) GROUP BY 1, 2),
nd AS (SELECT rxcui, COUNT(*) AS n FROM cd GROUP BY rxcui),
nr AS (SELECT pt, COUNT(*) AS n FROM cr GROUP BY pt),
cells AS (
  SELECT p.rxcui, p.pt, p.a, nd.n - p.a AS b, nr.n - p.a AS c,
         (SELECT COUNT(*) FROM cur) - p.a - (nd.n - p.a) - (nr.n - p.a) AS d
  FROM pairs p JOIN nd USING (rxcui) JOIN nr USING (pt) WHERE p.a >= 3
),
dc AS (SELECT rxcui, pt, a, b, c, d, CAST(a AS DOUBLE) AS A, CAST(b AS DOUBLE) AS B, CAST(c AS DOUBLE) AS C, CAST(d AS DOUBLE) AS D FROM cells),
st AS (
  SELECT (SELECT COALESCE(CAST(MAX(qkey_) // 10 AS VARCHAR) || 'q' || CAST(MAX(qkey_) % 10 AS VARCHAR), 'none')
          FROM (SELECT CAST(substr(quarter, 1, 4) AS INTEGER) * 10 + CAST(substr(quarter, 6, 1) AS INTEGER) AS qkey_ FROM cur)) AS cutoff_quarter,
    rxcui, pt, a, b, c, d,
    CASE WHEN A > 0 AND C > 0 THEN round_even((A / (A + B)) / (C / (C + D)), 6) END AS prr,
    CASE WHEN A > 0 AND C > 0 THEN round_even(exp(ln((A / (A + B)) / (C / (C + D))) - 1.959963984540054 * sqrt(1 / A - 1 / (A + B) + 1 / C - 1 / (C + D))), 6) END AS prr_ci_low,
    CASE WHEN A > 0 AND C > 0 THEN round_even(exp(ln((A / (A + B)) / (C / (C + D))) + 1.959963984540054 * sqrt(1 / A - 1 / (A + B) + 1 / C - 1 / (C + D))), 6) END AS prr_ci_high,
    CASE WHEN A > 0 AND B > 0 AND C > 0 AND D > 0 THEN round_even((A * D) / (B * C), 6) END AS ror,
    CASE WHEN A > 0 AND B > 0 AND C > 0 AND D > 0 THEN round_even(exp(ln((A * D) / (B * C)) - 1.959963984540054 * sqrt(1 / A + 1 / B + 1 / C + 1 / D)), 6) END AS ror_ci_low,
    CASE WHEN A > 0 AND B > 0 AND C > 0 AND D > 0 THEN round_even(exp(ln((A * D) / (B * C)) + 1.959963984540054 * sqrt(1 / A + 1 / B + 1 / C + 1 / D)), 6) END AS ror_ci_high,
    CASE WHEN A + B > 0 AND C + D > 0 AND A + C > 0 AND B + D > 0
         THEN round_even((A + B + C + D) * (A * D - B * C) * (A * D - B * C) / ((A + B) * (C + D) * (A + C) * (B + D)), 6) END AS chi_square
  FROM dc
)
"""

CASE_DRUGS_SQL = _SIGNALS + "SELECT caseid, rxcui FROM cd"
CASE_REACTIONS_SQL = _SIGNALS + "SELECT caseid, pt FROM cr"
CONTINGENCY_COUNTS_SQL = _SIGNALS + "SELECT rxcui, pt, a, b, c, d FROM cells"
SIGNAL_STATS_SQL = _SIGNALS + "SELECT * FROM st"
TOP_SIGNALS_PER_DRUG_SQL = _SIGNALS + """
SELECT rxcui, CAST(rank AS INTEGER) AS rank, pt, a, ror_ci_low FROM (
  SELECT rxcui, pt, a, ror_ci_low,
         row_number() OVER (PARTITION BY rxcui ORDER BY ror_ci_low DESC NULLS LAST, pt) AS rank FROM st)
WHERE rank <= 20
"""
SIGNAL_CASE_SERIES_SQL = _SIGNALS + """,
top AS (
  SELECT * FROM (SELECT rxcui, pt, row_number() OVER (PARTITION BY rxcui ORDER BY ror_ci_low DESC NULLS LAST, pt) AS rank FROM st)
  WHERE rank <= 20
),
suspect AS (
  SELECT DISTINCT c.caseid, m.rxcui FROM mapped m JOIN cur c ON c.quarter = m.quarter AND c.primaryid = m.primaryid
  WHERE m.role_cod = 'PS' AND m.rxcui IS NOT NULL
),
details AS (
  SELECT c.caseid, MIN(h.event_dt) AS event_dt, MIN(h.age) AS age, MIN(h.age_cod) AS age_cod, MIN(h.sex) AS sex,
         MIN(h.occr_country) AS occr_country
  FROM cur c JOIN demo_history h ON h.caseid = c.caseid AND COALESCE(CAST(h.caseversion AS BIGINT), 0) = c.version_int
       AND h.quarter = c.quarter AND h.primaryid = c.primaryid
  GROUP BY c.caseid
)
SELECT t.rxcui, CAST(t.rank AS INTEGER) AS signal_rank, t.pt, c.caseid, c.quarter, c.primaryid,
       (t.rxcui, c.caseid) IN (SELECT (rxcui, caseid) FROM suspect) AS primary_suspect,
       (SELECT COUNT(*) FROM cd o WHERE o.caseid = c.caseid AND o.rxcui <> t.rxcui) AS other_drugs,
       x.event_dt, x.age, x.age_cod, x.sex, x.occr_country
FROM top t JOIN cd ON cd.rxcui = t.rxcui JOIN cr ON cr.caseid = cd.caseid AND cr.pt = t.pt
JOIN cur c ON c.caseid = cd.caseid JOIN details x ON x.caseid = c.caseid
"""
# The whole run repeated for every quarter, on the rows known by then.
SIGNAL_ONSETS_SQL = _SIGHTINGS + "," + _KEYS.strip()[len("WITH"):] + """,
cut AS (SELECT qkey AS cutoff FROM s UNION SELECT """ + qkey_sql("quarter") + """ FROM deleted_history),
won AS (
  SELECT cutoff, caseid, quarter, primaryid, MAX(qkey) OVER (PARTITION BY cutoff, caseid) AS vq,
         row_number() OVER (PARTITION BY cutoff, caseid ORDER BY CASE WHEN qkey >= 20124 THEN 1 ELSE 0 END DESC,
                            version_int DESC, qkey DESC, primaryid DESC, quarter DESC) AS rn
  FROM cut JOIN s ON s.qkey <= cut.cutoff
),
gone AS (SELECT cutoff, caseid, MAX(""" + qkey_sql("quarter") + """) AS dq FROM cut JOIN deleted_history ON """ + qkey_sql("quarter") + """ <= cutoff GROUP BY ALL),
live AS (SELECT won.* FROM won LEFT JOIN gone USING (cutoff, caseid) WHERE rn = 1 AND (dq IS NULL OR dq < vq)),
ld AS (SELECT DISTINCT cutoff, live.caseid, rxcui FROM live JOIN mapped USING (quarter, primaryid) WHERE rxcui IS NOT NULL),
lr AS (SELECT DISTINCT cutoff, live.caseid, pt FROM live JOIN reac_history r USING (quarter, primaryid) WHERE pt IS NOT NULL),
x AS (
  SELECT cutoff, rxcui, pt, CAST(p.a AS DOUBLE) AS a, CAST(d.n - p.a AS DOUBLE) AS b, CAST(r.n - p.a AS DOUBLE) AS c, CAST(t.n - d.n - r.n + p.a AS DOUBLE) AS d
  FROM (SELECT cutoff, rxcui, pt, COUNT(*) AS a FROM ld JOIN lr USING (cutoff, caseid) GROUP BY ALL HAVING COUNT(*) >= 3) p
  JOIN (SELECT cutoff, rxcui, COUNT(*) AS n FROM ld GROUP BY ALL) d USING (cutoff, rxcui)
  JOIN (SELECT cutoff, pt, COUNT(*) AS n FROM lr GROUP BY ALL) r USING (cutoff, pt)
  JOIN (SELECT cutoff, COUNT(*) AS n FROM live GROUP BY ALL) t USING (cutoff)
),
sig AS (
  SELECT * FROM (
    SELECT cutoff, rxcui, pt, a, CASE WHEN b > 0 AND c > 0 AND d > 0
           THEN round_even(exp(ln((a * d) / (b * c)) - 1.959963984540054 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)), 6) END AS low FROM x)
  WHERE low > 1
)
SELECT rxcui, pt, MIN(cutoff) // 10 || 'q' || MIN(cutoff) % 10 AS first_quarter, MAX(cutoff) // 10 || 'q' || MAX(cutoff) % 10 AS last_quarter,
       CAST(COUNT(*) AS INTEGER) AS signal_quarters, CAST(arg_min(a, cutoff) AS BIGINT) AS first_a, arg_min(low, cutoff) AS first_ror_ci_low,
       MAX(cutoff) = (SELECT MAX(cutoff) FROM cut) AS is_current
FROM sig GROUP BY rxcui, pt
"""
TOP_SIGNALS_SQL = _SIGNALS + """
SELECT CAST(row_number() OVER (ORDER BY ror_ci_low DESC, rxcui, pt) AS INTEGER) AS rank, rxcui, pt, a, ror, ror_ci_low
FROM st WHERE ror_ci_low IS NOT NULL ORDER BY ror_ci_low DESC, rxcui, pt LIMIT 25
"""
SIGNAL_SUMMARY_SQL = _SIGNALS + """
SELECT (SELECT COUNT(*) FROM cur) AS total_cases,
       (SELECT COUNT(DISTINCT caseid) FROM cd) AS cases_with_mapped_drug,
       (SELECT COUNT(DISTINCT caseid) FROM cr) AS cases_with_reaction,
       (SELECT COUNT(*) FROM pairs) AS observed_pairs,
       (SELECT COUNT(*) FROM pairs WHERE a >= 3) AS qualifying_pairs,
       (SELECT COUNT(*) FROM pairs WHERE a < 3) AS below_threshold_pairs,
       (SELECT COUNT(*) FROM cdr WHERE rxcui IS NULL) AS unmapped_drug_rows_excluded,
       (SELECT COUNT(*) FROM pairs WHERE a >= 3) AS signal_rows_written,
       3 AS min_count,
       (SELECT COALESCE(CAST(MAX(k) // 10 AS VARCHAR) || 'q' || CAST(MAX(k) % 10 AS VARCHAR), 'none')
        FROM (SELECT CAST(substr(quarter, 1, 4) AS INTEGER) * 10 + CAST(substr(quarter, 6, 1) AS INTEGER) AS k FROM cur)) AS cutoff_quarter,
       '""" + S.DISCLAIMER + """' AS disclaimer
"""
DISPLAY_NAMES_SQL = _SIGNALS + """
SELECT s.rxcui, COALESCE(n.display_name, CAST(s.rxcui AS VARCHAR)) AS display_name
FROM (SELECT DISTINCT rxcui FROM st) s
LEFT JOIN (SELECT rxcui, MIN(name_key) AS display_name FROM dmap WHERE status = 'matched' GROUP BY rxcui) n USING (rxcui)
"""
