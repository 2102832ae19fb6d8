"""Profile, embedding and search jobs over signals and the stored profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsignals.functions.embedding import STUB_MODEL, model_embedding
from pvsignals.operators import profiles as P
from pvsignals.operators import search as X
from pvsignals.operators import signals as S
from pvsignals.plans.signals import signal_run
from pvsignals.plans.tables import new_run_dir, read_table
from pvsignals.sinks.parquet import write_new


def _stored(spark, tables_dir):
    return read_table(spark, tables_dir, "stored_profiles")


def fresh_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = signal_run(spark, tables_dir)
    names = S.matched_names(run.drug_map)
    return P.render_profiles(S.top_signals_per_drug(run.stats), names, S.cutoff_quarter(run.current))


def drug_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One searchable text per drug from its top signals at the current cutoff."""
    return fresh_profiles(spark, tables_dir)


def sync_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh profiles upserted into the stored ones, written to a new folder and read back."""
    path = new_run_dir(spark, "profiles")
    # Fresh profiles feed both the upsert and its counts: render them once.
    stored, fresh = _stored(spark, tables_dir), write_new(fresh_profiles(spark, tables_dir), f"{path}/fresh")
    out = write_new(P.sync_profiles(stored, fresh), f"{path}/drug_profiles")
    write_new(P.sync_counts(stored, fresh), f"{path}/sync_report")
    return out


def embed_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored profile text embedded with the offline stub model."""
    return P.embed_profiles(_stored(spark, tables_dir))


def refresh_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profiles with missing, stale or foreign vectors re-embedded, written to a new
    folder and read back."""
    out = P.refresh_embeddings(_stored(spark, tables_dir), STUB_MODEL)
    path = new_run_dir(spark, "embeddings")
    written = write_new(out.select(*P.STORED_COLUMNS, "refreshed"), f"{path}/drug_profiles")
    report = written.agg(F.count_if("refreshed").alias("embedded"), F.count_if(~F.col("refreshed")).alias("up_to_date"))
    write_new(report, f"{path}/embed_report")
    return written.select("cutoff_quarter", "rxcui", "embedding", "embedded_sha", "model", "refreshed")


def _search_inputs(spark, tables_dir, model=STUB_MODEL):
    reqs = X.request_vectors(read_table(spark, tables_dir, "search_requests"), model)
    return reqs, X.candidate_profiles(_stored(spark, tables_dir), model)


def profile_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k nearest stored profiles to each stub-model request."""
    reqs, cands = _search_inputs(spark, tables_dir)
    return X.exact_search(reqs, cands)


def profile_search_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest profiles per request among those whose text holds the request's phrase."""
    reqs, cands = _search_inputs(spark, tables_dir)
    return X.exact_search(reqs, cands, must_contain=True)


def approx_profile_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate nearest profiles per request from the cells of a stored index."""
    reqs, cands = _search_inputs(spark, tables_dir)
    path = new_run_dir(spark, "profile-index")
    X.build_index(cands, path)
    return X.approx_search(reqs, spark, path)


class HashedWordEncoder:
    """A tiny deterministic encoder used when no model is installed: a bag of hashed word
    features, normalised.  Any object with ``model_name`` and ``embed(texts)`` can replace it."""

    model_name = "hashed-words-v1"

    def __init__(self, dim: int = 64) -> None:
        self.dim = dim

    def embed(self, texts):
        import hashlib

        import numpy as np

        out = []
        for t in texts:
            v = np.zeros(self.dim)
            for w in t.lower().split():
                h = int.from_bytes(hashlib.blake2b(w.encode(), digest_size=8).digest(), "little")
                v[h % self.dim] += 1.0 if (h >> 32) & 1 else -1.0
            n = np.linalg.norm(v)
            out.append(v / n if n else v)
        return out


def embed_with_model(spark: SparkSession, tables_dir: str, encoder_factory=HashedWordEncoder) -> DataFrame:
    """Profile texts batch-embedded by a user-supplied encoder, loaded once per task."""
    profs = P.distinct_profiles(_stored(spark, tables_dir))
    name = encoder_factory().model_name
    return profs.select(
        *P.KEY, F.lit(name).alias("model"), model_embedding(encoder_factory, F.col("profile_text")).alias("embedding")
    )


# Reference SQL (DuckDB) for the rendered and synced profiles; vectors are checked by unit tests.
def _profiles_sql() -> str:
    from pvsignals.plans.signals import _SIGNALS

    return _SIGNALS + """,
tp AS (
  SELECT rxcui, pt, a, ror_ci_low,
         row_number() OVER (PARTITION BY rxcui ORDER BY ror_ci_low DESC NULLS LAST, pt) AS rank FROM st
),
nm AS (
  SELECT s.rxcui, COALESCE(n.dn, CAST(s.rxcui AS VARCHAR)) AS display_name
  FROM (SELECT DISTINCT rxcui FROM st) s
  LEFT JOIN (SELECT rxcui, MIN(name_key) AS dn FROM dmap WHERE status = 'matched' GROUP BY rxcui) n USING (rxcui)
),
body AS (
  SELECT rxcui, COUNT(*) AS n,
         string_agg('- ' || pt || ' (a=' || CAST(a AS VARCHAR) || ', ror_ci_low=' ||
                    COALESCE(CAST(ror_ci_low AS VARCHAR), 'n/a') || ')', chr(10) ORDER BY rank) AS lines
  FROM tp WHERE rank <= 20 GROUP BY rxcui
),
pr AS (
  SELECT (SELECT MAX(cutoff_quarter) FROM st) AS cutoff_quarter, b.rxcui, nm.display_name,
         'profile-version: 1' || chr(10) || 'rxcui: ' || CAST(b.rxcui AS VARCHAR) || chr(10) ||
         'drug: ' || nm.display_name || chr(10) || 'cutoff: ' || (SELECT MAX(cutoff_quarter) FROM st) || chr(10) ||
         'signals: ' || CAST(b.n AS VARCHAR) || chr(10) || 'top reactions by ror_ci_low:' || chr(10) || b.lines || chr(10)
           AS profile_text
  FROM body b JOIN nm USING (rxcui)
),
fp AS (SELECT *, sha256(profile_text) AS profile_sha256 FROM pr),
sp AS (SELECT DISTINCT ON (cutoff_quarter, rxcui) * FROM stored_profiles)
"""


DRUG_PROFILES_SQL = _profiles_sql() + "SELECT cutoff_quarter, rxcui, display_name, profile_text, profile_sha256 FROM fp"

SYNC_PROFILES_SQL = _profiles_sql() + """
SELECT cutoff_quarter, rxcui, display_name, profile_text, profile_sha256, embedding, embedded_sha, model
FROM sp WHERE cutoff_quarter NOT IN (SELECT cutoff_quarter FROM fp)
UNION ALL
SELECT f.cutoff_quarter, f.rxcui, f.display_name, f.profile_text, f.profile_sha256, s.embedding, s.embedded_sha, s.model
FROM fp f LEFT JOIN sp s USING (cutoff_quarter, rxcui)
"""
