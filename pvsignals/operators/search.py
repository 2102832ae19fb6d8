"""Nearest-profile search by cosine distance, exact and approximate.

Requests and profiles are both tables of vectors, and either may be large.  They meet in
places: every place takes a bounded number of requests and of profiles, scores them with
matrix products and keeps, per request, its ``k`` best profiles (ties at the boundary
included).  Those short lists are merged at the end.  No request-profile pair is ever a row,
and no vectors pass through the driver.

The exact search deals profiles out evenly and sends every request to all of them.  The
approximate search uses a stored index: profiles lie in cells around centres that were fitted
on a sample, and a request visits only the cells nearest to it.  How many it visits is measured
on the sample when the index is built, so that the wanted recall is reached; vectors without
any structure need most cells.  Returned distances are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvsignals.functions.embedding import stub_embedding

REQUESTS_PER_PLACE = 10_000
PROFILES_PER_PLACE = 20_000
REQUEST_BLOCK = 256
RESULT_COLUMNS = ["request_id", "rank", "rxcui", "cutoff_quarter", "display_name", "distance"]
PARTIAL_SCHEMA = "request_id long, k int, rxcui long, cutoff_quarter string, display_name string, distance double"

SAMPLE = 20_000  # vectors that the driver fits the centres on
MAX_CELLS = 1_024
ROUNDS = 8
RECALL = 0.97  # of the nearest NEIGHBOURS in the sample; a search promises 0.9
NEIGHBOURS = 10


def request_vectors(requests: DataFrame, model: str, embed=None) -> DataFrame:
    """Requests for ``model`` with their query vector ``q`` (double precision)."""
    embed = embed or (lambda text: stub_embedding(F.lit(model), text, double=True))
    return requests.where(F.col("model") == model).withColumn("q", embed(F.col("query_text")))


def candidate_profiles(profiles: DataFrame, model: str) -> DataFrame:
    """Distinct stored profiles embedded by ``model``, with their lower-cased text."""
    embedded = profiles.where((F.col("model") == model) & F.col("embedding").isNotNull())
    return embedded.dropDuplicates(["cutoff_quarter", "rxcui"]).select(
        "cutoff_quarter", "rxcui", "display_name", F.lower("profile_text").alias("text_lc"), "embedding"
    )


def _parts(rows: int, most: int) -> int:
    return max(1, -(-rows // most))


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _best_rows(dist: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` smallest finite distances, plus any tied with the k-th."""
    ok = np.flatnonzero(np.isfinite(dist))
    if k <= 0:
        return ok[:0]
    if len(ok) <= k:
        return ok
    kth = np.partition(dist[ok], k - 1)[k - 1]
    return ok[dist[ok] <= kth]


def _score(requests: pa.Table, profiles: pa.Table) -> pa.Table:
    """The best profiles of one place for each of its requests."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if requests.num_rows and profiles.num_rows:
        queries, vectors = _vectors(requests["q"]), _vectors(profiles["embedding"])
        queries /= np.linalg.norm(queries, axis=1, keepdims=True)
        lengths = np.linalg.norm(vectors, axis=1)
        ks, phrases = requests["k"].to_numpy(), requests["phrase"].to_pylist()
        for start in range(0, len(queries), REQUEST_BLOCK):
            dist = 1.0 - (queries[start : start + REQUEST_BLOCK] @ vectors.T) / lengths
            for j, row in enumerate(dist, start):
                if phrases[j] is not None:
                    row[~pc.match_substring(profiles["text_lc"], phrases[j]).to_numpy()] = np.inf
                best = _best_rows(row, int(ks[j]))
                found.append((np.full(len(best), j), best, row[best]))
    who, which, dist = (np.concatenate(x) for x in zip(*found))
    columns = [requests[c].take(pa.array(who)) for c in ("request_id", "k")] + [profiles[c].take(pa.array(which)) for c in ("rxcui", "cutoff_quarter", "display_name")]
    return pa.table([*columns, pa.array(dist)], ["request_id", "k", "rxcui", "cutoff_quarter", "display_name", "distance"])


def _search(requests: DataFrame, profiles: DataFrame, crowds: int) -> DataFrame:
    """The ``k`` best profiles of each request, which meets all profiles in one of its ``parts``.

    Requests are dealt into ``crowds``, and a profile stands in its part once for each crowd.
    """
    crowd = F.pmod(F.xxhash64("request_id"), F.lit(crowds))
    asked = requests.select("request_id", "k", "q", "phrase", F.explode("parts").alias("part"), crowd.alias("crowd"))
    held = profiles.withColumn("crowd", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(crowds - 1).cast("long"))))
    place = ["part", "crowd"]
    partial = asked.groupBy(*place).cogroup(held.groupBy(*place)).applyInArrow(_score, PARTIAL_SCHEMA)
    best = Window.partitionBy("request_id").orderBy("distance", "rxcui", "cutoff_quarter")
    return partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.col("k")).select(*RESULT_COLUMNS)


def _profile_part(parts: Column | int) -> Column:
    return F.pmod(F.xxhash64("cutoff_quarter", "rxcui"), parts if isinstance(parts, Column) else F.lit(parts))


def exact_search(requests: DataFrame, candidates: DataFrame, must_contain: bool = False) -> DataFrame:
    """The ``k`` nearest candidates of every request by ``1 - cosine``, then rxcui, cutoff.

    With ``must_contain``, a candidate qualifies only if its lower-cased text contains the
    request's lower-cased phrase as a literal substring; the filter precedes the ranking.
    """
    if must_contain:
        requests = requests.where(F.col("must_contain").isNotNull()).withColumn("phrase", F.lower("must_contain"))
    else:
        requests, candidates = requests.withColumn("phrase", F.lit(None).cast("string")), candidates.drop("text_lc")
    parts = _parts(candidates.count(), PROFILES_PER_PLACE)
    everywhere = F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))
    return _search(requests.withColumn("parts", everywhere), candidates.withColumn("part", _profile_part(parts)), _parts(requests.count(), REQUESTS_PER_PLACE))


def _fit_centres(sample: np.ndarray, cells: int, seed: int) -> np.ndarray:
    """Unit centres of the sample's unit vectors, by spherical k-means."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), cells, replace=False)]
    for _ in range(ROUNDS):
        cell = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centres)
    return centres


def _visits_needed(sample: np.ndarray, centres: np.ndarray, queries: int = 500) -> int:
    """How many cells a request must visit to find RECALL of its nearest neighbours in the sample."""
    asked = sample[:queries]
    near = asked @ sample.T
    near[np.arange(len(asked)), np.arange(len(asked))] = -np.inf  # a vector isn't its own neighbour
    best = np.argsort(-near, axis=1)[:, : max(min(NEIGHBOURS, len(sample) - 1), 1)]
    place = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    cell = np.argmax(sample @ centres.T, axis=1)
    visits = np.sort(np.take_along_axis(place, cell[best], axis=1).ravel()) + 1
    return int(visits[min(int(np.ceil(RECALL * len(visits))), len(visits)) - 1])


def build_index(candidates: DataFrame, path: str, seed: int = 17) -> None:
    """Write an index of all candidates to a new folder.

    ``cells`` has one row per cell: its centre, the number of parts that hold it, and how many
    cells a request visits.  ``profiles`` has every candidate with its cell and part.
    """
    spark = candidates.sparkSession
    first = candidates.select("embedding").orderBy(F.xxhash64("rxcui", "cutoff_quarter"), "rxcui", "cutoff_quarter").limit(SAMPLE)
    rows = first.toArrow()
    kind = "cell int, centre array<double>, parts long, visits int"
    if not rows.num_rows:
        spark.createDataFrame([], kind).write.parquet(f"{path}/cells")
        candidates.withColumns({"cell": F.lit(0), "part": F.lit(0).cast("long")}).write.parquet(f"{path}/profiles")
        return
    sample = _vectors(rows["embedding"])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    cells = int(min(MAX_CELLS, max(1, candidates.count() ** 0.5), len(sample)))
    centres = _fit_centres(sample, cells, seed)
    visits = _visits_needed(sample, centres)

    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series(np.argmax(np.stack(vectors).astype(np.float64) @ centres.T, axis=1).astype(np.int32))

    placed = candidates.withColumn("cell", F.pandas_udf(nearest, "int")("embedding"))
    placed.write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    sizes = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}  # MAX_CELLS rows at most
    index = [(i, centre.tolist(), _parts(sizes.get(i, 0), PROFILES_PER_PLACE), visits) for i, centre in enumerate(centres)]
    table = spark.createDataFrame(index, kind)
    table.write.parquet(f"{path}/cells")
    numbered = placed.join(F.broadcast(table.select("cell", "parts")), "cell").withColumn("part", _profile_part(F.col("parts"))).drop("parts")
    numbered.write.parquet(f"{path}/profiles")


def approx_search(requests: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Approximate ``k`` nearest profiles of the index at ``path``, with exact distances.

    The same index gives the same rows on every run.
    """
    cells = spark.read.parquet(f"{path}/cells").orderBy("cell").collect()  # MAX_CELLS rows at most
    profiles = spark.read.parquet(f"{path}/profiles").drop("text_lc")
    centres = np.array([c["centre"] for c in cells])
    parts, visits = [c["parts"] for c in cells], cells[0]["visits"] if cells else 0

    def visited(vectors: pd.Series) -> pd.Series:
        order = np.argsort(-(np.stack(vectors) @ centres.T), axis=1, kind="stable")[:, :visits]
        return pd.Series([[int(c) << 32 | p for c in row for p in range(parts[c])] for row in order])

    where = F.pandas_udf(visited, "array<long>")("q") if cells else F.array().cast("array<long>")
    asked = requests.withColumn("parts", where).withColumn("phrase", F.lit(None).cast("string"))
    held = profiles.withColumn("part", F.shiftleft(F.col("cell").cast("long"), 32) + F.col("part")).drop("cell")
    return _search(asked, held, _parts(requests.count(), REQUESTS_PER_PLACE))
