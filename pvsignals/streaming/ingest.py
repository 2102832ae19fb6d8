"""Ingest newly landed archives as they arrive, and end in the same state as a backfill.

Landed archives arrive as files of raw lines; a quarter may come in any number of files.  A
file-source stream picks up each new file once (its progress lives in the checkpoint).  Every
micro-batch keeps its lines and loads its quarters from all their lines so far, exactly as a
backfill would: verify, judge, check, stage, quarantine.  A line that lands again under the
same quarter, member and number replaces the earlier one.

A micro-batch writes into a folder of its own attempt and then appends one commit row.
A crash before the commit leaves an uncommitted folder that nothing reads; the restarted
stream replays the batch into a new attempt.  The state is the latest committed attempt
per quarter laid over the staged history, so the order in which archives arrive, and any
restart, lead to the same staging and the same signals.

No watermark is used: a deletion list may name a case from any earlier quarter, so no
state may expire.  The case merge and the signals are recomputed over the whole staging
after the stream has drained, as a backfill does.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pvsignals.operators.staging import ArchiveLoad, replace_quarters
from pvsignals.sinks.parquet import write_new
from pvsignals.sources.layouts import staging_columns

LINES_SCHEMA = StructType(
    [
        StructField("quarter", StringType()),
        StructField("member", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)
COMMITS_SCHEMA = StructType(
    [StructField("batch_id", LongType()), StructField("quarter", StringType()), StructField("attempt", StringType())]
)
STAGED = ("demo", "drug", "reac", "outc", "rpsr", "ther", "indi")


def _lines_so_far(spark: SparkSession, state_root: str, attempt: str, batch_id: int) -> DataFrame:
    """All landed lines of the quarters in this attempt, from it and from earlier batches."""
    own = spark.read.schema(LINES_SCHEMA).parquet(f"{attempt}/lines")
    quarters = own.select("quarter").distinct()
    earlier = _commits(spark, state_root).where(F.col("batch_id") < batch_id).join(quarters, "quarter", "left_semi")
    # A batch that was replayed after its commit has several attempts; the last one counts.
    last = earlier.groupBy("batch_id").agg(F.max("attempt").alias("attempt")).orderBy("batch_id").collect()
    lines = own.withColumn("batch_id", F.lit(batch_id))
    for row in last:  # one path per batch that brought lines of these quarters
        part = spark.read.schema(LINES_SCHEMA).parquet(f"{row['attempt']}/lines").join(quarters, "quarter", "left_semi")
        lines = lines.unionByName(part.withColumn("batch_id", F.lit(row["batch_id"])))
    newest = F.max(F.struct("batch_id", "line"))["line"].alias("line")
    return lines.groupBy("quarter", "member", "line_no").agg(newest)


def _load_batch(spark: SparkSession, listing: DataFrame, state_root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{state_root}/attempts/{batch_id}-{uuid.uuid4().hex}"
        write_new(batch.select("quarter", "member", "line_no", "line"), f"{attempt}/lines")
        lines = write_new(_lines_so_far(spark, state_root, attempt, batch_id), f"{attempt}/lines_so_far")
        # The quarters of one batch: a handful of rows, one per landed archive.
        quarters = lines.select("quarter").distinct().withColumn("attempt", F.lit(attempt))
        load = ArchiveLoad(spark, listing.join(F.broadcast(quarters.select("quarter")), "quarter", "left_semi"), lines,
                           attempt)
        for t in STAGED:
            write_new(load.staged(t), f"{attempt}/stg_{t}", "quarter")
        write_new(load.deletions, f"{attempt}/stg_deleted_cases", "quarter")
        write_new(load.quarantine, f"{attempt}/quarantine", "quarter")
        write_new(load.report, f"{attempt}/load_report")
        write_new(load.loaded_quarters, f"{attempt}/loaded_quarters")
        commits = quarters.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "quarter", "attempt")
        commits.write.mode("append").parquet(f"{state_root}/commits")

    return run


def ingest_new(spark: SparkSession, landing: str, listing: DataFrame, state_root: str, checkpoint: str,
               files_per_batch: int = 1) -> None:
    """Load every archive file that landed in ``landing`` since the last run.

    Runs until the backlog is drained (``availableNow``) and returns; a later call picks up
    only newer files.  ``listing`` is the member listing of the landed archives.
    """
    # An empty part, so that the first batch finds a table of commits.
    spark.createDataFrame([], COMMITS_SCHEMA).write.mode("append").parquet(f"{state_root}/commits")
    stream = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    query = (
        stream.writeStream.foreachBatch(_load_batch(spark, listing, state_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _columns(name: str) -> list[str]:
    if name == "loaded_quarters":
        return ["quarter"]
    if name == "stg_deleted_cases":
        return ["quarter", "caseid"]
    return ["quarter", *staging_columns(name[len("stg_"):])]


def _commits(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.schema(COMMITS_SCHEMA).parquet(f"{state_root}/commits")


def latest_attempts(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest committed attempt per quarter; it holds all lines that had landed by then."""
    return _commits(spark, state_root).groupBy("quarter").agg(F.max(F.struct("batch_id", "attempt"))["attempt"].alias("attempt"))


def streamed_staging(spark: SparkSession, state_root: str, history: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staging as the stream left it: the history with every streamed quarter replaced by
    its latest committed attempt (quarters that failed their layout keep their history).

    It is written as a new snapshot and read back, as a backfill does.  Otherwise every later
    step would plan and read all attempts again.
    """
    quarters: dict[str, list[str]] = {}
    for row in latest_attempts(spark, state_root).collect():  # one row per landed quarter
        quarters.setdefault(row["attempt"], []).append(row["quarter"])
    snapshot = f"{state_root}/snapshots/{uuid.uuid4().hex}"

    def read(name: str) -> DataFrame:
        schema = StructType([StructField(c, StringType()) for c in _columns(name)])
        parts = [spark.read.schema(schema).parquet(f"{a}/{name}").where(F.col("quarter").isin(q)) for a, q in sorted(quarters.items())]
        return reduce(DataFrame.unionByName, parts)

    loaded = write_new(read("loaded_quarters"), f"{snapshot}/loaded_quarters")
    out = {}
    for t, existing in history.items():
        name = "stg_deleted_cases" if t == "deleted" else f"stg_{t}"
        fresh = read(name)
        out[t] = write_new(fresh if existing is None else replace_quarters(existing, fresh, loaded), f"{snapshot}/{name}")
    return out
