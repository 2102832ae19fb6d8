"""Parquet sinks.

Plain Parquet has no transactions, so every sink either writes a fresh folder that no
reader uses yet (whole replacements, staging snapshots, profile tables) or appends rows
that leave earlier ones valid (the drug map, lineage, commits).  A re-run therefore repairs a crash and a
second run over the same input changes nothing.  No sink removes a folder it did not
create in the same run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

RUNS_SCHEMA = StructType(
    [
        StructField("kind", StringType(), False),
        StructField("quarter", StringType(), True),
        StructField("started_at", TimestampType(), False),
        StructField("finished_at", TimestampType(), False),
        StructField("code_version", StringType(), False),
        StructField("config_hash", StringType(), False),
        StructField("stats", StringType(), True),
    ]
)
CODE_VERSION = "pvsignals-1"


def write_new(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a folder that must not exist yet and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    # The schema is given, so an empty result reads back as an empty table.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def config_hash(config: dict) -> str:
    return hashlib.sha256(json.dumps(config, sort_keys=True, default=str).encode()).hexdigest()


def lineage(spark: SparkSession, kind: str, started: dt.datetime, stats: dict, quarter: str | None = None,
            config: dict | None = None) -> DataFrame:
    """One lineage row for a run: what ran, when, with which settings, and its counters."""
    row = (
        kind, quarter, started, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        CODE_VERSION, config_hash(config or {}), json.dumps(stats, sort_keys=True, default=str),
    )
    return spark.createDataFrame([row], RUNS_SCHEMA)


def one_row_stats(df: DataFrame) -> dict:
    """The single row of a small report frame as a dict (an action over one row)."""
    row = df.first()
    return row.asDict(recursive=True) if row else {}
