"""Loading archives into staging: good rows per table, one dead-letter table, and a report.

Every data line ends in exactly one place: staged, quarantined with its reasons, or
counted as blank.  A quarter whose archive fails its layout check loads nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsignals.operators import quality as Q
from pvsignals.sources import lines as L
from pvsignals.sources import members as M
from pvsignals.sources.layouts import TABLES, staging_columns

SCOPE_LINE = "line"
SCOPE_ROW = "row"
QUARANTINE_COLUMNS = ["quarter", "source_member", "scope", "locator", "reason_codes", "detail", "raw_payload"]
STATUS_LOADED = "loaded"
STATUS_LAYOUT_FAILED = "layout_failed"


@dataclass
class ArchiveLoad:
    """The load of a set of archives, given their member listing and their raw lines.

    The raw lines are read, judged and checked once: the classified lines are written to
    ``work_dir`` and read back, so staging, quarantine and report are cheap projections of
    one table instead of three passes over the raw lines, and their plans stay small.
    """

    spark: SparkSession
    listing: DataFrame
    lines: DataFrame
    work_dir: str

    @cached_property
    def findings(self) -> DataFrame:
        return M.verify_layouts(self.spark, self.listing)

    @cached_property
    def quarters(self) -> DataFrame:
        """``(quarter, loaded)``: one row per archive quarter; ``loaded`` when its layout passed.

        Staging, deletions and the report all depend on it, so it is written once (one row
        per archive) rather than re-derived from the layout check in each plan.
        """
        verdict = self.findings.groupBy("quarter").agg(F.bool_and("archive_ok").alias("loaded"))
        path = f"{self.work_dir.rstrip('/')}/archive_quarters"
        verdict.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(verdict.schema).parquet(path)

    @cached_property
    def loaded_quarters(self) -> DataFrame:
        return self.quarters.where("loaded").select("quarter")

    @cached_property
    def judged(self) -> DataFrame:
        """Every data line of the loaded quarters with its status; parsed lines also carry
        their fields, ``primaryid`` and rule ``reasons``.  Written once, then read back."""
        # One row per quarter: small and bounded, so the semi-join is broadcast.
        judged = L.judged_lines(self.spark, self.lines).join(F.broadcast(self.loaded_quarters), "quarter", "left_semi")
        parsed = F.col("status") == L.STATUS_PARSED
        with_parts = judged.withColumn("parts", F.when(parsed, L.field_parts(judged)))
        checked = Q.refuse_long_versions(Q.validate(with_parts)).withColumn("reasons", F.when(parsed, F.col("reasons")))
        path = f"{self.work_dir.rstrip('/')}/classified_lines"
        checked.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def checked(self) -> DataFrame:
        return Q.split_orphans(self.judged.where(F.col("status") == L.STATUS_PARSED))

    def staged(self, table: str) -> DataFrame:
        """Good rows of ``table`` under the staging schema (``quarter`` first)."""
        good = self.checked.where((F.col("table_name") == table) & (F.size("reasons") == 0) & ~F.col("orphan"))
        return L.harmonize(good, table).select("quarter", *staging_columns(table))

    @cached_property
    def deletion_lines(self) -> DataFrame:
        return L.deletion_lines(self.lines).join(F.broadcast(self.loaded_quarters), "quarter", "left_semi")

    @cached_property
    def deletions(self) -> DataFrame:
        return L.deletion_ids(self.deletion_lines)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Rejected lines and rows with their reasons, locator and raw payload.

        Line rejects keep ``line:N`` and the raw line; rule and orphan rejects carry their
        fields re-joined with ``$`` (NULL-safe) and no locator.
        """
        none = F.lit(None).cast("string")
        ragged = self.judged.where(F.col("status") == L.STATUS_MISMATCH).select(
            "quarter", F.col("member").alias("source_member"), F.lit(SCOPE_LINE).alias("scope"),
            F.concat(F.lit("line:"), F.col("line_no").cast("string")).alias("locator"),
            F.lit(L.STATUS_MISMATCH).alias("reason_codes"),
            F.concat(
                F.lit("line has "), F.col("fields").cast("string"), F.lit(" values for "),
                F.col("header_fields").cast("string"), F.lit(" columns"),
            ).alias("detail"),
            F.col("line").alias("raw_payload"),
        )
        payload = F.array_join(F.col("parts"), "$", "")
        rules = self.checked.where(F.size("reasons") > 0).select(
            "quarter", F.col("member").alias("source_member"), F.lit(SCOPE_ROW).alias("scope"), none.alias("locator"),
            F.array_join("reasons", ";").alias("reason_codes"), none.alias("detail"), payload.alias("raw_payload"),
        )
        orphans = self.checked.where("orphan").select(
            "quarter", F.col("member").alias("source_member"), F.lit(SCOPE_ROW).alias("scope"), none.alias("locator"),
            F.lit(Q.ORPHAN).alias("reason_codes"), none.alias("detail"), payload.alias("raw_payload"),
        )
        bad_ids = self.deletion_lines.where(F.col("kind") == "invalid").select(
            "quarter", F.col("member").alias("source_member"), F.lit(SCOPE_LINE).alias("scope"),
            F.concat(F.lit("line:"), F.col("line_no").cast("string")).alias("locator"),
            F.lit(L.REASON_INVALID_CASEID).alias("reason_codes"), none.alias("detail"), F.col("line").alias("raw_payload"),
        )
        return ragged.unionByName(rules).unionByName(orphans).unionByName(bad_ids)

    @cached_property
    def report(self) -> DataFrame:
        """Per quarter and table: status, rows loaded, quarantined (orphans included), orphans
        and blank lines; a ``table_name = NULL`` total per quarter; deletion-list counts."""
        per_line = self.checked.select(
            "quarter", "table_name",
            ((F.size("reasons") == 0) & ~F.col("orphan")).cast("int").alias("loaded"),
            ((F.size("reasons") > 0) | F.col("orphan")).cast("int").alias("quarantined"),
            F.col("orphan").cast("int").alias("orphans"),
            F.lit(0).alias("blank"),
        )
        other = self.judged.where(F.col("status") != L.STATUS_PARSED).select(
            "quarter", "table_name", F.lit(0).alias("loaded"),
            (F.col("status") == L.STATUS_MISMATCH).cast("int").alias("quarantined"),
            F.lit(0).alias("orphans"), (F.col("status") == L.STATUS_BLANK).cast("int").alias("blank"),
        )
        counts = (
            per_line.unionByName(other)
            .rollup("quarter", "table_name")
            .agg(
                F.sum("loaded").cast("bigint").alias("rows_loaded"),
                F.sum("quarantined").cast("bigint").alias("rows_quarantined"),
                F.sum("orphans").cast("bigint").alias("join_orphans"),
                F.sum("blank").cast("bigint").alias("blank_lines"),
            )
            .where(F.col("quarter").isNotNull())
        )
        dels = self.deletion_lines.groupBy("quarter").agg(
            F.count_if(F.col("kind") == "id").alias("deleted_ids_listed"),
            F.count_if(F.col("kind") == "invalid").alias("deleted_ids_rejected"),
        )
        quarters = self.quarters.withColumn(
            "status", F.when(F.col("loaded"), STATUS_LOADED).otherwise(STATUS_LAYOUT_FAILED)
        )
        tables = quarters.select("quarter", "status", F.explode(F.array(F.lit(None).cast("string"), *map(F.lit, TABLES))).alias("table_name"))
        zero = F.lit(0).cast("bigint")
        # Totals have no table word; join on a key that matches them too.
        tkey = F.coalesce(F.col("table_name"), F.lit(""))
        counts = counts.withColumn("tkey", tkey).drop("table_name")
        return (
            tables.withColumn("tkey", tkey).join(counts, ["quarter", "tkey"], "left")
            .join(dels, "quarter", "left")
            .select(
                "quarter", "table_name", "status",
                F.coalesce("rows_loaded", zero).alias("rows_loaded"),
                F.coalesce("rows_quarantined", zero).alias("rows_quarantined"),
                F.coalesce("join_orphans", zero).alias("join_orphans"),
                F.coalesce("blank_lines", zero).alias("blank_lines"),
                F.when(F.col("table_name").isNull(), F.coalesce("deleted_ids_listed", zero)).alias("deleted_ids_listed"),
                F.when(F.col("table_name").isNull(), F.coalesce("deleted_ids_rejected", zero)).alias("deleted_ids_rejected"),
            )
        )

    def reason_counts(self) -> DataFrame:
        """Rejections per quarter, table and reason; a row with three reasons counts three times."""
        return Q.reason_counts(self.checked, self.judged)


def replace_quarters(existing: DataFrame, loaded: DataFrame, quarters: DataFrame) -> DataFrame:
    """``existing`` rows of quarters not in ``quarters`` plus the ``loaded`` rows.

    A loaded quarter replaces all its old rows even when it brings none.
    """
    keep = existing.join(F.broadcast(quarters.select("quarter").distinct()), "quarter", "left_anti")
    return keep.unionByName(loaded.select(*existing.columns))
