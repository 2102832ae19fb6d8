"""Raw report lines: judge each line, name its fields by its member's header, and read
deletion lists.

Input is ``(quarter, member, line_no, line)``: lines as read (Latin-1, split on LF only),
line 1 of a table member being its header.  Per-line work is plain column expressions.
The only join is to the member headers, one small row per member, which is broadcast: it
grows with the number of archives, not with their size.  So a member holding a third of
all lines still spreads over every task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsignals.functions.quarters import CURRENT_ERA_FIRST_QKEY, era_of, quarter_key
from pvsignals.functions.text import drop_trailing_cr, is_blank, strip_ws
from pvsignals.operators.quality import member_rules, rules_frame
from pvsignals.sources.fields import field_named
from pvsignals.sources.layouts import layout_frame, staging_columns
from pvsignals.sources.members import is_deletion_list, member_table, normalized_header

STATUS_BLANK = "blank"
STATUS_PARSED = "parsed"
STATUS_MISMATCH = "field_count_mismatch"
REASON_INVALID_CASEID = "invalid_caseid"
HEADER_LINE = 1

_DIGITS = r"\A[0-9]+\z"


def field_count(text: Column) -> Column:
    """Number of ``$``-separated fields, empty ones kept; there is no quoting."""
    return F.size(F.split(text, r"\$", -1))


def member_headers(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """One row per data-table member, from its header line: table word, quarter key, era,
    the header's field count and its columns named and aliased for the era.

    Member-level expressions run on header lines only, never per data line.
    """
    heads = lines.where(F.col("line_no") == HEADER_LINE).select(
        "quarter", "member", member_table(F.col("member"), F.col("quarter")).alias("table_name"),
        drop_trailing_cr(F.col("line")).alias("header"),
    ).where(F.col("table_name").isNotNull())
    heads = heads.withColumn("qkey", quarter_key(F.col("quarter"))).withColumn("era", era_of(F.col("qkey")))
    layouts = F.broadcast(layout_frame(spark))
    no_aliases = F.create_map().cast("map<string,string>")
    named = heads.join(layouts, ["era", "table_name"], "left").select(
        "quarter", "member", "table_name", "qkey", "era",
        field_count(F.col("header")).alias("header_fields"),
        normalized_header(F.col("header"), F.coalesce(F.col("aliases"), no_aliases)).alias("header_columns"),
    )
    return named.join(F.broadcast(rules_frame(spark)), ["era", "table_name"], "left").select(
        "quarter", "member", "table_name", "qkey", "era", "header_fields", "header_columns",
        member_rules(F.col("rules"), F.col("header_columns")).alias("member_rules"),
    )


def judged_lines(spark: SparkSession, lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Every data line of every table member with ``status`` and ``fields``.

    ``text`` is the line without one trailing CR (a CR inside is data).  A line is
    ``blank`` when ``text`` is empty or white space; ``parsed`` when its field count equals
    the header's, or, before 2012q4, exceeds it by one with an empty last field (the
    optional trailing ``$``); otherwise ``field_count_mismatch``.  ``heads`` replaces the
    member headers read from the lines.
    """
    # One row per member: bounded by the number of archives, safe to broadcast.  The inner
    # join also keeps only lines of data-table members.
    heads = F.broadcast(member_headers(spark, lines) if heads is None else heads)
    data = lines.where(F.col("line_no") != HEADER_LINE).join(heads, ["quarter", "member"])
    text = drop_trailing_cr(F.col("line"))
    data = data.withColumn("text", text)
    blank = is_blank(F.col("text"))
    n = field_count(F.col("text"))
    h = F.col("header_fields")
    legacy_trailing = (F.col("qkey") < CURRENT_ERA_FIRST_QKEY) & (n == h + 1) & F.col("text").endswith("$")
    status = F.when(blank, STATUS_BLANK).when((n == h) | legacy_trailing, STATUS_PARSED).otherwise(STATUS_MISMATCH)
    return data.select(
        "quarter", "member", "table_name", "qkey", "era", "line_no", "line", "text",
        status.alias("status"),
        F.when(~blank, n).cast("int").alias("fields"),
        "header_fields", "header_columns", "member_rules",
    )


def line_status(judged: DataFrame) -> DataFrame:
    return judged.select("quarter", "member", "line_no", "status", "fields")


def member_line_counts(judged: DataFrame) -> DataFrame:
    """Data, blank, parsed and mismatched lines per table member (partial counts combine map-side)."""
    return judged.groupBy("quarter", "member").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("status") == STATUS_BLANK).alias("blank_lines"),
        F.count_if(F.col("status") == STATUS_PARSED).alias("parsed_lines"),
        F.count_if(F.col("status") == STATUS_MISMATCH).alias("mismatched_lines"),
    )


def field_parts(judged: DataFrame) -> Column:
    """The fields of a parsed line, with a legacy surplus empty last field dropped."""
    parts = F.split(F.col("text"), r"\$", -1)
    surplus = F.size(parts) == F.col("header_fields") + 1
    return F.when(surplus, F.slice(parts, 1, F.col("header_fields"))).otherwise(parts)


def parsed_lines(judged: DataFrame) -> DataFrame:
    """Parsed lines with their field array ``parts``."""
    return judged.where(F.col("status") == STATUS_PARSED).withColumn("parts", field_parts(judged))


def harmonize(parsed: DataFrame, table: str) -> DataFrame:
    """Parsed lines of one table from any era under the staging schema: ``quarter``, then the
    canonical columns, NULL where the member's era lacks one.  Line coordinates are kept."""
    cols = staging_columns(table)
    rows = parsed.where(F.col("table_name") == table)
    named = [field_named(F.col("parts"), F.col("header_columns"), c).alias(c) for c in cols]
    return rows.select("quarter", "member", "line_no", *named)


def deletion_lines(lines: DataFrame) -> DataFrame:
    """Every line of every deletion list (no header), trimmed and judged.

    ``kind`` is ``blank`` (nothing left after trimming white space), ``id`` (ASCII digits
    only) or ``invalid``.
    """
    dl = lines.where(is_deletion_list(F.col("member"), F.col("quarter")))
    value = strip_ws(F.col("line"))
    kind = F.when(value == "", "blank").when(value.rlike(_DIGITS), "id").otherwise("invalid")
    return dl.select("quarter", "member", "line_no", "line", value.alias("value"), kind.alias("kind"))


def deletion_ids(dlines: DataFrame) -> DataFrame:
    """Distinct ``(quarter, caseid)`` listed, leading zeros kept."""
    return dlines.where(F.col("kind") == "id").select("quarter", F.col("value").alias("caseid")).distinct()


def deletion_rejects(dlines: DataFrame) -> DataFrame:
    return dlines.where(F.col("kind") == "invalid").select(
        "quarter", "member", "line_no", "line", F.lit(REASON_INVALID_CASEID).alias("reason")
    )


def deletion_counts(dlines: DataFrame) -> DataFrame:
    """Per deletion list: ids listed (repeats included), distinct ids, blank and invalid lines."""
    return dlines.groupBy("quarter", "member").agg(
        F.count_if(F.col("kind") == "id").alias("listed_ids"),
        F.count_distinct(F.when(F.col("kind") == "id", F.col("value"))).alias("distinct_ids"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "invalid").alias("invalid_lines"),
    )
