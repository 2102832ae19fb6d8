"""Record rules: check every parsed line against its table's rules, split off orphans,
count reasons and certify staged tables.

A rule is one of five kinds; each yields a reason code ``kind:column``.  Only
``missing_required`` objects to NULL; the others pass NULL.  All rules of a table are
evaluated in one projection that lists every failed code in rule order, so one pass
over the lines finds them all.  A rule on a column the member's header lacks is skipped,
as is ``required`` on a column the era allows to be blank.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pvsignals.functions.literals import Struct, inline_table
from pvsignals.sources.fields import field_named
from pvsignals.sources.layouts import LAYOUTS, MAY_BE_BLANK, TABLES

REQUIRED = "missing_required"
DIGITS = "not_digits"
NUMERIC = "not_numeric"
DATE = "invalid_date"
VOCAB = "vocab_violation"
ORPHAN = "join_orphan"
VERSION_RANGE = "out_of_range:caseversion"

DIGITS_RE = r"\A[0-9]+\z"
NUMERIC_RE = r"\A[0-9]+(\.[0-9]+)?\z"
# YYYY, YYYYMM or YYYYMMDD with month 01-12 and day 01-31; no calendar check.
DATE_RE = r"\A[0-9]{4}((0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])?)?\z"

# Allowed codes per column, case-sensitive.
VOCABULARIES = {
    "i_f_code": ("I", "F"),
    "rept_cod": ("EXP", "PER", "DIR", "5DAY", "30DAY"),
    "age_cod": ("DEC", "YR", "MON", "WK", "DY", "HR"),
    "age_grp": ("N", "I", "C", "T", "A", "E"),
    "sex": ("F", "M", "UNK", "NS"),
    "e_sub": ("Y", "N"),
    "wt_cod": ("KG", "LBS", "GMS"),
    "occp_cod": ("MD", "PH", "OT", "LW", "CN", "HP", "RN"),
    "role_cod": ("PS", "SS", "C", "I", "DN"),
    "val_vbm": ("1", "2"),
    "dechal": ("Y", "N", "U", "D"),
    "rechal": ("Y", "N", "U", "D"),
    "outc_cod": ("DE", "LT", "HO", "DS", "CA", "RI", "OT"),
    "rpsr_cod": ("FGN", "SDY", "LIT", "CSM", "HP", "UF", "CR", "DT", "OTH"),
    "dur_cod": ("YR", "MON", "WK", "DAY", "HR", "MIN", "SEC"),
}


@dataclass(frozen=True)
class Rule:
    kind: str
    column: str

    @property
    def code(self) -> str:
        return f"{self.kind}:{self.column}"


def _rules(spec: str) -> tuple[Rule, ...]:
    """``"required,digits:primaryid vocab:sex"`` -> rules in that order."""
    out = []
    for item in spec.split():
        kinds, col = item.split(":")
        for k in kinds.split(","):
            out.append(Rule({"required": REQUIRED, "digits": DIGITS, "numeric": NUMERIC, "date": DATE, "vocab": VOCAB}[k], col))
    return tuple(out)


_IDS = "required,digits:primaryid required,digits:caseid "
RULES = {
    "demo": _rules(
        _IDS + "required,digits:caseversion vocab:i_f_code date:event_dt date:mfr_dt date:init_fda_dt date:fda_dt "
        "date:rept_dt vocab:rept_cod numeric:age vocab:age_cod vocab:age_grp vocab:sex vocab:e_sub numeric:wt "
        "vocab:wt_cod vocab:occp_cod"
    ),
    "drug": _rules(
        _IDS + "required,digits:drug_seq required,vocab:role_cod required:drugname vocab:val_vbm vocab:dechal "
        "vocab:rechal date:exp_dt numeric:dose_amt"
    ),
    "reac": _rules(_IDS + "required:pt"),
    "outc": _rules(_IDS + "required,vocab:outc_cod"),
    "rpsr": _rules(_IDS + "required,vocab:rpsr_cod"),
    "ther": _rules(_IDS + "required,digits:dsg_drug_seq date:start_dt date:end_dt numeric:dur vocab:dur_cod"),
    "indi": _rules(_IDS + "required,digits:indi_drug_seq required:indi_pt"),
}


RULE_TYPE = "array<struct<kind:string,column:string,code:string,vocab:array<string>>>"


def rule_rows() -> list[tuple]:
    """``(era, table_name, rules)`` for every era and table: the table's rules in order,
    without ``required`` on the columns that era allows to be blank."""
    rows = []
    for era in LAYOUTS:
        blank_ok = MAY_BE_BLANK.get(era, ())
        for t in TABLES:
            rules = [
                (r.kind, r.column, r.code, list(VOCABULARIES.get(r.column, ())) if r.kind == VOCAB else None)
                for r in RULES[t]
                if not (r.kind == REQUIRED and r.column in blank_ok)
            ]
            rows.append((era, t, rules))
    return rows


def rules_frame(spark) -> DataFrame:
    """The rule table: small, fixed, one row per era and table."""
    rows = [
        (era, table, [Struct(kind=k, column=c, code=code, vocab=v) for k, c, code, v in rules])
        for era, table, rules in rule_rows()
    ]
    return inline_table(spark, ["era", "table_name", "rules"], rows, {"rules": RULE_TYPE})


def member_rules(rules: Column, header_columns: Column) -> Column:
    """A member's rules with the 0-based position of their column in its header; rules on
    columns the header lacks are dropped."""
    located = F.transform(
        rules,
        lambda r: F.struct(
            r["kind"].alias("kind"),
            (F.array_position(header_columns, r["column"]) - 1).cast("int").alias("pos"),
            r["code"].alias("code"),
            r["vocab"].alias("vocab"),
        ),
    )
    return F.filter(located, lambda r: r["pos"] >= 0)


def _failed(r: Column, parts: Column) -> Column:
    v = F.nullif(F.get(parts, r["pos"]), F.lit(""))
    return (
        F.when(r["kind"] == REQUIRED, v.isNull())
        .when(v.isNull(), F.lit(False))
        .when(r["kind"] == DIGITS, ~v.rlike(DIGITS_RE))
        .when(r["kind"] == NUMERIC, ~v.rlike(NUMERIC_RE))
        .when(r["kind"] == DATE, ~v.rlike(DATE_RE))
        .when(r["kind"] == VOCAB, ~F.array_contains(r["vocab"], v))
        .otherwise(F.lit(False))
    )


def validate(parsed: DataFrame) -> DataFrame:
    """Parsed lines with ``primaryid`` as read and ``reasons``: the code of every failed
    rule, in rule order, empty if none.

    Rules travel with each line's member (``member_rules``), so one small expression checks
    lines of every table and era; its size does not grow with the number of rules.
    """
    codes = F.transform(F.col("member_rules"), lambda r: F.when(_failed(r, F.col("parts")), r["code"]))
    return parsed.withColumns(
        {
            "primaryid": field_named(F.col("parts"), F.col("header_columns"), "primaryid"),
            "reasons": F.filter(codes, lambda c: c.isNotNull()),
        }
    )


def refuse_long_versions(checked: DataFrame) -> DataFrame:
    """Checked lines; a version number too long for a long is one more reason.

    Such a number passes as digits, but no merge can rank it, and one would end the merge of all cases.
    """
    version = field_named(F.col("parts"), F.col("header_columns"), "caseversion")
    too_long = version.rlike(DIGITS_RE) & version.try_cast("bigint").isNull()
    return checked.withColumn("reasons", F.when(too_long, F.array_append("reasons", F.lit(VERSION_RANGE))).otherwise(F.col("reasons")))


def surviving_reports(checked: DataFrame, within: str = "quarter") -> DataFrame:
    """Distinct ``(within, primaryid)`` of demo lines that passed every rule."""
    demo = checked.where((F.col("table_name") == "demo") & (F.size("reasons") == 0))
    return demo.select(within, "primaryid").where(F.col("primaryid").isNotNull()).distinct()


def split_orphans(checked: DataFrame, within: str = "quarter") -> DataFrame:
    """Adds ``orphan``: a rule-clean child line whose report has no surviving demo row in
    the same quarter (or other column ``within``).  Ids compare as exact strings.  A quarter
    without any surviving report makes all its clean children orphans."""
    parents = surviving_reports(checked, within).withColumn("has_parent", F.lit(True))
    joined = checked.join(parents, [within, "primaryid"], "left")
    orphan = (F.col("table_name") != "demo") & (F.size("reasons") == 0) & F.col("has_parent").isNull()
    return joined.withColumn("orphan", orphan).drop("has_parent")


def orphan_rows(with_orphans: DataFrame) -> DataFrame:
    return with_orphans.where("orphan").select(
        "quarter", "member", "line_no", "primaryid", F.lit(ORPHAN).alias("reason")
    )


def reason_counts(with_orphans: DataFrame, judged: DataFrame) -> DataFrame:
    """Rejections per ``(quarter, table_name, reason)``; a line with three reasons counts three times."""
    rule = with_orphans.select("quarter", "table_name", F.explode("reasons").alias("reason"))
    orphans = with_orphans.where("orphan").select("quarter", "table_name", F.lit(ORPHAN).alias("reason"))
    ragged = judged.where(F.col("status") == "field_count_mismatch").select(
        "quarter", "table_name", F.lit("field_count_mismatch").alias("reason")
    )
    return (
        rule.unionByName(orphans)
        .unionByName(ragged)
        .groupBy("quarter", "table_name", "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def certify(df: DataFrame, expected: list[str], required: set[str]) -> DataFrame:
    """One row per column: position, name, expected name, string type, NULL count, and ``ok``.

    All NULL counts come from a single aggregate over the table.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(expected[i] if i < len(expected) else None).cast("string").alias("expected_name"),
                F.lit(isinstance(f.dataType, StringType)).alias("is_string"),
                F.col(f"c{i}").cast("bigint").alias("null_count"),
                F.lit(f.name in required).alias("required"),
            )
            for i, f in enumerate(fields)
        ]
    )
    out = counts.select(F.explode(rows).alias("r")).select("r.*")
    ok = (
        (F.col("column_name") == F.coalesce(F.col("expected_name"), F.lit("\x00")))
        & F.col("is_string")
        & (~F.col("required") | (F.col("null_count") == 0))
    )
    return out.withColumn("ok", ok)


class CertificationError(AssertionError):
    pass


def assert_certified(report: DataFrame) -> None:
    """Raise when any column of a certification report is not ok (an action)."""
    bad = report.where(~F.col("ok")).select("position", "column_name", "expected_name").collect()
    if bad:
        raise CertificationError(f"table failed certification: {[tuple(r) for r in bad]}")
