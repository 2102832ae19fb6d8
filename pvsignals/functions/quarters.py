"""Quarter labels such as ``2026q2``: parsing, sort key, file suffix and era."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pvsignals.functions.text import strip_ws

FIRST_YEAR = 2004
CURRENT_ERA_FIRST_QKEY = 20124  # 2012q4: first quarter of the current FAERS format

# Era names with the last quarter key of each era, in order.
ERA_BOUNDS = [
    ("legacy_aers_early", 20052),
    ("legacy_aers", 20123),
    ("faers_2012q4", 20142),
    ("faers_2014q3", None),
]
LEGACY_ERAS = ("legacy_aers_early", "legacy_aers")

_LABEL = r"\A([0-9]{4})[qQ]([1-4])\z"


def quarter_key(c: Column) -> Column:
    """``year * 10 + quarter`` for a valid label (either case, trimmed, year >= 2004), else NULL."""
    s = strip_ws(c)
    key = F.concat(F.regexp_extract(s, _LABEL, 1), F.regexp_extract(s, _LABEL, 2)).try_cast("int")
    return F.when(key >= FIRST_YEAR * 10 + 1, key)


def label_of(qkey: Column) -> Column:
    """The canonical lower-case label of a quarter key."""
    return F.when(
        qkey.isNotNull(),
        F.concat(F.floor(qkey / 10).cast("string"), F.lit("q"), (qkey % 10).cast("string")),
    )


def suffix_of(qkey: Column) -> Column:
    """The file-name suffix of a quarter, ``26Q2`` for 2026q2."""
    return F.when(
        qkey.isNotNull(),
        F.concat(
            F.lpad((F.floor(qkey / 10) % 100).cast("string"), 2, "0"),
            F.lit("Q"),
            (qkey % 10).cast("string"),
        ),
    )


def era_of(qkey: Column) -> Column:
    expr = None
    for name, last in ERA_BOUNDS:
        cond = qkey <= last if last is not None else qkey.isNotNull()
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def era_rank(qkey: Column) -> Column:
    """1 for the current format (2012q4 on), 0 for the legacy one."""
    return F.when(qkey >= CURRENT_ERA_FIRST_QKEY, 1).otherwise(0)


def with_quarter(df, col: str = "quarter"):
    """Add ``label, qkey, suffix, era, is_legacy`` derived from a quarter column."""
    qk = quarter_key(F.col(col))
    return (
        df.withColumn("qkey", qk)
        .withColumn("label", label_of(F.col("qkey")))
        .withColumn("suffix", suffix_of(F.col("qkey")))
        .withColumn("era", era_of(F.col("qkey")))
        .withColumn("is_legacy", F.col("era").isin(*LEGACY_ERAS))
    )
