"""Words, white space and identities of texts, as column expressions.

A word is a run of characters other than the six ASCII white-space characters.  A missing
text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a missing or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def squeeze_spaces(text: Column) -> Column:
    """The text with every run of white space replaced by one space; missing counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The table with plain numbered column names, which clash with no working column, and the new name of each old one."""
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def renamed_back(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """The numbered columns alone, under their old names."""
    return docs.select(*[F.col(new).alias(old) for old, new in names.items()])
