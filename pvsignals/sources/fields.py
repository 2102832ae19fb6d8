"""Reading one named field out of a split line, by the position its member's header gives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_named(parts: Column, header_columns: Column, name: str) -> Column:
    """The field a member's header names ``name``, with ``''`` read as NULL; NULL when the
    header has no such column."""
    # array_position is 0 when absent, and get() at -1 is NULL.
    value = F.get(parts, (F.array_position(header_columns, F.lit(name)) - 1).cast("int"))
    return F.nullif(value, F.lit(""))
