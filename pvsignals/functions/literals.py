"""Small fixed tables (era layouts, record rules) as inline SQL tables.

``VALUES`` lists become local relations when the query is analysed, so such a table costs
neither a Python worker nor a driver-side data set when a plan runs, and it broadcasts
for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Struct(dict):
    """A record to be written as a SQL struct rather than a map."""


def sql_literal(value) -> str:
    """A SQL literal for a string, bool, int, None, list (array), dict (map) or Struct value."""
    if isinstance(value, Struct):
        return "named_struct(" + ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in value.items()) + ")"
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, dict):
        if not value:
            return "map()"
        return "map(" + ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in value.items()) + ")"
    if isinstance(value, (list, tuple)):
        return "array(" + ", ".join(sql_literal(v) for v in value) + ")"
    raise TypeError(type(value))


def inline_table(spark: SparkSession, columns: list[str], rows: list[tuple], casts: dict[str, str] | None = None) -> DataFrame:
    """A DataFrame of ``rows`` under ``columns``; ``casts`` gives SQL types to cast columns to."""
    values = ",\n".join("(" + ", ".join(sql_literal(v) for v in row) + ")" for row in rows)
    casts = casts or {}
    select = ", ".join(f"CAST({c} AS {casts[c]}) AS {c}" if c in casts else c for c in columns)
    return spark.sql(f"SELECT {select} FROM VALUES {values} AS t({', '.join(columns)})")
