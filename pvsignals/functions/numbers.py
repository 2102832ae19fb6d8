"""Printing doubles the way Python's ``repr`` does, for byte-exact profile texts.

Spark prints ``5.0E-4`` where Python prints ``0.0005``.  The values printed here are
already rounded to six decimals, so a ``decimal(38,6)`` rendering with trailing zeros
removed gives Python's shortest form in the fixed-point range; values below 1e-4 use
Python's exponent form (``5e-05``, ``1.2e-05``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def python_repr_6(c: Column) -> Column:
    """Python's ``str()`` of a double that has at most six decimals; NULL stays NULL."""
    absval = F.abs(c)
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    fixed = F.regexp_replace(c.cast("decimal(38,6)").cast("string"), r"(\.[0-9]+?)0*\z", "$1")
    # micro-units 1..99 for |c| below 1e-4
    micro = F.bround(absval * 1_000_000, 0).cast("long")
    tens = F.floor(micro / 10).cast("long")
    ones = micro % 10
    small = F.concat(
        sign,
        F.when(micro < 10, F.concat(micro.cast("string"), F.lit("e-06")))
        .when(ones == 0, F.concat(tens.cast("string"), F.lit("e-05")))
        .otherwise(F.concat(tens.cast("string"), F.lit("."), ones.cast("string"), F.lit("e-05"))),
    )
    return F.when(c.isNull(), None).when((absval > 0) & (absval < 1e-4), small).otherwise(fixed)
