"""Disproportionality statistics of a 2x2 table ``(a, b, c, d)``.

``a`` counts cases with both the drug and the reaction, ``b`` the drug without the
reaction, ``c`` the reaction without the drug and ``d`` neither.  Arithmetic is in
double so that products of large counts cannot overflow, and a statistic that is
undefined for its cells is NULL rather than a corrected value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% normal quantile, to full double precision.
Z95 = 1.959963984540054
DECIMALS = 6


def _d(cell: str | Column) -> Column:
    return (F.col(cell) if isinstance(cell, str) else cell).cast("double")


def _interval(point: Column, se: Column, defined: Column) -> tuple[Column, Column, Column]:
    log_point = F.log(point)
    value = F.when(defined, point)
    low = F.when(defined, F.exp(log_point - F.lit(Z95) * se))
    high = F.when(defined, F.exp(log_point + F.lit(Z95) * se))
    return value, low, high


def prr(a="a", b="b", c="c", d="d") -> tuple[Column, Column, Column]:
    """Proportional reporting ratio with its interval; NULL when a or c is 0."""
    A, B, C, D = _d(a), _d(b), _d(c), _d(d)
    defined = (A > 0) & (C > 0)
    point = F.when(defined, (A / (A + B)) / (C / (C + D)))
    se = F.when(defined, F.sqrt(1.0 / A - 1.0 / (A + B) + 1.0 / C - 1.0 / (C + D)))
    return _interval(point, se, defined)


def ror(a="a", b="b", c="c", d="d") -> tuple[Column, Column, Column]:
    """Reporting odds ratio with its interval; NULL when any cell is 0."""
    A, B, C, D = _d(a), _d(b), _d(c), _d(d)
    defined = (A > 0) & (B > 0) & (C > 0) & (D > 0)
    point = F.when(defined, (A * D) / (B * C))
    se = F.when(defined, F.sqrt(1.0 / A + 1.0 / B + 1.0 / C + 1.0 / D))
    return _interval(point, se, defined)


def chi_square(a="a", b="b", c="c", d="d") -> Column:
    """Pearson chi-square without continuity correction; NULL when a margin is 0."""
    A, B, C, D = _d(a), _d(b), _d(c), _d(d)
    defined = (A + B > 0) & (C + D > 0) & (A + C > 0) & (B + D > 0)
    n = A + B + C + D
    diff = A * D - B * C
    return F.when(defined, n * diff * diff / ((A + B) * (C + D) * (A + C) * (B + D)))


def with_statistics(cells, decimals: int = DECIMALS):
    """Add ``prr, prr_ci_low, prr_ci_high, ror, ror_ci_low, ror_ci_high, chi_square``,
    each rounded half-even to ``decimals`` places."""
    p, pl, ph = prr()
    r, rl, rh = ror()
    cols = {
        "prr": p,
        "prr_ci_low": pl,
        "prr_ci_high": ph,
        "ror": r,
        "ror_ci_low": rl,
        "ror_ci_high": rh,
        "chi_square": chi_square(),
    }
    return cells.withColumns({k: F.bround(v, decimals) for k, v in cols.items()})
