"""String helpers that behave like Python's ``str`` methods on Spark columns.

Java's ``\\s`` misses U+001C..U+001F, which Python treats as white space, so every
white-space pattern here adds that range.  Regular expressions anchor with ``\\A`` and
``\\z`` because Java's ``$`` also matches before a final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus U+001C..U+001F.
WS_CLASS = r"[\s\x1c-\x1f]"
WS_RUN = r"(?U)" + WS_CLASS + "+"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip()``)."""
    return F.regexp_replace(c, r"(?U)\A" + WS_CLASS + r"+|" + WS_CLASS + r"+\z", "")


def is_blank(c: Column) -> Column:
    """True when the value is empty or only white space."""
    return c.rlike(r"(?U)\A" + WS_CLASS + r"*\z")


def drop_trailing_cr(c: Column) -> Column:
    """Remove one trailing carriage return, as a line reader that splits on LF does."""
    return F.regexp_replace(c, r"\r\z", "")


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def base_name(c: Column) -> Column:
    """The part of a path after its last ``/``, lower-cased."""
    return F.lower(F.substring_index(c, "/", -1))
