"""Drug-name cleaning and lookup candidates.

A raw name is cleaned in a fixed order: collapse white space, trim, drop trailing
periods, trim, upper-case.  The order makes cleaning not idempotent: ``A. .`` gives
``A.`` and only a second pass gives ``A``.  Keys are cleaned once; only the
salt-stripped fallback is cleaned again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pvsignals.functions.text import WS_RUN

# Trailing salt and hydrate words that may be dropped to find the parent ingredient.
SALT_SUFFIXES = (
    "ACETATE ANHYDROUS BESYLATE BITARTRATE BROMIDE CALCIUM CHLORIDE CITRATE DIHYDRATE FUMARATE "
    "HCL HEMIHYDRATE HYDROCHLORIDE IODIDE MAGNESIUM MALEATE MESYLATE MONOHYDRATE NITRATE "
    "PHOSPHATE POTASSIUM SODIUM SUCCINATE SULFATE TARTRATE TOSYLATE"
).split()


def clean_name(c: Column) -> Column:
    """The lookup key of a raw name; an empty result stays an empty string."""
    s = F.regexp_replace(c, WS_RUN, " ")
    s = F.trim(s)
    s = F.regexp_replace(s, r"\.+\z", "")
    s = F.trim(s)
    return F.upper(s)


def name_key(c: Column) -> Column:
    """``clean_name`` with an empty key read as NULL."""
    k = clean_name(c)
    return F.when(k != "", k)


def salt_stripped(key: Column) -> Column:
    """The key without its last word when that word is a salt suffix and not the only word."""
    last = F.substring_index(key, " ", -1)
    rest = clean_name(F.regexp_replace(key, r" [^ ]*\z", ""))
    ok = (F.instr(key, " ") > 0) & last.isin(*SALT_SUFFIXES) & (rest != "")
    return F.when(ok, rest)


def candidates(key: Column) -> Column:
    """Lookup candidates in priority order: the key, then its salt-stripped form."""
    return F.when(key.isNotNull(), F.array_compact(F.array(key, salt_stripped(key))))
