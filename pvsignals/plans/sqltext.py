"""SQL text fragments shared by the reference queries (DuckDB dialect)."""

from __future__ import annotations

# Python's white space in RE2 syntax: ASCII white space, U+000B, U+001C..U+001F and Unicode spaces.
WS_RE2 = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def clean_sql(x: str) -> str:
    """The name-cleaning rule as a DuckDB expression (ß is spelled out, as DuckDB maps it to ẞ)."""
    s = f"regexp_replace({x}, '{WS_RE2}+', ' ', 'g')"
    s = f"trim({s}, ' ')"
    s = f"regexp_replace({s}, '[.]+$', '')"
    s = f"trim({s}, ' ')"
    return f"upper(replace({s}, 'ß', 'SS'))"


def key_sql(x: str) -> str:
    return f"NULLIF({clean_sql(x)}, '')"


SALTS_SQL = (
    "('ACETATE','ANHYDROUS','BESYLATE','BITARTRATE','BROMIDE','CALCIUM','CHLORIDE','CITRATE','DIHYDRATE',"
    "'FUMARATE','HCL','HEMIHYDRATE','HYDROCHLORIDE','IODIDE','MAGNESIUM','MALEATE','MESYLATE','MONOHYDRATE',"
    "'NITRATE','PHOSPHATE','POTASSIUM','SODIUM','SUCCINATE','SULFATE','TARTRATE','TOSYLATE')"
)


def stripped_sql(k: str) -> str:
    """The salt-stripped candidate of a key, NULL when there is none."""
    last = f"regexp_extract({k}, '[^ ]*$')"
    rest = clean_sql(f"regexp_replace({k}, ' [^ ]*$', '')")
    return f"CASE WHEN strpos({k}, ' ') > 0 AND {last} IN {SALTS_SQL} AND {rest} <> '' THEN {rest} END"


def qkey_sql(q: str) -> str:
    return f"(CAST(substr(trim({q}), 1, 4) AS INTEGER) * 10 + CAST(substr(trim({q}), 6, 1) AS INTEGER))"
