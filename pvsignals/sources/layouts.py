"""Table layouts of the four archive eras and the staging schema they map onto.

Each era lists, per table, its columns in file order, the header aliases it accepts and
whether data lines end in a trailing ``$``.  Layouts are plain configuration: a small
literal DataFrame built from them is joined to the member listing (one row per member),
so the per-line work stays in JVM expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

TABLES = ("demo", "drug", "reac", "outc", "rpsr", "ther", "indi")
CHILD_TABLES = TABLES[1:]

# Current layout, 2014q3 onward.
CURRENT = {
    "demo": "primaryid caseid caseversion i_f_code event_dt mfr_dt init_fda_dt fda_dt rept_cod auth_num mfr_num "
    "mfr_sndr lit_ref age age_cod age_grp sex e_sub wt wt_cod rept_dt to_mfr occp_cod reporter_country occr_country",
    "drug": "primaryid caseid drug_seq role_cod drugname prod_ai val_vbm route dose_vbm cum_dose_chr cum_dose_unit "
    "dechal rechal lot_num exp_dt nda_num dose_amt dose_unit dose_form dose_freq",
    "reac": "primaryid caseid pt drug_rec_act",
    "outc": "primaryid caseid outc_cod",
    "rpsr": "primaryid caseid rpsr_cod",
    "ther": "primaryid caseid dsg_drug_seq start_dt end_dt dur dur_cod",
    "indi": "primaryid caseid indi_drug_seq indi_pt",
}

# 2012q4 to 2014q2: the current layout without these columns.
FAERS_2012Q4_MISSING = {"demo": {"auth_num", "lit_ref", "age_grp"}, "drug": {"prod_ai"}, "reac": {"drug_rec_act"}}

# 2005q3 to 2012q3 (ISR-keyed; children carry no case id).
LEGACY = {
    "demo": "primaryid caseid i_f_code caseversion image event_dt mfr_dt fda_dt rept_cod mfr_num mfr_sndr age "
    "age_cod sex e_sub wt wt_cod rept_dt occp_cod death_dt to_mfr confid reporter_country",
    "drug": "primaryid drug_seq role_cod drugname val_vbm route dose_vbm dechal rechal lot_num exp_dt nda_num",
    "reac": "primaryid pt",
    "outc": "primaryid outc_cod",
    "rpsr": "primaryid rpsr_cod",
    "ther": "primaryid dsg_drug_seq start_dt end_dt dur dur_cod",
    "indi": "primaryid indi_drug_seq indi_pt",
}

# Header aliases, as the lower-cased header name -> canonical column name.
LEGACY_ALIASES = {
    "demo": {"isr": "primaryid", "case": "caseid", "i_f_cod": "i_f_code", "foll_seq": "caseversion", "gndr_cod": "sex"},
    "drug": {"isr": "primaryid"},
    "reac": {"isr": "primaryid"},
    "outc": {"isr": "primaryid"},
    "rpsr": {"isr": "primaryid"},
    "ther": {"isr": "primaryid", "drug_seq": "dsg_drug_seq"},
    "indi": {"isr": "primaryid", "drug_seq": "indi_drug_seq"},
}
FAERS_2012Q4_ALIASES = {"demo": {"gndr_cod": "sex"}, "drug": {"lot_nbr": "lot_num"}, "outc": {"outc_code": "outc_cod"}}
CURRENT_ALIASES = {"demo": {"gndr_cod": "sex"}}

# Staging: quarter plus the current layout; demo also keeps three legacy-only columns.
STAGING_EXTRA = {"demo": ("image", "death_dt", "confid")}


#: Legacy reports may lack a version number.
MAY_BE_BLANK = {"legacy_aers_early": {"caseversion"}, "legacy_aers": {"caseversion"}}


class Layout(NamedTuple):
    """What a table's header holds in an era: its columns, and other names they may go by."""

    columns: tuple[str, ...]
    aliases: dict[str, str]


def _without(columns: str, missing: Iterable[str] = ()) -> tuple[str, ...]:
    return tuple(c for c in columns.split() if c not in missing)


def _era_layouts() -> dict[str, dict[str, Layout]]:
    legacy = {t: Layout(_without(LEGACY[t]), LEGACY_ALIASES[t]) for t in TABLES}
    early = legacy | {"demo": Layout(_without(LEGACY["demo"], ["reporter_country"]), LEGACY_ALIASES["demo"])}
    f2012 = {t: Layout(_without(CURRENT[t], FAERS_2012Q4_MISSING.get(t, ())), FAERS_2012Q4_ALIASES.get(t, {})) for t in TABLES}
    current = {t: Layout(_without(CURRENT[t]), CURRENT_ALIASES.get(t, {})) for t in TABLES}
    return {"legacy_aers_early": early, "legacy_aers": legacy, "faers_2012q4": f2012, "faers_2014q3": current}


LAYOUTS = _era_layouts()


def staging_columns(table: str) -> tuple[str, ...]:
    """Columns of a staging table after ``quarter``."""
    return tuple(CURRENT[table].split()) + STAGING_EXTRA.get(table, ())


LAYOUT_SCHEMA = StructType(
    [
        StructField("era", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("expected_columns", ArrayType(StringType()), False),
        StructField("aliases", MapType(StringType(), StringType()), False),
    ]
)


def layout_frame(spark: SparkSession) -> DataFrame:
    """One row per era and table: expected columns and header aliases."""
    from pvsignals.functions.literals import inline_table

    rows = [
        (era, t, list(lay.columns), dict(lay.aliases))
        for era, tables in LAYOUTS.items()
        for t, lay in tables.items()
    ]
    return inline_table(
        spark, [f.name for f in LAYOUT_SCHEMA.fields], rows, {"aliases": "map<string,string>"}
    )


def era_layouts(spark: SparkSession) -> DataFrame:
    """One row per era: ``expected`` (table -> columns) and ``aliases`` (table -> alias map)."""
    from pvsignals.functions.literals import inline_table

    rows = [
        (era, {t: list(lay.columns) for t, lay in tables.items()}, {t: dict(lay.aliases) for t, lay in tables.items()})
        for era, tables in LAYOUTS.items()
    ]
    return inline_table(
        spark, ["era", "expected", "aliases"], rows,
        {"expected": "map<string,array<string>>", "aliases": "map<string,map<string,string>>"},
    )
