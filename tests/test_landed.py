"""Landed zips load on their own: damage is contained and every line is accounted for.

All report lines and archives here are made up for the tests, some deliberately damaged.
"""

import io
import zipfile

import pytest
from tests.test_load import HEADERS, _demo, _drug

DATA = {
    "DEMO": [_demo("101", "10", "F"), _demo("201", "20", "M"), _demo("301", "30", "XX"), "  \r"],
    "DRUG": [_drug("101", "10"), _drug("101", "10"), _drug("999", "99")],
    "REAC": ["101$10$Nausea$\r", "201$20$Rash$$EXTRA\r"],
}


def _zip(leave_out=(), damage=None, twice=None, data=DATA, case="20", headers=HEADERS):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:  # stored, so that a byte of a member can be changed in place
        for table, header in headers.items():
            text = "\n".join([header, *data.get(table, [])]) + f"\nMARK-{table}" * (table == damage) + "\n"
            for folder in ["ASCII", "other"][: 1 + (table == twice)]:
                if table not in leave_out:
                    archive.writestr(f"{folder}/{table}26Q2.txt", text.encode("latin-1"))
        if "doc" not in leave_out:
            archive.writestr("README.pdf", b"notes")
        if "deletions" not in leave_out:
            archive.writestr("Deleted/DELETE26Q2.txt", f"\n{case}\r\n{case}\r\nOOPS\r\n".encode())
    return buffer.getvalue().replace(f"MARK-{damage}".encode(), f"mark-{damage}".encode())


def test_same_counts_as_the_load_of_unpacked_lines(spark, sf001):
    from pvsignals.plans.load import load_landed_archives, load_report

    columns = ["quarter", "table_name", "rows_loaded", "rows_quarantined", "join_orphans", "blank_lines"]
    known = "quarter IN ('2005q1', '2011q3', '2013q1', '2026q1', '2026q2') AND table_name IS NOT NULL"
    zips = {tuple(r) for r in load_landed_archives(spark, sf001).where(known).select(columns).collect()}
    assert zips == {tuple(r) for r in load_report(spark, sf001).where(known).select(columns).collect()}
