"""A small archive built in the test loads as expected: good rows staged, bad ones
quarantined with their reasons, and a failed layout loads nothing."""

import datetime as dt

from pvsignals.operators.staging import ArchiveLoad

DEMO_H = ("PRIMARYID$CASEID$CASEVERSION$I_F_CODE$EVENT_DT$MFR_DT$INIT_FDA_DT$FDA_DT$REPT_COD$AUTH_NUM$MFR_NUM$MFR_SNDR$"
          "LIT_REF$AGE$AGE_COD$AGE_GRP$SEX$E_SUB$WT$WT_COD$REPT_DT$TO_MFR$OCCP_COD$REPORTER_COUNTRY$OCCR_COUNTRY\r")
DRUG_H = ("PRIMARYID$CASEID$DRUG_SEQ$ROLE_COD$DRUGNAME$PROD_AI$VAL_VBM$ROUTE$DOSE_VBM$CUM_DOSE_CHR$CUM_DOSE_UNIT$"
          "DECHAL$RECHAL$LOT_NUM$EXP_DT$NDA_NUM$DOSE_AMT$DOSE_UNIT$DOSE_FORM$DOSE_FREQ\r")
HEADERS = {
    "DEMO": DEMO_H, "DRUG": DRUG_H, "REAC": "PRIMARYID$CASEID$PT$DRUG_REC_ACT\r", "OUTC": "PRIMARYID$CASEID$OUTC_COD\r",
    "RPSR": "PRIMARYID$CASEID$RPSR_COD\r", "THER": "PRIMARYID$CASEID$DSG_DRUG_SEQ$START_DT$END_DT$DUR$DUR_COD\r",
    "INDI": "PRIMARYID$CASEID$INDI_DRUG_SEQ$INDI_PT\r",
}


def _demo(pid, case, sex):
    f = [pid, case, "1", "I"] + [""] * 12 + [sex] + [""] * 8
    return "$".join(f) + "\r"


def _drug(pid, case):
    return "$".join([pid, case, "1", "PS", "ASPIRIN"] + [""] * 15) + "\r"


def _archive(spark, quarter, headers):
    stem = f"{quarter[2:4]}Q{quarter[-1]}"
    # Made-up report lines for the test.
    data = {
        "DEMO": [_demo("101", "10", "F"), _demo("201", "20", "M"), _demo("301", "30", "XX")],
        "DRUG": [_drug("101", "10"), _drug("999", "99")],
        "REAC": ["101$10$Nausea$\r", "201$20$Rash$$EXTRA\r"],
    }
    rows, listing = [], []
    archive = f"faers_ascii_{quarter}.zip"
    when = dt.datetime(2026, 7, 1)
    for t, h in headers.items():
        member = f"ASCII/{t}{stem}.txt"
        rows.append((quarter, member, 1, h))
        rows += [(quarter, member, i + 2, line) for i, line in enumerate(data.get(t, []))]
        listing.append((archive, quarter, member, when, h))
    dmember = f"Deleted/DELETE{stem}.txt"
    rows += [(quarter, dmember, 1, ""), (quarter, dmember, 2, "10172236\r"), (quarter, dmember, 3, "10923325\r")]
    listing += [(archive, quarter, dmember, when, None), (archive, quarter, "README.pdf", when, None)]
    lines = spark.createDataFrame(rows, "quarter string, member string, line_no long, line string")
    members = spark.createDataFrame(listing, "archive string, quarter string, member string, modified timestamp, header string")
    return lines, members


def test_small_quarter_loads(spark, tmp_path):
    lines, members = _archive(spark, "2026q2", HEADERS)
    load = ArchiveLoad(spark, members, lines, str(tmp_path / "load"))
    assert load.staged("demo").count() == 2
    assert load.staged("drug").count() == 1
    assert load.staged("reac").count() == 1
    assert load.deletions.count() == 2
    q = {(r.source_member.split("/")[-1][:4], r.reason_codes) for r in load.quarantine.collect()}
    assert q == {("DEMO", "vocab_violation:sex"), ("DRUG", "join_orphan"), ("REAC", "field_count_mismatch")}
    payload = {r.reason_codes: (r.locator, r.raw_payload, r.scope) for r in load.quarantine.collect()}
    assert payload["vocab_violation:sex"] == (None, _demo("301", "30", "XX").removesuffix("\r"), "row")
    assert payload["field_count_mismatch"] == ("line:3", "201$20$Rash$$EXTRA\r", "line")
    report = {r.table_name: r for r in load.report.collect()}
    assert report[None].rows_loaded == 4 and report[None].rows_quarantined == 3
    assert report["drug"].join_orphans == 1 and report[None].deleted_ids_listed == 2
    assert report[None].status == "loaded"


def test_version_too_long_to_rank_is_quarantined(spark, tmp_path):
    from pvsignals.operators.cases import CaseMerge

    lines, members = _archive(spark, "2026q2", HEADERS)
    # A made-up report whose version number exceeds 64 bits, with a reaction.
    long_version = _demo("401", "40", "F").replace("$1$I$", "$98765432109876543210$I$")
    more = [("2026q2", "ASCII/DEMO26Q2.txt", 9, long_version), ("2026q2", "ASCII/REAC26Q2.txt", 9, "401$40$Rash$\r")]
    load = ArchiveLoad(spark, members, lines.union(spark.createDataFrame(more, lines.schema)), str(tmp_path / "load"))
    assert {r.caseid for r in CaseMerge(load.staged("demo"), load.deletions).current.collect()} == {"10", "20"}
    rejected = {r.raw_payload: r.reason_codes for r in load.quarantine.collect()}
    assert rejected[long_version.removesuffix("\r")] == "out_of_range:caseversion"
    assert rejected["401$40$Rash$"] == "join_orphan"


def test_streamed_report_with_too_long_a_version_does_not_end_the_merge(spark, tmp_path):
    from pvsignals.operators.cases import CaseMerge
    from pvsignals.streaming.ingest import ingest_new, streamed_staging

    lines, members = _archive(spark, "2026q2", HEADERS)
    # A made-up report whose version number exceeds 64 bits.
    more = [("2026q2", "ASCII/DEMO26Q2.txt", 9, _demo("401", "40", "F").replace("$1$I$", "$98765432109876543210$I$"))]
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    lines.union(spark.createDataFrame(more, lines.schema)).coalesce(1).write.parquet(landing)
    ingest_new(spark, landing, members, state, str(tmp_path / "checkpoint"))
    staged = streamed_staging(spark, state, {"demo": None, "deleted": None})
    assert {r.caseid for r in CaseMerge(staged["demo"], staged["deleted"]).current.collect()} == {"10", "20"}


def test_streamed_staging_is_read_from_one_snapshot(spark, tmp_path):
    from pvsignals.streaming.ingest import ingest_new, streamed_staging

    lines, members = _archive(spark, "2026q2", HEADERS)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    lines.coalesce(1).write.parquet(landing)
    ingest_new(spark, landing, members, state, str(tmp_path / "checkpoint"))
    demo = streamed_staging(spark, state, {"demo": None})["demo"]
    assert {r.caseid for r in demo.collect()} == {"10", "20"}
    assert all("/snapshots/" in file for file in demo.inputFiles())


def test_failed_layout_loads_nothing(spark, tmp_path):
    swapped = dict(HEADERS, THER="PRIMARYID$CASEID$DSG_DRUG_SEQ$END_DT$START_DT$DUR$DUR_COD\r")
    lines, members = _archive(spark, "2026q2", swapped)
    load = ArchiveLoad(spark, members, lines, str(tmp_path / "load"))
    assert load.staged("demo").count() == 0 and load.deletions.count() == 0
    assert {r.status for r in load.report.collect()} == {"layout_failed"}
    codes = {r.code for r in load.findings.collect()}
    assert codes == {"header_mismatch"}


def test_staging_replaces_loaded_quarters_only(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from pvsignals.plans.load import archive_load, staged_snapshot
    from pvsignals.plans.tables import read_table

    root = str(tmp_path / "stage")
    load = archive_load(spark, sf001, root)
    staged = staged_snapshot(spark, sf001, load, root)
    history = read_table(spark, sf001, "demo_history")
    loaded = {r.quarter for r in load.loaded_quarters.collect()}
    assert "2013q1" in loaded and "2025q4" not in loaded
    demo = staged["demo"]
    # A quarter that was loaded holds exactly the freshly staged rows, whatever the history had.
    fresh = load.staged("demo").where(F.col("quarter") == "2013q1")
    got = demo.where(F.col("quarter") == "2013q1")
    assert got.exceptAll(fresh).count() == 0 and fresh.exceptAll(got).count() == 0
    # Every other quarter keeps its history rows unchanged.
    cols = demo.columns
    kept = history.where(~F.col("quarter").isin(*loaded)).select(cols)
    other = demo.where(~F.col("quarter").isin(*loaded))
    assert other.exceptAll(kept).count() == 0 and kept.exceptAll(other).count() == 0
