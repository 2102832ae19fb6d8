"""From landed zips to outcome shares; all report lines and archives are made up for the test."""

import io
import zipfile

from pvsignals.plans.load import drug_outcomes, load_landed_archives
from pvsignals.plans.tables import read_table
from tests.test_load import HEADERS


def _archive(stem, reports, deleted=()):
    """A zip with one report per ``(case, version, drug, outcomes)``."""
    data = {table: [header] for table, header in HEADERS.items()}
    for case, version, drug, outcomes in reports:
        report = f"{case}{version}"
        data["DEMO"].append("$".join([report, case, version, "I"] + [""] * 21) + "\r")
        data["DRUG"] += ["$".join([report, case, str(n), role, drug] + [""] * 15) + "\r" for n, role in ((1, "PS"), (2, "C"))]
        data["OUTC"] += [f"{report}${case}${code}\r" for code in outcomes]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for table, lines in data.items():
            archive.writestr(f"ASCII/{table}{stem}.txt", "\n".join(lines) + "\n")
        archive.writestr("README.pdf", b"notes")
        archive.writestr(f"Deleted/DELETE{stem}.txt", "\n" + "".join(f"{c}\r\n" for c in deleted))
    return bytearray(buffer.getvalue())


def _folder(spark, path, sf001, archives):
    spark.createDataFrame(archives, "archive string, quarter string, allow_missing_deleted boolean, content binary").write.parquet(f"{path}/landed_archives.parquet")
    read_table(spark, sf001, "archive_layouts").write.parquet(f"{path}/archive_layouts.parquet")
    spark.createDataFrame([("OLDNAME", 1, "matched", "exact")], "name_key string, rxcui long, status string, matched_via string").write.parquet(f"{path}/drug_map_cache.parquet")
    spark.createDataFrame([("NEWNAME", 1), ("OTHER", 2), ("OLDNAME", 9)], "name string, rxcui long").write.parquet(f"{path}/name_vocabulary.parquet")
    return str(path)


def test_shares_follow_revised_deleted_and_returned_cases(spark, sf001, tmp_path):
    first = [("10", "1", "Oldname", ["DE", "DE"]), ("20", "1", "newname", ["HO"]), ("30", "1", "OTHER", ["DE"]), ("40", "1", "OTHER", []), ("50", "1", "other", ["HO"])]
    second = [("10", "2", "Oldname", ["HO"]), ("50", "2", "other", ["HO", "DE"]), ("60", "1", "unknown", ["DE"])]
    archives = [
        ("inbox/b.zip", "2026q2", None, _archive("26Q2", second, deleted=["30"])),
        ("inbox/a.zip", "2026q1", None, _archive("26Q1", first, deleted=["50"])),  # 50 is reported again later
        ("inbox/refused.zip", "2026q2", None, _archive("26Q2", [], deleted=["10"])[:-30]),
    ]
    folder = _folder(spark, tmp_path, sf001, archives)
    assert {tuple(r) for r in drug_outcomes(spark, folder).collect()} == {(1, "HO", 2, 2, 1.0), (2, "HO", 1, 2, 0.5), (2, "DE", 1, 2, 0.5)}
    # Archives keep their names, also with folders in them, and no line is lost.
    loaded = {(r.archive, r.table_name): r.rows_loaded for r in load_landed_archives(spark, folder).collect()}
    assert loaded["inbox/a.zip", "demo"] == 5 and loaded["inbox/b.zip", "outc"] == 4
