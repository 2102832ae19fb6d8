"""When pairs became signals, on a small made-up history, and the spells behind it."""

import pytest

from pvsignals.operators.cases import CaseMerge
from pvsignals.operators.onsets import case_spells, cutoffs
from pvsignals.plans.signals import signal_onsets, signal_stats
from tests.test_units import DELETIONS, SIGHTINGS


def test_spells_equal_a_merge_at_every_quarter(spark):
    demo = spark.createDataFrame(SIGHTINGS, "caseid string, caseversion string, quarter string, primaryid string")
    deleted = spark.createDataFrame(DELETIONS, "quarter string, caseid string")
    spells = case_spells(demo, deleted).collect()
    quarters = cutoffs(demo, deleted)
    assert quarters == sorted(int(q[:4] + q[5]) for q in {s[2] for s in SIGHTINGS} | {d[0] for d in DELETIONS})
    for q in quarters:
        label = f"{q // 10}q{q % 10}"
        want = CaseMerge(demo.where(demo.quarter <= label), deleted.where(deleted.quarter <= label)).current.collect()
        live = {(s.caseid, s.quarter, s.primaryid) for s in spells if s.since <= q and (s.until is None or s.until > q)}
        assert live == {(r.caseid, r.quarter, r.primaryid) for r in want}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Five cases of a drug with a rash; three are deleted in the second quarter and reported again in the third."""
    groups = [("A", "Rash", 5), ("A", "Headache", 1), ("B", "Rash", 1), ("B", "Headache", 20)]
    first = [(f"{d}{r}{i}", d, r) for d, r, n in groups for i in range(n)]
    back = first[:3]
    sights = [("2025q1", *c) for c in first] + [("2025q3", *c) for c in back]
    tables = {
        "demo_history": ([(q, f"{c}-{q}", c, "1" if q == "2025q1" else "2") for q, c, _, _ in sights], "quarter string, primaryid string, caseid string, caseversion string"),
        "drug_history": ([(q, f"{c}-{q}", None, d) for q, c, d, _ in sights], "quarter string, primaryid string, prod_ai string, drugname string"),
        "reac_history": ([(q, f"{c}-{q}", r) for q, c, _, r in sights], "quarter string, primaryid string, pt string"),
        "deleted_history": ([("2025q2", c) for c, _, _ in back] + [("2025q4", "never seen")], "quarter string, caseid string"),
        "drug_map_cache": ([("A", 1, "matched", "exact")], "name_key string, rxcui long, status string, matched_via string"),
        "name_vocabulary": ([("B", 2)], "name string, rxcui long"),
    }
    path = str(tmp_path_factory.mktemp("history"))
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_a_signal_that_lapsed_and_returned(spark, folder):
    found = {(r.rxcui, r.pt): tuple(r)[2:] for r in signal_onsets(spark, folder).collect()}
    low = signal_stats(spark, folder).where("rxcui = 1 AND pt = 'Rash'").first().ror_ci_low
    assert found[1, "Rash"] == ("2025q1", "2025q4", 3, 5, low, True)
    assert set(found) == {(1, "Rash"), (2, "Headache")}


def test_current_onsets_are_the_current_signals(spark, sf001):
    current = signal_onsets(spark, sf001).where("is_current").select("rxcui", "pt").collect()
    assert {tuple(r) for r in current} == {tuple(r) for r in signal_stats(spark, sf001).where("ror_ci_low > 1").select("rxcui", "pt").collect()}
