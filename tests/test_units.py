"""Small hand-built inputs with known answers: statistics, case scenarios, names, lines,
profiles, embeddings and search."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvsignals.functions.embedding import STUB_MODEL, stub_vector
from pvsignals.functions.stats import with_statistics
from pvsignals.operators import names as N
from pvsignals.operators import profiles as P
from pvsignals.operators import search as X
from pvsignals.operators.cases import CaseMerge
from pvsignals.sources import lines as L
from pvsignals.operators import quality as Q

CELLS = "a long, b long, c long, d long"


def test_golden_statistics(spark):
    cells = spark.createDataFrame([(7, 2, 4, 7), (4, 2, 7, 7), (3, 2, 2, 13)], CELLS)
    got = {(r.a, r.b): r for r in with_statistics(cells).collect()}
    r = got[(7, 2)]
    assert (r.prr, r.prr_ci_low, r.prr_ci_high) == (2.138889, 0.908535, 5.035408)
    assert (r.ror, r.ror_ci_low, r.ror_ci_high, r.chi_square) == (6.125, 0.83337, 45.016769, 3.430262)
    r = got[(4, 2)]
    assert (r.prr, r.ror, r.ror_ci_low, r.chi_square) == (1.333333, 2.0, 0.272121, 0.47138)
    r = got[(3, 2)]
    assert (r.prr, r.prr_ci_low, r.ror, r.ror_ci_high, r.chi_square) == (4.5, 1.029085, 9.75, 99.963705, 4.355556)


def test_undefined_statistics_are_null(spark):
    cells = spark.createDataFrame([(0, 5, 5, 5), (5, 5, 0, 5), (5, 0, 5, 5), (0, 0, 5, 5)], CELLS)
    got = {(r.a, r.b, r.c, r.d): r for r in with_statistics(cells).collect()}
    assert got[(0, 5, 5, 5)].prr is None and got[(0, 5, 5, 5)].ror is None
    assert got[(5, 5, 0, 5)].prr is None and got[(5, 5, 0, 5)].prr_ci_low is None
    assert got[(5, 0, 5, 5)].ror is None and got[(5, 0, 5, 5)].prr is not None
    assert got[(0, 0, 5, 5)].chi_square is None


def test_large_cells_do_not_overflow(spark):
    cells = spark.createDataFrame([(9668, 100000, 200000, 482678)], CELLS)
    assert with_statistics(cells).first().chi_square > 0


# One case per scenario: sightings (caseid, version, quarter, primaryid) and deletions.
SIGHTINGS = [
    ("1", "1", "2026q1", "11"), ("1", "2", "2026q1", "12"),
    ("2", "1", "2026q1", "21"),
    ("3", "1", "2025q4", "31"), ("3", "2", "2026q2", "32"),
    ("4", "1", "2026q1", "41"), ("4", "2", "2026q2", "42"),
    ("5", "2", "2026q1", "52"), ("5", "1", "2026q2", "51"),
    ("6", "1", "2026q1", "61"), ("6", "1", "2026q2", "62"),
    ("8", "1", "2026q1", "81"), ("8", "1", "2026q1", "81"),
    ("9", "9", "2026q1", "99"), ("9", "10", "2026q2", "910"),
    ("10", "1", "2025q1", "101"), ("10", "2", "2025q3", "102"),
    ("11", "9", "2010q1", "119"), ("11", "1", "2026q2", "111"),
    ("12", None, "2010q1", "120"), ("12", "1", "2011q1", "121"),
    ("13", None, "2009q3", "130"), ("13", None, "2010q2", "131"),
]
DELETIONS = [("2026q2", "2"), ("2026q1", "3"), ("2026q2", "4"), ("2026q1", "7"), ("2025q2", "10"), ("2025q4", "10")]
EXPECTED = {
    "1": ("2026q1", "12"), "3": ("2026q2", "32"), "5": ("2026q1", "52"), "6": ("2026q2", "62"),
    "8": ("2026q1", "81"), "9": ("2026q2", "910"), "11": ("2026q2", "111"), "12": ("2011q1", "121"),
    "13": ("2010q2", "131"),
}


def _merge(spark, sightings=SIGHTINGS, partitions=1):
    demo = spark.createDataFrame(sightings, "caseid string, caseversion string, quarter string, primaryid string")
    dels = spark.createDataFrame(DELETIONS, "quarter string, caseid string")
    return CaseMerge(demo.repartition(partitions), dels)


def test_case_scenarios(spark):
    m = _merge(spark)
    got = {r.caseid: (r.quarter, r.primaryid) for r in m.current.collect()}
    assert got == EXPECTED
    status = {r.caseid: r.status for r in m.judgements.collect()}
    assert status == {"2": "deleted", "3": "resurrected", "4": "deleted", "7": "never_seen", "10": "deleted"}
    s = m.stats().first()
    assert s.duplicate_sightings + s.superseded_sightings + s.unique_cases_seen == s.version_sightings
    assert s.current_cases + s.deleted_cases == s.unique_cases_seen
    assert s.duplicate_sightings == 1


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_merge_does_not_depend_on_row_order(spark, partitions):
    rev = list(reversed(SIGHTINGS))
    got = {r.caseid: (r.quarter, r.primaryid) for r in _merge(spark, rev, partitions).current.collect()}
    assert got == EXPECTED


def test_name_mapping_fixture(spark):
    vocab = spark.createDataFrame(
        [("EXAMPLINE", 1001), ("EXAMPLEDRUG", 1002), ("METFORMIN", 6809), ("IBUPROFEN", 5640)], "name string, rxcui long"
    )
    drugs = spark.createDataFrame(
        [("EXAMPLEDRUG", "EXAMPLINE"), ("IBUPROFEN", None), ("METFORMIN HYDROCHLORIDE", None), ("MYSTERY TONIC 5000", None)],
        "drugname string, prod_ai string",
    )
    empty = spark.createDataFrame([], "name_key string, rxcui long, status string, matched_via string")
    keys = N.distinct_name_keys(drugs)
    resolved = N.resolve_names(N.pending_name_keys(keys, empty), vocab)
    dmap = N.extend_drug_map(empty, resolved)
    via = {r.name_key: (r.rxcui, r.matched_via) for r in dmap.collect()}
    assert via["METFORMIN HYDROCHLORIDE"] == (6809, "salt_stripped")
    assert via["IBUPROFEN"] == (5640, "exact")
    assert via["MYSTERY TONIC 5000"] == (None, None)
    cov = N.mapping_coverage(drugs, dmap, keys).first()
    assert cov.mapped_rate == 0.75 and cov.distinct_keys == 5 and not cov.meets_80pct_target
    assert N.pending_name_keys(keys, dmap).count() == 0
    assert [r.name_key for r in N.pending_name_batch(N.pending_name_keys(keys, empty), 2).collect()] == [
        "EXAMPLEDRUG", "EXAMPLINE",
    ]


def test_cleaning_is_applied_once(spark):
    df = spark.createDataFrame([("a. .",), ("  sodium\tchloride ",), ("ß",), ("SODIUM",), (" ",)], "drugname string")
    got = {r.drugname: r.name_key for r in N.clean_drug_names(df).collect()}
    assert got["a. ."] == "A."
    assert got["  sodium\tchloride "] == "SODIUM CHLORIDE"
    assert got["ß"] == "SS"
    assert got[" "] is None
    cands = {r.name_key: r.candidates for r in N.name_candidates(N.distinct_name_keys(df.withColumn("prod_ai", F.lit(None).cast("string")))).collect()}
    assert cands["SODIUM CHLORIDE"] == ["SODIUM CHLORIDE", "SODIUM"]
    assert cands["SODIUM"] == ["SODIUM"]


def _lines(spark, quarter, table, header, data):
    member = f"ASCII/{table.upper()}{quarter[2:4]}Q{quarter[-1]}.txt"
    rows = [(quarter, member, 1, header)] + [(quarter, member, i + 2, d) for i, d in enumerate(data)]
    return spark.createDataFrame(rows, "quarter string, member string, line_no long, line string")


def test_line_edge_cases(spark):
    # Made-up lines for the test: a surplus field, a split record, a CR inside a field, blanks.
    lines = _lines(
        spark, "2026q2", "outc", "PRIMARYID$CASEID$OUTC_COD\r",
        ["1$2$HO\r", "1$2$HO$X\r", "1$2$HO\rX\r", "   \r", "", "1$2$", "DS\r"],
    )
    judged = L.judged_lines(spark, lines)
    got = {r.line_no: r.status for r in judged.collect()}
    assert got == {2: "parsed", 3: "field_count_mismatch", 4: "parsed", 5: "blank", 6: "blank", 7: "parsed",
                   8: "field_count_mismatch"}
    checked = {r.line_no: r.reasons for r in Q.validate(L.parsed_lines(judged)).collect()}
    assert checked[7] == ["missing_required:outc_cod"]
    assert checked[4] == ["vocab_violation:outc_cod"]


def test_legacy_trailing_delimiter(spark):
    lines = _lines(spark, "2011q3", "reac", "ISR$PT\r", ["5001$Nausea$\r", "5001$Nausea\r", "5001$Nausea$EXTRA$\r"])
    got = {r.line_no: r.status for r in L.judged_lines(spark, lines).collect()}
    assert got == {2: "parsed", 3: "parsed", 4: "field_count_mismatch"}
    parsed = L.parsed_lines(L.judged_lines(spark, lines))
    staged = {r.line_no: (r.primaryid, r.pt, r.caseid) for r in L.harmonize(parsed, "reac").collect()}
    assert staged[2] == ("5001", "Nausea", None)


def test_deletion_lists(spark):
    rows = [("2026q2", "Deleted/DELETE26Q2.txt", i + 1, v) for i, v in enumerate(["", "10172236\r", "OOPS-123", " 10923325 ", "10172236", "¹²³"])]
    dl = L.deletion_lines(spark.createDataFrame(rows, "quarter string, member string, line_no long, line string"))
    assert sorted(r.caseid for r in L.deletion_ids(dl).collect()) == ["10172236", "10923325"]
    assert [r.line_no for r in L.deletion_rejects(dl).collect()] == [3, 6]
    c = L.deletion_counts(dl).first()
    assert (c.listed_ids, c.distinct_ids, c.blank_lines, c.invalid_lines) == (3, 2, 1, 2)


def test_profile_text_is_byte_exact(spark):
    top = spark.createDataFrame(
        [(100, 1, "Nausea", 9, 4.5), (100, 2, "Headache", 3, 1.2), (100, 3, "Rash", 3, 1.2), (200, 1, "Meningioma", 12, None)],
        "rxcui long, rank int, pt string, a long, ror_ci_low double",
    )
    names = spark.createDataFrame([(100, "ALPHACILLIN"), (200, "BETADRUG")], "rxcui long, display_name string")
    got = {r.rxcui: r for r in P.render_profiles(top, names, F.lit("2026q2")).collect()}
    want = (
        "profile-version: 1\nrxcui: 100\ndrug: ALPHACILLIN\ncutoff: 2026q2\nsignals: 3\n"
        "top reactions by ror_ci_low:\n- Nausea (a=9, ror_ci_low=4.5)\n- Headache (a=3, ror_ci_low=1.2)\n"
        "- Rash (a=3, ror_ci_low=1.2)\n"
    )
    assert got[100].profile_text == want
    assert got[100].profile_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert got[200].profile_text.endswith("- Meningioma (a=12, ror_ci_low=n/a)\n")


@pytest.mark.parametrize("value,text", [(12.0, "12.0"), (0.0005, "0.0005"), (5e-05, "5e-05"), (1.2e-05, "1.2e-05"), (2.931612, "2.931612"), (1e-06, "1e-06")])
def test_numbers_print_like_python(spark, value, text):
    from pvsignals.functions.numbers import python_repr_6

    assert repr(value) == text
    assert spark.createDataFrame([(value,)], "v double").select(python_repr_6(F.col("v"))).first()[0] == text


def test_stub_embedding_is_unit_and_deterministic(spark):
    v = stub_vector("stub-shake256-v1", "hello")
    raw = hashlib.shake_256(b"stub-shake256-v1\x00hello").digest(1536)
    x = np.frombuffer(raw, dtype="<u4") / 2**31 - 1
    assert np.allclose(v, x / np.linalg.norm(x))
    df = spark.createDataFrame([("hello",), ("hello",), ("other",)], "t string")
    from pvsignals.functions.embedding import stub_embedding

    vecs = [np.array(r[0]) for r in df.select(stub_embedding(F.lit("stub-shake256-v1"), F.col("t"))).collect()]
    assert np.allclose(vecs[0], vecs[1]) and not np.allclose(vecs[0], vecs[2])
    assert abs(np.linalg.norm(vecs[0]) - 1) < 1e-6
    assert np.allclose(vecs[0], stub_vector(STUB_MODEL, "hello"), atol=1e-6)


def _profiles(spark):
    rows = []
    for i in range(40):
        text = f"profile-version: 1\nrxcui: {i}\ndrug: DRUG{i}\n" + ("- Meningioma\n" if i == 7 else "- Nausea\n")
        rows.append(("2026q2", i, f"DRUG{i}", text, hashlib.sha256(text.encode()).hexdigest(), None, None, None))
    schema = ("cutoff_quarter string, rxcui long, display_name string, profile_text string, profile_sha256 string, "
              "embedding array<float>, embedded_sha string, model string")
    return spark.createDataFrame(rows, schema)


def test_refresh_then_search(spark, tmp_path):
    first = P.refresh_embeddings(_profiles(spark))
    assert first.where("refreshed").count() == 40
    path = str(tmp_path / "p")
    first.drop("refreshed").write.parquet(path)
    stored = spark.read.parquet(path)
    assert P.refresh_embeddings(stored).where("refreshed").count() == 0
    text = stored.where("rxcui = 3").first().profile_text
    reqs = spark.createDataFrame([(1, text, None, 3, "stub-shake256-v1"), (2, "any", "MENINGIOMA", 5, "stub-shake256-v1")],
                                 "request_id long, query_text string, must_contain string, k int, model string")
    rv = X.request_vectors(reqs, "stub-shake256-v1")
    cands = X.candidate_profiles(stored, "stub-shake256-v1")
    hits = X.exact_search(rv, cands).where("request_id = 1").orderBy("rank").collect()
    assert hits[0].rxcui == 3 and abs(hits[0].distance) < 1e-6 and len(hits) == 3
    filtered = X.exact_search(rv, cands, must_contain=True).collect()
    assert [(r.request_id, r.rxcui) for r in filtered] == [(2, 7)]


def _recall(exact, got):
    per_req = {}
    for key in exact:
        per_req.setdefault(key[0], []).append(key in got)
    return sum(sum(v) / len(v) for v in per_req.values()) / len(per_req)


def _hits(found):
    return {(r.request_id, r.rxcui, r.cutoff_quarter) for r in found.collect()}


def test_approximate_search_recall(spark, sf001, tmp_path):
    from pvsignals.plans.tables import read_table

    reqs = X.request_vectors(read_table(spark, sf001, "search_requests"), "stub-shake256-v1")
    cands = X.candidate_profiles(read_table(spark, sf001, "stored_profiles"), "stub-shake256-v1")
    exact = {(r.request_id, r.rxcui, r.cutoff_quarter) for r in X.exact_search(reqs, cands).collect()}
    X.build_index(cands, f"{tmp_path}/index")
    got = _hits(X.approx_search(reqs, spark, f"{tmp_path}/index"))
    assert _recall(exact, got) >= 0.9
    assert _hits(X.approx_search(reqs, spark, f"{tmp_path}/index")) == got


def _clustered(spark, n, requests, seed=3):
    """Vectors around 40 centres, as texts on the same subjects have; made up for the test."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((40, 32))
    around = lambda m: (centres[rng.integers(0, 40, m)] + 0.4 * rng.standard_normal((m, 32))).tolist()
    profiles = [("2026q2", i, f"DRUG{i}", "text", v) for i, v in enumerate(around(n))]
    asked = [(i, 5, v) for i, v in enumerate(around(requests))]
    return spark.createDataFrame(asked, "request_id long, k int, q array<double>"), spark.createDataFrame(
        profiles, "cutoff_quarter string, rxcui long, display_name string, text_lc string, embedding array<float>")


def test_index_visits_few_cells_of_clustered_vectors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(X, "PROFILES_PER_PLACE", 100)  # large cells are held in parts
    monkeypatch.setattr(X, "REQUESTS_PER_PLACE", 20)
    reqs, cands = _clustered(spark, 3000, 60)
    exact = _hits(X.exact_search(reqs, cands))
    assert len(exact) == 300
    X.build_index(cands, f"{tmp_path}/index")
    assert _recall(exact, _hits(X.approx_search(reqs, spark, f"{tmp_path}/index"))) >= 0.9
    cells = spark.read.parquet(f"{tmp_path}/index/cells").collect()
    placed = spark.read.parquet(f"{tmp_path}/index/profiles")
    assert placed.count() == 3000 and cells[0].visits < len(cells) / 5


def test_search_among_no_profiles(spark, tmp_path):
    reqs, cands = _clustered(spark, 3, 3)
    none = cands.where("rxcui < 0")
    X.build_index(none, f"{tmp_path}/index")
    assert X.exact_search(reqs, none).count() == X.approx_search(reqs, spark, f"{tmp_path}/index").count() == 0


def test_drug_map_only_grows(spark, tmp_path):
    from pvsignals.plans.load import map_names

    vocab = spark.createDataFrame([("IBUPROFEN", 5640)], "name string, rxcui long")
    cached = spark.createDataFrame([("ASPIRIN", None, "no_match", None)], "name_key string, rxcui long, status string, matched_via string")
    keys = spark.createDataFrame([("ASPIRIN",), ("IBUPROFEN",), ("NEWDRUG",)], "name_key string")
    path = str(tmp_path / "drug_map")
    first = {r.name_key: (r.rxcui, r.status) for r in map_names(spark, keys, cached, vocab, path).collect()}
    assert first == {"ASPIRIN": (None, "no_match"), "IBUPROFEN": (5640, "matched"), "NEWDRUG": (None, "no_match")}
    again = map_names(spark, keys, cached, vocab, path)
    assert again.count() == 3


def _brute_force_search(sf_dir, must_contain):
    import pandas as pd

    reqs = pd.read_parquet(f"{sf_dir}/search_requests.parquet")
    profs = pd.read_parquet(f"{sf_dir}/stored_profiles.parquet").drop_duplicates(["cutoff_quarter", "rxcui"])
    out = {}
    for r in reqs.itertuples():
        if r.model != "stub-shake256-v1" or (must_contain and r.must_contain is None):
            continue
        q = stub_vector(r.model, r.query_text)
        cands = profs[(profs.model == r.model) & profs.embedding.notna()]
        if must_contain:
            cands = cands[cands.profile_text.str.lower().str.contains(r.must_contain.lower(), regex=False)]
        rows = []
        for c in cands.itertuples():
            e = np.asarray(c.embedding, dtype=np.float64)
            rows.append((1 - float(q @ e) / (np.linalg.norm(q) * np.linalg.norm(e)), c.rxcui, c.cutoff_quarter))
        rows.sort()
        for rank, (d, rx, cq) in enumerate(rows[: r.k], start=1):
            out[(r.request_id, rank)] = (rx, cq, d)
    return out


@pytest.mark.parametrize("must_contain", [False, True])
def test_search_matches_brute_force(spark, sf001, must_contain):
    from pvsignals.plans import profiles

    query = profiles.profile_search_filtered if must_contain else profiles.profile_search
    got = {(r.request_id, r["rank"]): (r.rxcui, r.cutoff_quarter, r.distance) for r in query(spark, sf001).collect()}
    want = _brute_force_search(sf001, must_contain)
    assert got.keys() == want.keys()
    for key, (rx, cq, d) in want.items():
        assert got[key][:2] == (rx, cq)
        assert abs(got[key][2] - d) < 1e-9


def test_embed_and_refresh_match_python(spark, sf001):
    import pandas as pd

    from pvsignals.plans import profiles

    stored = pd.read_parquet(f"{sf001}/stored_profiles.parquet").drop_duplicates(["cutoff_quarter", "rxcui"])
    by_key = {(r.cutoff_quarter, r.rxcui): r for r in stored.itertuples()}
    for r in profiles.embed_profiles(spark, sf001).collect():
        want = stub_vector("stub-shake256-v1", by_key[(r.cutoff_quarter, r.rxcui)].profile_text)
        assert np.allclose(np.asarray(r.embedding), want, atol=1e-7)
    refreshed = profiles.refresh_embeddings(spark, sf001).collect()
    assert len(refreshed) == len(stored)
    for r in refreshed:
        s = by_key[(r.cutoff_quarter, r.rxcui)]
        stale = (s.embedding is None or s.embedded_sha is None or s.embedded_sha != s.profile_sha256
                 or s.model is None or s.model != "stub-shake256-v1")
        assert r.refreshed == stale
        if stale:
            assert r.embedded_sha == s.profile_sha256 and r.model == "stub-shake256-v1"
        else:
            assert r.embedded_sha == s.embedded_sha and np.allclose(np.asarray(r.embedding), np.asarray(s.embedding))


def test_harmonize_names_fields_by_era_aliases(spark):
    legacy_h = ("ISR$CASE$I_F_COD$FOLL_SEQ$IMAGE$EVENT_DT$MFR_DT$FDA_DT$REPT_COD$MFR_NUM$MFR_SNDR$AGE$AGE_COD$GNDR_COD$"
                "E_SUB$WT$WT_COD$REPT_DT$OCCP_COD$DEATH_DT$TO_MFR$CONFID$REPORTER_COUNTRY\r")
    legacy = "5001$77$I$$IMG$2010$$20100101$EXP$$$40$YR$F$Y$$$2010$MD$$$N$GB$\r"
    bom_h = ("ï»¿PRIMARYID$CASEID$CASEVERSION$I_F_CODE$EVENT_DT$MFR_DT$INIT_FDA_DT$FDA_DT$REPT_COD$MFR_NUM$MFR_SNDR$"
             "AGE$AGE_COD$GNDR_COD$E_SUB$WT$WT_COD$REPT_DT$TO_MFR$OCCP_COD$REPORTER_COUNTRY$OCCR_COUNTRY\r")
    modern = "6001$88$2$I$$$$$PER$$$$$M$$$$$$$$FR\r"
    rows = [
        ("2011q3", "ascii/DEMO11Q3.TXT", 1, legacy_h), ("2011q3", "ascii/DEMO11Q3.TXT", 2, legacy),
        ("2013q1", "ascii/DEMO13Q1.txt", 1, bom_h), ("2013q1", "ascii/DEMO13Q1.txt", 2, modern),
    ]
    lines = spark.createDataFrame(rows, "quarter string, member string, line_no long, line string")
    judged = L.judged_lines(spark, lines)
    assert {r.status for r in judged.collect()} == {"parsed"}
    staged = {r.quarter: r for r in L.harmonize(L.parsed_lines(judged), "demo").collect()}
    old = staged["2011q3"]
    assert (old.primaryid, old.caseid, old.caseversion, old.sex, old.image, old.reporter_country) == (
        "5001", "77", None, "F", "IMG", "GB")
    assert old.init_fda_dt is None and old.lit_ref is None
    new = staged["2013q1"]
    assert (new.primaryid, new.caseid, new.caseversion, new.sex, new.occr_country, new.auth_num) == (
        "6001", "88", "2", "M", "FR", None)
    reasons = {r.quarter: r.reasons for r in Q.validate(L.parsed_lines(judged)).collect()}
    assert reasons == {"2011q3": [], "2013q1": []}


def test_certification_fails_on_drift(spark):
    good = spark.createDataFrame([("2026q2", "1", "10")], "quarter string, primaryid string, caseid string")
    report = Q.certify(good, ["quarter", "primaryid", "caseid"], {"quarter", "primaryid", "caseid"})
    assert all(r.ok for r in report.collect())
    Q.assert_certified(report)
    # A NULL report id and a column out of order must both fail.
    bad = spark.createDataFrame([("2026q2", "10", None)], "quarter string, caseid string, primaryid string")
    report = Q.certify(bad, ["quarter", "primaryid", "caseid"], {"quarter", "primaryid", "caseid"})
    assert {r.position for r in report.collect() if not r.ok} == {2, 3}
    with pytest.raises(Q.CertificationError):
        Q.assert_certified(report)


def test_sync_keeps_vectors_and_is_idempotent(spark):
    schema = ("cutoff_quarter string, rxcui long, display_name string, profile_text string, profile_sha256 string, "
              "embedding array<float>, embedded_sha string, model string")
    stored = spark.createDataFrame(
        [
            ("2025q3", 1, "A", "old a", "h0", [1.0], "h0", "stub-shake256-v1"),
            ("2026q2", 1, "A", "a", "h1", [0.5], "h1", "stub-shake256-v1"),
            ("2026q2", 1, "A", "a", "h1", [0.5], "h1", "stub-shake256-v1"),
            ("2026q2", 2, "B", "b", "h2", None, None, None),
        ],
        schema,
    )
    fresh = spark.createDataFrame(
        [("2026q2", 1, "A", "a2", "h9"), ("2026q2", 3, "C", "c", "h3")],
        "cutoff_quarter string, rxcui long, display_name string, profile_text string, profile_sha256 string",
    )
    once = P.sync_profiles(stored, fresh)
    got = {(r.cutoff_quarter, r.rxcui): r for r in once.collect()}
    assert set(got) == {("2025q3", 1), ("2026q2", 1), ("2026q2", 3)}
    assert got[("2026q2", 1)].profile_text == "a2" and got[("2026q2", 1)].embedding == [0.5]
    assert got[("2026q2", 3)].embedding is None and got[("2025q3", 1)].profile_text == "old a"
    counts = P.sync_counts(stored, fresh).first()
    assert (counts.built, counts.removed) == (2, 1)
    twice = P.sync_profiles(once, fresh)

    def rows(df):
        return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)

    assert rows(twice) == rows(once)


def test_rankings_order_and_nulls(spark):
    from pvsignals.operators import signals as S

    stats = spark.createDataFrame(
        [(1, "b", 5, 2.0, 1.5), (1, "a", 3, 2.0, 1.5), (1, "c", 4, None, None), (2, "a", 9, 3.0, 2.5), (2, "z", 3, 1.0, 0.1)],
        "rxcui long, pt string, a long, ror double, ror_ci_low double",
    )
    per_drug = [(r.rxcui, r["rank"], r.pt) for r in S.top_signals_per_drug(stats, 2).orderBy("rxcui", "rank").collect()]
    assert per_drug == [(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 2, "z")]
    with_null = [(r["rank"], r.pt) for r in S.top_signals_per_drug(stats, 5).where("rxcui = 1").orderBy("rank").collect()]
    assert with_null[-1] == (3, "c")
    overall = [(r["rank"], r.rxcui, r.pt) for r in S.top_signals(stats, 3).orderBy("rank").collect()]
    assert overall == [(1, 2, "a"), (2, 1, "a"), (3, 1, "b")]
    assert S.top_signals(stats, 25).count() == 4


def test_vocabulary_repeats_and_cached_misses(spark):
    vocab = spark.createDataFrame(
        [("ASPIRIN", 20), ("ASPIRIN", 10), ("ASPIRIN", 10), ("METFORMIN", 6809), ("aspirin", 1)], "name string, rxcui long"
    )
    cache = spark.createDataFrame([("METFORMIN", None, "no_match", None)], "name_key string, rxcui long, status string, matched_via string")
    keys = spark.createDataFrame([("ASPIRIN",), ("METFORMIN",), ("ASPIRIN SODIUM",)], "name_key string")
    resolved = {r.name_key: (r.rxcui, r.matched_via) for r in N.resolve_names(N.pending_name_keys(keys, cache), vocab).collect()}
    # The cached miss is an answer: it is not looked up again even though the vocabulary has it now.
    assert resolved == {"ASPIRIN": (10, "exact"), "ASPIRIN SODIUM": (10, "salt_stripped")}
    dmap = {r.name_key: r.status for r in N.extend_drug_map(cache, N.resolve_names(N.pending_name_keys(keys, cache), vocab)).collect()}
    assert dmap["METFORMIN"] == "no_match"
