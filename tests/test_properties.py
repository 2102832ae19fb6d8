"""Properties over many random inputs: every line is accounted for, and the case merge does
not depend on row order or partitioning.  Each example runs as one Spark job over a batch
of random cases, so few examples still cover many cases."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pvsignals.operators.cases import CaseMerge
from pvsignals.sources import lines as L

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

field = st.text(alphabet="ab1$ \r\t", max_size=6)
line = st.lists(field, min_size=0, max_size=5).map(lambda xs: "$".join(xs))


@SETTINGS
@given(st.lists(line, min_size=1, max_size=60), st.sampled_from([1, 3, 8]), st.sampled_from(["2026q2", "2011q3"]))
def test_every_line_is_accounted_for(spark, data, partitions, quarter):
    member = f"ASCII/OUTC{quarter[2:4]}Q{quarter[-1]}.txt"
    header = "PRIMARYID$CASEID$OUTC_COD\r" if quarter == "2026q2" else "ISR$OUTC_COD\r"
    rows = [(quarter, member, 1, header)] + [(quarter, member, i + 2, d) for i, d in enumerate(data)]
    df = spark.createDataFrame(rows, "quarter string, member string, line_no long, line string").repartition(partitions)
    c = L.member_line_counts(L.judged_lines(spark, df)).first()
    assert c.data_lines == len(data)
    assert c.blank_lines + c.parsed_lines + c.mismatched_lines == c.data_lines
    # The same judgement, line by line in plain Python.
    h = 3 if quarter == "2026q2" else 2
    texts = [d.removesuffix("\r") for d in data]
    blank = [t for t in texts if not t.strip()]
    parsed = [
        t for t in texts
        if t.strip() and (t.count("$") + 1 == h or (quarter < "2012q4" and t.count("$") == h and t.endswith("$")))
    ]
    assert c.blank_lines == len(blank)
    assert c.parsed_lines == len(parsed)


sighting = st.tuples(
    st.integers(1, 12).map(str),
    st.one_of(st.none(), st.integers(0, 4).map(str)),
    st.sampled_from(["2009q3", "2011q1", "2012q4", "2025q4", "2026q1", "2026q2"]),
    st.integers(1, 40).map(str),
)
deletion = st.tuples(st.sampled_from(["2025q4", "2026q1", "2026q2"]), st.integers(1, 15).map(str))


@SETTINGS
@given(st.lists(sighting, min_size=1, max_size=80), st.lists(deletion, max_size=10, unique=True), st.randoms())
def test_merge_ignores_order_and_partitioning(spark, sightings, deletions, rnd):
    def run(rows, parts):
        demo = spark.createDataFrame(rows, "caseid string, caseversion string, quarter string, primaryid string")
        dels = spark.createDataFrame(deletions, "quarter string, caseid string")
        m = CaseMerge(demo.repartition(parts), dels)
        return sorted(tuple(r) for r in m.current.collect()), m.stats().first()

    shuffled = list(sightings)
    rnd.shuffle(shuffled)
    a, s = run(sightings, 1)
    b, _ = run(shuffled, 5)
    assert a == b
    assert s.duplicate_sightings + s.superseded_sightings + s.unique_cases_seen == s.version_sightings == len(sightings)
    assert s.current_cases + s.deleted_cases == s.unique_cases_seen
