"""Differences between sources against a sum over all terms; all texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from pvsignals.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, counts int, value long"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows):
    texts = defaultdict(list)
    for _, text, lang, source, *_ in rows:
        words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in TERM.findall(text or "")]
        texts[lang or "", source or ""].append(words)
    out = []
    for lang in {g[0] for g in texts}:
        sources = {s: Counter(w for t in ts for w in t) for (x, s), ts in texts.items() if x == lang}
        docs = Counter(w for (x, _), ts in texts.items() if x == lang for t in ts for w in set(t))
        kept = [w for w, n in docs.items() if n >= 10]

        def shares(counts):
            total = sum(counts[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (counts[w] + 2) // total for w in kept}

        share, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for s, p in share.items():
            pairs = [(o, sum(gap(p[w], q[w]) for w in kept)) for o, q in share.items() if o != s]
            terms = [(w, gap(p[w], whole[w])) for w in kept if sources[s][w] and p[w] > whole[w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{chr(97 + i % 26)}{'xyz'[i % 3]}{'ab' * (i // 26)}" for i in range(120)] + ["Été", "été", "ﬁ", "日本"]
    rows = []
    for i in range(600):
        source = rng.choice(["a", "b", "", None, "ü", "c", "d"])
        pool = words if source in ("a", None) else words[rng.randrange(3) * 20 :]
        rows.append((i, " ".join(rng.choice(pool).title() for _ in range(rng.randrange(40))), rng.choice(["en", "en", None, "fr"]), source))
    rows += [(1, None, "en", "only nulls"), (1, "12 -- _", "de", "no words"), (2, "rare", "de", "x"), (3, "one " * 30_000, "en", "long"), (3, "lone", "xx", "y")]
    return [(*r, "t", 1, 2) for r in rows]


def test_differences_equal_a_sum_over_all_terms(spark):
    rows = made_up_rows()
    got = divergence.compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_empty_table(spark):
    assert divergence.compare_sources(spark.createDataFrame(made_up_rows(), SCHEMA).filter(F.lit(False))).count() == 0


def test_counts_stay_whole_when_passed_on_early(monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 2)
    texts = ["a b c a", "a d", "b b e f g", ""] * 5
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 20, "source": ["s"] * 20, "text": [t.encode() for t in texts]})
    n, docs = Counter(), Counter()
    for part in divergence._count(iter([batch])):
        for row in part.to_pylist():
            n[row["term"]] += row["n"]
            docs[row["term"]] += row["docs"]
    assert n == Counter(w for t in texts for w in t.split()) and docs == Counter(w for t in texts for w in set(t.split()))
