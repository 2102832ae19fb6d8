"""Removal of repeated passages against a search for every window; all texts are made up for the test."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvsignals.llm import jobs, passages

SCHEMA = "doc_id long, text string, id long, mark long, spans string"


def expected(rows):
    order = [passages.NO_ID if r[0] is None else r[0] for r in rows]
    texts = [(r[1] or "").encode() for r in rows]
    first = {}
    for key, text in zip(order, texts):
        for i in range(len(text) - 49):
            window = text[i : i + 50]
            first[window] = min(first.get(window, key), key)
    out = []
    for row, key, text in zip(rows, order, texts):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < key:
                gone[i : i + 50] = True
        kept = np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
        out.append((row[0], len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def made_up_rows(n, seed):
    rng = random.Random(seed)
    pool = ["".join(rng.choice("abcdeé 日") for _ in range(rng.randrange(400))) for _ in range(12)]
    line = "this line stands in very many of the documents, word for word."
    rows = []
    for i in range(n):
        parts = []
        for _ in range(rng.randrange(6)):
            shared = rng.choice(pool)
            a = rng.randrange(len(shared) + 1)
            parts += [shared[a : a + rng.randrange(250)], "".join(rng.choice("uvwxyz") for _ in range(rng.randrange(70)))]
        rows.append((rng.randrange(3 * n), "".join(parts) + (line if i % 3 else "")))
    odd = [(None, pool[0]), (None, pool[0] + pool[1]), (4, None), (5, ""), (6, "x" * 49), (7, "x" * 50), (8, "x" * 51), (9, "x" * 30_000), (10, "ab" * 20_000), (11, "same line\n" * 500), (12, "same line\n" * 500)]
    return [(*r, 1, 2, "s") for r in rows + odd + rows[:5]]


def test_repeats_equal_a_search_for_every_window(spark, tmp_path):
    rows = made_up_rows(150, 1)
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted((tuple(r) for r in jobs.remove_passages(spark, str(tmp_path)).collect()), key=repr) == expected(rows)


@pytest.mark.parametrize("frequent", [False, True])
def test_parts_ranges_and_frequent_keys_do_not_change_the_result(spark, monkeypatch, frequent):
    rows = made_up_rows(120, 2)
    monkeypatch.setattr(passages, "RANGE_BYTES", 5_000)
    if frequent:  # every key counts as frequent
        monkeypatch.setattr(passages, "KEY_REGIONS", 0)
        monkeypatch.setattr(passages, "KEY_SHARE", 1e-9)
    cleaned = passages.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(7))
    got = cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected(rows)


def test_long_groups_are_compared_in_blocks_and_slices(monkeypatch):
    monkeypatch.setattr(passages, "SLICE", 300)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 500)
    rows = made_up_rows(60, 3)
    texts = [(r[1] or "").encode() for r in rows]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    pieces = list(passages._regions(data, ends, np.zeros(0, np.uint64)))
    r = {k: np.concatenate([p[k] for p in pieces]) for k in pieces[0]}
    order = np.array([passages.NO_ID if x[0] is None else x[0] for x in rows])
    begins = np.concatenate([[0], ends])[r["text"]]
    taken = data[passages._spread(r["start"], r["size"])]
    got = passages._repeats(taken, r["key"], order[r["text"]], r["text"], r["start"] - begins, r["size"])
    gone = [np.zeros(len(t), bool) for t in texts]
    for _, text, start, stop in zip(*got):
        gone[text][start:stop] = True
    found = sorted((x[0], len(t), int(g.sum())) for x, t, g in zip(rows, texts, gone) if x[0] is not None)
    assert found == sorted(x[:3] for x in expected(rows) if x[0] is not None)


def test_only_windows_that_occur_again_are_sorted(monkeypatch):
    sorted_bytes, suffixes = [], passages._suffixes
    monkeypatch.setattr(passages, "_suffixes", lambda data: sorted_bytes.append(len(data)) or suffixes(data))
    rng = random.Random(5)
    noise = ["".join(rng.choice("uvwxyz") for _ in range(60)) for _ in range(101)]
    texts = [a + "all of the texts share these forty bytes" + b for a, b in zip(noise[:50], noise[50:])]
    texts.append(noise[100] + texts[0][:70])
    size, zeros = np.array([len(t) for t in texts]), np.zeros(51, np.int64)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    got = passages._repeats(data, zeros, np.arange(51), zeros, zeros, size)
    assert [x.tolist() for x in got] == [[50], [0], [60], [130]]
    assert sorted_bytes == [140]


def test_empty_table(spark):
    docs = spark.createDataFrame(made_up_rows(5, 4), SCHEMA)
    assert passages.remove_repeats(docs.filter(F.lit(False))).count() == 0
