"""The hash tree and its proofs against a plain recomputation; all texts are made up for the test."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from pvsignals.llm import jobs, merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, leaf string, tree string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, lower=False):
    doc_id, text, lang, source, n_chars = row[:5]
    if lower and text is not None:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes):
    """The root, and for each node the siblings on its way, as (before, after) pairs."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(owners):
            first = i - i % 8
            step = ("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8]))
            for m in members:
                paths[m].append(step)
        owners = [sum(owners[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for g in names]
    trees = [climb([leaf_of(r) for r in m]) for m in members]
    root, tops = climb([t[0] for t in trees])
    out = []
    for group, (subroot, paths), top in zip(members, trees, tops):
        for row, path in zip(group, paths):
            proof = path + top
            altered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
            digest = leaf_of(row, altered)
            for before, after in proof:
                digest = sha(before + digest + after)
            out.append((row[0], leaf_of(row), subroot, root, sha("".join(b + a for b, a in proof)), digest, digest == root))
    return sorted(out, key=repr)


def made_up_rows():
    odd = [(None, "no id", "en", None, 3), (None, "no id", "en", None, 3), (7, None, None, "s", None), (8, "", "", "s", 0), (8, "ÄB c", "", "s", 4), (1, "X" * 50_000, "fr", "s", 1)]
    many = [(i * 3, f"Text {i}", lang, f"s{i % 4}", i) for lang, n in (("en", 700), ("de", 64), ("es", 65), ("aa", 513)) for i in range(n)]
    return [(*r, "x", "y", "z") for r in odd + many + [(5, "few", f"l{i}", "s", 1) for i in range(12)]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


def test_proofs_equal_a_plain_tree(spark, folder):
    assert sorted((tuple(r) for r in jobs.prove_documents(spark, folder).collect()), key=repr) == expected(made_up_rows())


def test_short_runs_exchange_their_tops_for_the_same_proofs(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    want = merkle.manifest(docs)
    got = merkle.manifest(docs, run_levels=1)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_empty_table_and_single_row(spark):
    docs = spark.createDataFrame(made_up_rows()[:1], SCHEMA)
    row = merkle.manifest(docs).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["before"] == []
    assert merkle.manifest(docs.filter(F.lit(False))).count() == 0
