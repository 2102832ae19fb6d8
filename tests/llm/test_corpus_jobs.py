"""The jobs over a folder of tables: folds, thresholds, digests and the order of the pipeline's stages.

All texts and labels here are made up for the tests.
"""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pvsignals.llm import jobs

WORDS = {"en": "the other thing with some water house green".split(), "de": "der schöne nicht über Wasser Haus grün etwas".split()}
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n, seed, lang="en"):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(40)) for _ in range(n))


def held_out(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Writes documents and labels to a new folder and returns its path."""

    def write(rows, labels):
        path = str(tmp_path_factory.mktemp("tables"))
        spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
        return path

    return write


@pytest.fixture(scope="module")
def rows():
    good = [(i, prose(60 + i % 30, i, "de" if i % 2 else "en"), "de" if i % 2 else "en", f"s{i % 3}", 0) for i in range(80)]
    poor = [(i, "### $$$ " * (30 + i % 9) + prose(5, i), "en", None, 0) for i in range(80, 120)]
    return good + poor


def test_held_out_labels_and_languages_change_nothing(spark, tables, rows):
    labels = [(i, int(i < 80), 0) for i in range(0, 120, 2)]
    other_labels = [(i, 1 - q if held_out(i, 3, 1) else q, t) for i, q, t in labels]
    other_rows = [(i, t, "xx" if held_out(i, 4, 2) else lang, *more) for i, t, lang, *more in rows]
    first, second = tables(rows, labels), tables(other_rows, other_labels)
    quality, languages = by_id(jobs.score_quality(spark, first)), by_id(jobs.identify_languages(spark, first))
    assert quality == by_id(jobs.score_quality(spark, second))
    assert languages == by_id(jobs.identify_languages(spark, second))
    for i, *_ in rows:
        assert quality[i]["held_out"] == held_out(i, 3, 1) and languages[i]["held_out"] == held_out(i, 4, 2)
        assert quality[i]["predicted"] == int(quality[i]["score"] >= 0.5)
        assert i >= 80 or languages[i]["lang_pred"] == rows[i][2]


def test_rule_limits_and_taken_words(spark, tables):
    texts = [prose(49, 1), " ".join(f"word{i}" for i in range(50)), " ".join(f"word{i}" for i in range(50)) + " a b c" * 18, None]
    path = tables([(i, t, "en", f"s{i % 2}", 0) for i, t in enumerate(texts)], [])
    judged = by_id(jobs.judge_quality_rules(spark, path))
    assert [judged[i]["base_failed"] for i in range(4)] == [True, False, True, True]
    assert [judged[i]["kept"] for i in range(4)] == [False, True, False, False]
    for r in jobs.mix_sources(spark, path).collect():
        assert r["taken"] == r["size"] * r["copies"] <= 3 * r["size"]


def test_stages_run_in_order_and_take_effect(spark, tables, rows):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "exact copies", "near copies", "source mix", "token ids"]
    fresh = [(i, " ".join(f"wording{i}x{k}" for k in range(150)), "en", "s", 0) for i in range(200, 206)]
    copy, near = (300, fresh[0][1].replace(" ", "  "), "en", "s", 0), (301, fresh[1][1] + " end", "en", "s", 0)
    path, texts = tables([*fresh, copy, near, *rows[80:]], []), {r[0]: r[1] for r in fresh}
    got = corpus_pipeline.run(spark, path).collect()
    assert {r["doc_id"] for r in got} == set(texts) and len(got) == len(texts)  # one source keeps its size
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    encoded = by_id(jobs.encode_documents(spark, path))
    for r in got:
        ids = tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        row = encoded[r["doc_id"]]
        assert row["n_tokens"] == len(ids) and row["ids_sha256"] == hashlib.sha256(r["ids"]).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_empty_documents_give_empty_results(spark, tables):
    path = tables([], [])
    for job in (jobs.score_quality, jobs.identify_languages, jobs.judge_quality_rules, jobs.mix_sources, jobs.group_exact_copies, corpus_pipeline.run):
        assert job(spark, path).count() == 0
