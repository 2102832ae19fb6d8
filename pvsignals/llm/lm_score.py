"""How much more a document resembles a target corpus than the background.

Two bigram models, one of the target and one of the background, know every word and every
bigram of their corpus.  A document's score is its loss per word under the background model
less that under the target model: the higher, the closer to the target.  Scores are for
comparing documents; a small target knows less, so even fitting texts may lie below 0.  A document that stands
in a corpus itself is judged by the rest of that corpus; otherwise its own rare bigrams would
tell only that it belongs there.

What the target's bigrams leave open is shared between its single words and the background's
bigrams.  A target is often much smaller, and what it merely had no room for shall not count
fully against a text.  How far a model trusts its counts depends on how often its corpus brings
something new.

The counts grow with the corpora, so no task and no broadcast holds them all.  Texts are
written in parts of some million words.  Each part asks once for every distinct word and
bigram in it; the questions are dealt out by ranges of their 64-bit hashes, added up there and
answered with the counts of the whole corpora.  A frequent word is one question per part, so
it doesn't burden a single task.

Defined results: missing and empty texts have no words and score 0; repeated rows score alike;
an empty target leaves its model to what the background says; an empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvsignals.plans.tables import new_run_dir

PRIOR = 20.0  # words of more general evidence mixed into each history
PART_WORDS = 2_000_000  # words of the texts that one task scores together
RANGE_WORDS = 2_000_000  # words of all texts for each range of hashes
GROUP_TEXTS = 500
SPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
CORPORA = ("target", "background")
SIZES = ("words", "n_target", "target_words", "target_bigrams", "n_background", "background_words", "background_bigrams")


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte: first all lowest bytes, then the next."""
    planes = np.ascontiguousarray(numbers.astype(np.uint64, copy=False).view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).reshape(n)


def _write_parts(rows: DataFrame) -> DataFrame:
    """The texts as numbers of words: one row for some million words, with the hash of each distinct word."""
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"part string, ids array<{kind}>, asked binary, target binary, background binary, lengths binary, words binary, tokens binary, n_words long"

    def part(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        lists = table["words"].combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy())
        hashes, tokens, n = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")  # frequent words get small numbers, which compress well
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        marks = [table[c].to_numpy().astype(np.int64) for c in ("asked", *CORPORA)]
        ids = pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), table["id"].combine_chunks())
        packed = [pa.array([_pack(x)], pa.binary()) for x in (*marks, lengths, hashes[order], place[tokens])]
        names = ["part", "ids", "asked", *CORPORA, "lengths", "words", "tokens", "n_words"]
        return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), ids, *packed, pa.array([len(tokens)])], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_TEXTS):
                held.append(batch.slice(start, GROUP_TEXTS))
                n += len(held[-1].column("words").flatten())
                if n >= PART_WORDS:
                    yield part(held)
                    held, n = [], 0
        if held:
            yield part(held)

    spark = rows.sparkSession
    path = new_run_dir(spark, "likeness-texts")
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SPACE), "")
    hashed = rows.select("id", "asked", *CORPORA, F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    hashed.mapInArrow(run, schema).write.parquet(path)
    return spark.read.parquet(path)


def _with_members(parts: DataFrame, members: DataFrame) -> DataFrame:
    """The parts with the places of the texts whose id is in ``members``; only ids are moved for it, no texts."""
    path = new_run_dir(parts.sparkSession, "likeness-members")
    places = parts.select("part", F.posexplode("ids").alias("place", "id")).join(members, "id", "left_semi")
    places.groupBy("part").agg(F.collect_list("place").alias("members")).write.parquet(path)
    return parts.join(parts.sparkSession.read.parquet(path), "part", "left")


def _inside(row: dict, corpus: str) -> np.ndarray:
    """1 for each text of a part that belongs to a corpus, else 0."""
    marks = _unpack(row[corpus]).astype(np.int64)
    if corpus == "target" and row["members"]:
        marks[row["members"]] = 1
    return marks


def _questions(words: np.ndarray, tokens: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted keys of a part's distinct words and bigrams, and where each word and each bigram stands among them.

    Keys of words are odd and those of bigrams even.
    """
    one = np.uint64(1)
    pairs = (words[tokens[follows - 1]] * np.uint64(0x9E3779B97F4A7C15) + words[tokens[follows]]) & ~one
    keys, at = np.unique(np.concatenate([words | one, pairs]), return_inverse=True)
    return keys, at[: len(words)], at[len(words) :]


def _texts(row: dict) -> tuple[np.ndarray, ...]:
    """Of a part: hashes of words, word numbers, lengths of texts, each word's text, and the words that follow another."""
    words, tokens, lengths = _unpack(row["words"]), _unpack(row["tokens"]).astype(np.int64), _unpack(row["lengths"]).astype(np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return words, tokens, lengths, owner, np.flatnonzero(owner[1:] == owner[:-1]) + 1


def _ask(parts: DataFrame, ranges: int) -> DataFrame:
    """For each part and range of hashes, the keys and how often the part has them in either corpus."""
    bounds = np.array([i * (2**64 // ranges) for i in range(1, ranges)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            words, tokens, _, owner, follows = _texts(row)
            keys, at_word, at_pair = _questions(words, tokens, follows)
            counts = []
            for corpus in CORPORA:
                mark = _inside(row, corpus)[owner]
                n = np.bincount(at_pair, mark[follows], len(keys))
                n[at_word] += np.bincount(tokens, mark, len(words))
                counts.append(n.astype(np.int64))
            cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
            asked = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_pydict({
                "range": pa.array([i for i, *_ in asked], pa.int32()),
                "part": pa.array([row["part"]] * len(asked), pa.string()),
                "keys": pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in asked], pa.binary()),
                **{c: pa.array([_pack(n[a:b]) for _, a, b in asked], pa.binary()) for c, n in zip(CORPORA, counts)},
            })

    columns = parts.select("part", "lengths", "words", "tokens", *CORPORA, "members")
    return columns.mapInArrow(run, "range int, part string, keys binary, target binary, background binary")


def _answer(asked: pa.Table) -> pa.Table:
    """The counts of the whole corpora for each part's keys in one range; the first row also has their SIZES."""
    blocks = [np.cumsum(_unpack(k), dtype=np.uint64) for k in asked["keys"].to_pylist()]
    keys, at = np.unique(np.concatenate(blocks), return_inverse=True)
    cuts, is_word = np.cumsum([len(b) for b in blocks])[:-1], keys & np.uint64(1) > 0
    answers, sizes = {}, [is_word.sum()]
    for corpus in CORPORA:
        n = np.bincount(at, np.concatenate([_unpack(x) for x in asked[corpus].to_pylist()]), len(keys)).astype(np.int64)
        answers[corpus] = pa.array([_pack(x) for x in np.split(n[at], cuts)], pa.binary())
        sizes += [n[is_word].sum(), (is_word & (n > 0)).sum(), (~is_word & (n > 0)).sum()]
    numbers = {name: pa.array([int(n)] + [0] * (len(blocks) - 1), pa.int64()) for name, n in zip(SIZES, sizes)}
    return pa.table({"range": asked["range"], "part": asked["part"], **answers, **numbers})


def _own(owner: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often the text of each word or bigram has it."""
    _, place, n = np.unique(owner * (at.max(initial=0) + 1) + at, return_inverse=True, return_counts=True)
    return n[place]


def _losses(row: dict, answers: pa.Table, sizes: dict[str, int]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The number of words of each text of a part, and its loss per word under either model."""
    words, tokens, lengths, owner, follows = _texts(row)
    if not len(tokens):
        return lengths, dict.fromkeys(CORPORA, np.zeros(len(lengths)))
    _, at_word, at_pair = _questions(words, tokens, follows)
    own_word, own_pair = _own(owner, tokens), _own(owner[follows], at_pair)

    def chances(corpus: str, general: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Of each word alone, and after its predecessor; ``general`` has the same of the model to follow."""
        counts = np.concatenate([_unpack(x) for x in answers[corpus].to_pylist()]).astype(np.int64)
        inside = _inside(row, corpus)
        word, pair = counts[at_word][tokens] - inside[owner] * own_word, counts[at_pair] - inside[owner[follows]] * own_pair
        total = (sizes[f"n_{corpus}"] - inside * lengths)[owner]
        if general is None:
            alone = (word + 1) / (total + sizes["words"])
            open_to = alone[follows]
        else:
            prior = PRIOR + sizes[f"{corpus}_words"]
            alone = (word + prior * general[0]) / (total + prior)
            open_to = (alone[follows] + general[1][follows]) / 2
        history = word[follows - 1]
        prior = PRIOR + history * (sizes[f"{corpus}_bigrams"] / max(sizes[f"n_{corpus}"], 1))
        after = alone.copy()
        after[follows] = (pair + prior * open_to) / (history + prior)
        return alone, after

    background = chances("background")
    found = {"background": background[1], "target": chances("target", background)[1]}
    return lengths, {c: np.bincount(owner, -np.log(x), len(lengths)) / np.maximum(lengths, 1) for c, x in found.items()}


def _score(rows: DataFrame, id_col: str, members: DataFrame | None = None) -> DataFrame:
    """Scores of the rows marked ``asked`` by the corpora of the rows marked ``target`` and ``background``.

    Rows whose id is in ``members`` also belong to the target.
    """
    spark, kind = rows.sparkSession, rows.schema["id"].dataType.simpleString()
    parts = _write_parts(rows)
    n_words = parts.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    parts = parts.withColumn("members", F.lit(None).cast("array<int>")) if members is None else _with_members(parts, members)
    path = new_run_dir(spark, "likeness-counts")
    asked = _ask(parts, n_words // RANGE_WORDS + 1)
    asked.groupBy("range").applyInArrow(_answer, f"range int, part string, target binary, background binary, {' long, '.join(SIZES)} long").write.parquet(path)
    answers = spark.read.parquet(path)
    sizes = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SIZES]).first().asDict()

    def run(texts: pa.Table, answered: pa.Table) -> pa.Table:
        row = texts.drop_columns("ids").to_pylist()[0]
        lengths, loss = _losses(row, answered.sort_by("range"), sizes)
        ids = texts["ids"].combine_chunks().flatten()
        scored = pa.table([ids, *map(pa.array, (lengths, loss["target"], loss["background"], loss["background"] - loss["target"]))], ["id", "n_words", "target_loss", "background_loss", "score"])
        return scored.filter(pa.array(_unpack(row["asked"]) > 0))

    texts = parts.select("part", "ids", "asked", *CORPORA, "members", "lengths", "words", "tokens")
    found = texts.groupBy("part").cogroup(answers.select("part", "range", *CORPORA).groupBy("part"))
    return found.applyInArrow(run, f"id {kind}, n_words long, target_loss double, background_loss double, score double").withColumnRenamed("id", id_col)


def _marked(docs: DataFrame, id_col: str, text_col: str, asked: bool, target: bool, background: bool) -> DataFrame:
    marks = {"asked": asked, "target": target, "background": background}
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[F.lit(int(m)).alias(name) for name, m in marks.items()])


def score(docs: DataFrame, target: DataFrame, background: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_words, target_loss, background_loss and score of every document, none of which stands in a corpus."""
    rows = _marked(docs, id_col, text_col, True, False, False)
    for corpus, is_target in ((target, True), (background, False)):
        marked = _marked(corpus, id_col, text_col, False, is_target, not is_target)
        rows = rows.unionByName(marked.withColumn("id", F.lit(None).cast(rows.schema["id"].dataType)))
    return _score(rows, id_col)


def score_within(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same for documents that are the background themselves; those with an id in ``target_ids`` are also the target."""
    return _score(_marked(docs, id_col, text_col, True, False, True), id_col, target_ids.select(F.col(id_col).alias("id")))
