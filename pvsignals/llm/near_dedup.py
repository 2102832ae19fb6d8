"""Near-duplicate texts: an exact Jaccard join of word shingles, without comparing all pairs.

A text's set holds its distinct runs of five words, letters A-Z in lower case; a shorter text
is one run as a whole.  Two texts link when their sets overlap by ``THRESHOLD`` percent of
their union.  The join finds the groups that these links connect.

Shingles are put in one order, rare ones first.  Similar texts must then share a shingle among
the first few of each, the prefix.  A prefix one shingle longer must share two, and so on.
Every text picks the length at which its estimated candidates cost least: texts made of common
passages ask for several shared shingles, others for one.  Frequencies are counted over all
texts, in a table of fixed size where shingles share counters.  They only steer the cost; the
order may be any, so no link is lost.

Texts that share a prefix shingle meet in the cluster of that shingle, which is named after
the smallest text in the shingle's list, so that a group of near copies forms few clusters.  A
cluster is compared inside one task, or, if it is large, in tasks that each take two of its
chunks.  There pairs are counted with matrix products, those that share enough prefix shingles
are verified on their whole sets, and only links that connect new texts are returned.  No pair
ever becomes a row of its own.

Sets and texts are known by 64-bit hashes.  Defined results: missing texts and texts without
words have an empty set and link with nothing; equal texts form one group; repeated rows each
get the result of their text; rows without an id take part, and a group of only such rows has
no component id; an empty table gives an empty result; only the id and text columns are read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pvsignals.plans.tables import new_run_dir

SHINGLE = 5
THRESHOLD = 80
COUNTERS = 1 << 23  # of shingle frequencies
COUNTER_SLICE = 1 << 17  # counters that are added up together
LONGEST_LEVEL = 16
RARE_RATE = 0.05  # other texts to expect in the list of a shingle whose counter does not stand out
RATES = RARE_RATE * 2 ** (np.arange(256) / 8)  # what the steps of ``rate_steps`` stand for
VERIFY_COST = 200.0  # of a candidate, relative to writing one prefix entry
GROUP_CHARS = 100_000  # of the texts that are hashed at once
KEY_BITS = 1 << 26  # of the table that marks the texts to compare
BITMAP_BITS = 1 << 15  # of one of Spark's bitmaps
CHUNK = 1000  # texts of a cluster that one task compares with as many others
SLICE = 4096  # columns of one matrix product
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks for the first n bytes of eight


def hashed_words(texts: list[str | None]) -> list[np.ndarray]:
    """For each text a hash of every word, in order, letters A-Z in lower case; words are read eight bytes at a time."""
    lines = [(t or "").encode("utf-8").lower() for t in texts]
    data = b" %b        " % b" ".join(lines)
    byte = np.frombuffer(data, np.uint8)
    inside = (byte != 32) & (byte - np.uint8(9) > 4)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, size = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes, word, read = size.astype(np.uint64), slice(None), 0
    while read == 0 or len(word):
        piece = eight[start[word] + read] & FIRST_BYTES[np.minimum(size[word] - read, 8)]
        mixed = (hashes[word] ^ piece) * MULTIPLIER
        hashes[word] = mixed ^ (mixed >> np.uint64(32))
        read += 8
        word = np.flatnonzero(size > read)
    ends = np.cumsum([len(line) + 1 for line in lines])
    return np.split(hashes, np.searchsorted(start, ends[:-1]))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of every word of a text, in order."""
    return hashed_words([text])[0]


def hashed_column(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of every text of a column; many short texts are hashed at once."""
    group, length = [], 0
    for text in texts:
        group.append(text.as_py())
        length += len(group[-1] or "")
        if length >= GROUP_CHARS:
            yield from hashed_words(group)
            group, length = [], 0
    if group:
        yield from hashed_words(group)


def shingles(words: np.ndarray) -> np.ndarray:
    """The sorted set of shingle hashes of a text, given its word hashes."""
    if not len(words):
        return np.empty(0, np.int64)
    size = min(SHINGLE, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed *= MULTIPLIER
        mixed += words[k : k + len(mixed)]
    mixed ^= mixed >> np.uint64(29)
    found = np.sort(mixed.view(np.int64))
    return found[np.append(True, found[1:] != found[:-1])]


def text_key(words: np.ndarray) -> int:
    """A hash of a text's words in order, as a signed long."""
    return xxhash.xxh3_64_intdigest(words.tobytes()) - (1 << 63)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every left set with every right set."""
    sets = [*left, *right]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    found, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner, total = owner[shared], np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, SLICE):
        part = slice(*np.searchsorted(column, [start, start + SLICE]))
        block = np.zeros((len(sets), SLICE), np.float32)
        block[owner[part], column[part] - start] = 1
        total += block[: len(left)] @ block[len(left) :].T
    return total


def rate_steps(counts: np.ndarray, usual: float) -> np.ndarray:
    """For each counter, how many other texts to expect in the list of its shingles, as a step of ``RATES``.

    ``usual`` is what a counter holds without a frequent shingle.  One byte per counter keeps the
    table small in every process; it is filled in slices, so that no other table of its length is made.
    """
    steps = np.empty(len(counts), np.uint8)
    for start in range(0, len(counts), COUNTER_SLICE):
        more = np.maximum(counts[start : start + COUNTER_SLICE] - usual, RARE_RATE)
        steps[start : start + COUNTER_SLICE] = np.round(8 * np.log2(more / RARE_RATE)).clip(0, 255)
    return steps


def prefix(found: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, int]:
    """The first shingles of a set in the common order, and how many of them a partner must share."""
    needed = -(-THRESHOLD * len(found) // 100)  # the least overlap with any partner
    base = len(found) - needed
    n = steps[found & (COUNTERS - 1)]
    order = np.argsort(n, kind="stable")
    levels = np.arange(1, min(LONGEST_LEVEL, needed) + 1)
    candidates = np.cumsum(RATES[n[order[: base + levels[-1]]]])[base:] / levels
    level = int(levels[np.argmin(base + levels + VERIFY_COST * candidates)])
    return found[order[: base + level]], level


def shingle_counts(texts: DataFrame) -> tuple[np.ndarray, float]:
    """In how many texts the shingles of each counter occur, and what a counter usually holds.

    Equal texts of a task count once.  Counters are sent packed, in slices, and unpacked one by one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = set(), np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for words in hashed_column(batch.column(0)):
                if (key := text_key(words)) not in seen:
                    seen.add(key)
                    np.add.at(counts, shingles(words) & (COUNTERS - 1), np.uint32(1))
        if seen:
            pack = zstandard.ZstdCompressor(level=1).compress
            parts = [pack(part.tobytes()) for part in counts.reshape(-1, COUNTER_SLICE)]
            yield pa.RecordBatch.from_pydict({"slice": pa.array(range(len(parts)), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, unpack, sums = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress, {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(unpack(counts.as_py()), np.uint32)
        if sums:
            yield pa.RecordBatch.from_pydict({"slice": pa.array(sums, pa.int32()), "counts": pa.array([pack(c.tobytes()) for c in sums.values()], pa.binary())})

    kind = "slice int, counts binary"
    rows = texts.select("text").mapInArrow(count, kind).repartition("slice").mapInArrow(add, kind).collect()
    counts = np.zeros((COUNTERS // COUNTER_SLICE, COUNTER_SLICE), np.float32)
    while rows:
        part, packed = rows.pop()
        counts[part] = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint32)
    return counts.ravel(), float(np.median(counts))


def prefixes(texts: DataFrame, steps: Broadcast[np.ndarray]) -> DataFrame:
    """id, key, set size, level and prefix of every text; equal texts of a task share one prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = {}
        for batch in batches:
            keys, rows = [], []
            for words in hashed_column(batch.column(1)):
                key = text_key(words)
                keys.append(key)
                if key in sizes:
                    rows.append((sizes[key], 0, None))
                    continue
                found = shingles(words)
                sizes[key] = len(found)
                first, level = prefix(found, steps.value) if len(found) else (None, 0)
                rows.append((len(found), level, first))
            size, level, first = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (keys, size, level)), pa.array(first, pa.list_(pa.int64()))],
                ["id", "key", "size", "level", "prefix"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(run, f"id {kind}, key long, size long, level long, prefix array<long>")


def key_marks(keys: DataFrame) -> np.ndarray:
    """A table of ``KEY_BITS`` bits, in which the bit of every key is set."""
    place = F.pmod("key", F.lit(KEY_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros((KEY_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in parts.collect():  # of fixed size, however many keys there are
        marks[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return marks.ravel()


def packed_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """key and compressed text of every text whose key is ``wanted``, keyed as in ``prefixes``.

    Most other texts are left out where they are read, so they are never moved.
    """
    marks = texts.sparkSession.sparkContext.broadcast(key_marks(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            keys = np.array([text_key(words) for words in hashed_column(batch.column(0))], np.int64)
            bit = keys & (KEY_BITS - 1)
            rows = np.flatnonzero(marks.value[bit >> 3] >> (bit & 7) & 1)
            bodies = [pack((batch.column(0)[int(i)].as_py() or "").encode("utf-8")) for i in rows]
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys[rows], pa.int64()), "body": pa.array(bodies, pa.binary())})

    return texts.select("text").mapInArrow(run, "key long, body binary").join(wanted, "key", "left_semi").dropDuplicates(["key"])


def cluster_links(keys: list[int], sides: list[int], sets: list[np.ndarray], firsts: list[np.ndarray], levels: list[int]) -> list[tuple[int, int]]:
    """Links that connect the similar texts of a cluster, or of two chunks of it (sides 0 and 1)."""
    left = [i for i, s in enumerate(sides) if s == 0]
    right = [i for i, s in enumerate(sides) if s == 1] or left
    if not left:
        return []
    level, size = np.array(levels), np.array([len(s) for s in sets])
    shared = overlaps([firsts[i] for i in left], [firsts[i] for i in right])
    likely = (shared > 0) & (shared >= np.minimum(level[left][:, None], level[right][None]))
    if left is right:
        likely = np.triu(likely, 1)
    rows, columns = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
    if not len(rows):
        return []
    a, b = np.array(left)[rows], np.array(right)[columns]
    both = overlaps([sets[i] for i in a], [sets[i] for i in b])
    alike = likely[np.ix_(rows, columns)] & (100 * both >= THRESHOLD * (size[a][:, None] + size[b][None] - both))
    parent, links = list(range(len(keys))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for x, y in zip(*np.nonzero(alike)):
        i, j = root(int(a[x])), root(int(b[y]))
        if i != j:
            parent[j] = i
            links.append((keys[a[x]], keys[b[y]]))
    return links


def compare_clusters(members: DataFrame, bodies: DataFrame, steps: Broadcast[np.ndarray]) -> DataFrame:
    """Links (a, b) between the texts of every cluster; ``members`` has cluster and key."""
    chunks = members.groupBy("cluster").agg(F.count("*").alias("n"), F.ceil(F.count("*") / CHUNK).alias("chunks")).filter("n > 1").drop("n")
    own = F.pmod(F.xxhash64("key"), F.col("chunks"))
    dealt = (
        members.join(chunks, "cluster")
        .select("cluster", "key", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("other"))
        .select("cluster", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "key", (F.col("own") > F.col("other")).cast("int").alias("side"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in itertools.groupby(rows, key=lambda row: row[:3]):
            keys, sides, sets, firsts, levels = [], [], [], [], []
            for *_, key, side, body in group:
                found = shingles(word_hashes(unpack(body).decode("utf-8")))
                first, level = prefix(found, steps.value)
                keys.append(key), sides.append(side), sets.append(found), firsts.append(first), levels.append(level)
            if links := cluster_links(keys, sides, sets, firsts, levels):
                a, b = zip(*links)
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (
        dealt.join(bodies, "key").select("cluster", "x", "y", "key", "side", "body")
        .repartition("cluster", "x", "y").sortWithinPartitions("cluster", "x", "y")
        .mapInArrow(run, "a long, b long")
    )


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every linked node.

    Each round replaces every node by its smallest neighbour and drops the links that have
    become loops, until none is left.
    """
    spark, run, level = links.sparkSession, new_run_dir(links.sparkSession, "components"), 0
    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
    labels = None
    while True:
        edges.write.parquet(f"{run}/edges-{level}")
        edges = spark.read.parquet(f"{run}/edges-{level}")
        if edges.isEmpty():
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("to")).write.parquet(f"{run}/moves-{level}")
        moves = spark.read.parquet(f"{run}/moves-{level}")
        if labels is None:
            labels = moves.select("node", F.col("to").alias("component"))
        else:
            step = moves.select(F.col("node").alias("component"), "to")
            labels = labels.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        labels.write.parquet(f"{run}/labels-{level}")
        labels = spark.read.parquet(f"{run}/labels-{level}")
        edges = (
            edges.join(moves.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .filter("a < b")
            .distinct()
        )
        level += 1
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def cluster_members(known: DataFrame) -> DataFrame:
    """cluster and key of the texts that may have a partner.

    A text that shares fewer prefix shingles with all others together than the least
    demanding of them asks for has none.  What it shares with a partner lies in some of its
    clusters, so one of these, in which both meet, holds at least an even share of the shingles
    asked for; clusters that hold less are left out.
    """
    same = W.partitionBy("shingle")
    listed = known.select("key", "level", F.explode("prefix").alias("shingle")).withColumns(
        {"cluster": F.min("key").over(same), "high": F.max("key").over(same), "least": F.min("level").over(same)}
    )
    shared = listed.filter("cluster < high").groupBy("key", "cluster").agg(F.count_distinct("shingle").alias("n"), F.min("least").alias("least"))
    texts = shared.groupBy("key").agg(F.collect_list(F.struct("cluster", "n")).alias("clusters"), F.sum("n").alias("n"), F.min("least").alias("needed"))
    enough = F.filter("clusters", lambda c: c["n"] * F.size("clusters") >= F.col("needed"))
    return texts.filter("n >= needed").select(F.explode(enough["cluster"]).alias("cluster"), "key")


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_shingles and component_id, the smallest id that links reach, of every document."""
    run = new_run_dir(docs.sparkSession, "near-copies")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    steps = docs.sparkSession.sparkContext.broadcast(rate_steps(*shingle_counts(texts)))
    known = _written(prefixes(texts, steps), f"{run}/prefixes")
    members = _written(cluster_members(known), f"{run}/members")
    wanted = members.select("key").distinct()
    bodies = _written(packed_texts(texts, wanted), f"{run}/texts")
    groups = components(_written(compare_clusters(members, bodies, steps), f"{run}/links"))
    labelled = known.select("id", "key", "size").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = labelled.filter("size > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id")
    )


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Rows that repeat the id of the document that stays are kept with it.
    """
    gone = similar_groups(docs, id_col, text_col).filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti")
