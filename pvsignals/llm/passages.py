"""Removes passages that an earlier document already has, down to the byte.

Every byte covered by a string of ``LENGTH`` bytes that also starts in a document with a
smaller id is removed.  A string of that length is called a window here.

Windows with equal content must meet in one task.  Each takes the least hash of the 20-byte
strings inside it as its key, so neighbouring windows mostly share a key and travel together as
one short region of text.  Tasks take ranges of keys.  There the windows whose hash occurs again
are joined to one text, whose Burrows-Wheeler transform tells which windows are equal: intervals
of suffixes with a common prefix are extended backwards, breadth first, so that the borders
between different prefixes appear by increasing length.  At ``LENGTH`` the search stops, and
whatever no border divides is equal.

Common passages don't gather in one task.  Of equal regions in one part of the texts only that
of the smallest id is sent; the others are settled there.  Keys that many regions of different
text share are counted over all texts first, and their windows go by the hash of their whole
content instead.  The list of such keys has at most ``2 / KEY_SHARE`` entries.

Defined results: a missing text counts as empty; texts shorter than a window stay whole; rows
with the same id never take from each other; rows without an id come after all others.  Repeated
rows give repeated results.  Ids are integers.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvsignals.plans.tables import new_run_dir

LENGTH = 50
GRAM = 20
KEY_SHARE = 1e-6  # of all regions; keys above it are split by content
KEY_REGIONS = 10_000  # but keys with fewer regions never are
PART_BYTES = 16_000_000
SLICE = 1_000_000
RANGE_BYTES = 8_000_000  # of input for each range of keys
LEVEL = 6  # of compression; regions are most of what is moved
BLOCK_BYTES = 400_000  # small enough for the processor to keep at hand
NO_ID = 2**63 - 1
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
REGION = ("key", "id", "mark", "start", "size", "settled")


def _stir(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX[3]
    return x ^ (x >> np.uint64(29))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each byte, as one number; the last seven starts have none."""
    out = np.empty(len(data) - 7, np.uint64)
    for k in range(min(8, len(out))):
        out[k::8] = data[k : k + (len(data) - k) // 8 * 8].view(np.uint64)
    return out


def _grams(data: np.ndarray) -> np.ndarray:
    """The hash of the GRAM bytes at each start."""
    w = _words(data)
    n = len(data) - GRAM + 1
    return _stir(w[:n] * MIX[0] + _stir(w[8 : n + 8]) * MIX[1] + w[GRAM - 8 : n + GRAM - 8] * MIX[2])


def _whole(grams: np.ndarray, starts: np.ndarray | slice) -> np.ndarray:
    """The hashes of whole windows, from those of the GRAM bytes at each start."""
    return grams[starts] * MIX[0] + _stir(grams[GRAM:][starts]) * MIX[1] + grams[LENGTH - GRAM :][starts] * MIX[2]


def _keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of the window at each start, and the hash of the GRAM bytes there."""
    grams = _grams(data)
    least, width = grams, 1
    inside = LENGTH - GRAM + 1
    while width * 2 <= inside:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = inside - width
    return (np.minimum(least[:-rest], least[rest:]) if rest else least), grams


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given stretches, one stretch after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _regions(data: np.ndarray, ends: np.ndarray, common: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """Runs of windows with the same key, for texts that end at ``ends``; windows never reach into the next text."""
    last = np.concatenate([[0], ends])
    for at in range(0, len(data) - LENGTH + 1, SLICE):
        piece = data[at : at + SLICE + LENGTH - 1]
        keys, grams = _keys(piece)
        if len(common):
            hot = np.flatnonzero(common[np.minimum(np.searchsorted(common, keys), len(common) - 1)] == keys)
            keys[hot] = _stir(_whole(grams, hot))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        borders = last[(last > at) & (last < at + len(keys))] - at
        new[borders] = True
        starts = np.flatnonzero(new)
        text = np.searchsorted(last, at + starts, "right") - 1
        windows = np.minimum(np.diff(starts, append=len(keys)), last[np.minimum(text + 1, len(last) - 1)] - LENGTH + 1 - at - starts)
        ok = windows > 0
        starts, size = starts[ok], windows[ok] + LENGTH - 1
        look = _stir(grams[starts]) + grams[starts + size - GRAM] * MIX[1] + size.astype(np.uint64)
        yield {"key": _stir(keys[starts]), "text": text[ok], "start": at + starts, "size": size, "look": look + keys[starts]}


def _first_equal(data: np.ndarray, start: np.ndarray, size: np.ndarray, look: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each region, one with the same text and the least id.  Candidates look alike; their bytes decide."""
    order = np.lexsort((ids, look))
    new = np.ones(len(order), bool)
    new[1:] = look[order][1:] != look[order][:-1]
    first = np.arange(len(order))
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    maybe = np.flatnonzero((first != np.arange(len(first))) & (size == size[first]))
    other = np.ones(len(first), bool)
    for some in np.array_split(maybe, len(maybe) // 50_000 + 1):
        if len(some):
            differs = data[_spread(start[some], size[some])] != data[_spread(start[first[some]], size[some])]
            other[some] = np.logical_or.reduceat(differs, np.cumsum(size[some]) - size[some])
    return np.where(other, np.arange(len(first)), first)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers, compressed byte by byte: first all lowest bytes, then the next."""
    width = numbers.dtype.itemsize
    planes = np.ascontiguousarray(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, width).T)
    return planes.size.to_bytes(8, "little") + pa.Codec("zstd", compression_level=LEVEL).compress(planes, asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[8:], n, "zstd", asbytes=True), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


KINDS = dict(zip(REGION, (np.uint32, np.int64, np.int64, np.int64, np.int32, np.uint8)))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts of some million bytes, with their ends, ids and marks."""

    def joined(held: list[pa.RecordBatch]) -> tuple:
        table = pa.Table.from_batches(held)
        texts = [t.as_py() for t in table["text"]]
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), table["id"].to_numpy(), table["mark"].to_numpy()

    held, n = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            held.append(batch.slice(at, 200))
            n += held[-1].column("text").nbytes
            if n > PART_BYTES:
                yield joined(held)
                held, n = [], 0
    if held:
        yield joined(held)


def _common_keys(texts: DataFrame, n_bytes: int) -> np.ndarray:
    """Keys with a large share of all regions.

    A key holds at least half of its share in parts where its share is at least half as large,
    so parts need not name their rare keys.
    """
    regions = n_bytes * 2 / (LENGTH - GRAM + 2)
    share = max(KEY_SHARE, KEY_REGIONS / max(regions, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, _, _, _ in _parts(batches):
            seen = [np.zeros(0, np.uint64)]
            for at in range(0, len(data) - LENGTH + 1, SLICE):
                keys = _keys(data[at : at + SLICE + LENGTH - 1])[0]
                seen.append(keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))])
            keys, n = np.unique(np.concatenate(seen), return_counts=True)
            often = n >= share / 2 * n.sum()
            yield pa.RecordBatch.from_arrays([pa.array(keys[often].view(np.int64)), pa.array(n[often])], ["key", "n"])

    if share > 1:
        return np.zeros(0, np.uint64)
    found = texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= share / 2 * regions)
    return np.sort(np.array([r["key"] for r in found.select("key").collect()], np.int64).view(np.uint64))


def _cut(texts: DataFrame, ranges: int, common: np.ndarray) -> DataFrame:
    """The regions of all texts, packed by part and range of keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, ends, ids, marks in _parts(batches):
            pieces = list(_regions(data, ends, common))
            if not pieces:
                continue
            r = {name: np.concatenate([p[name] for p in pieces]) for name in pieces[0]}
            own = ids[r["text"]]
            r["settled"] = own > own[_first_equal(data, r["start"], r["size"], r["look"], own)]
            place = ((r["key"] >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            order = np.argsort(place, kind="stable")
            cuts = np.searchsorted(place[order], np.arange(ranges + 1))
            begins = np.concatenate([[0], ends])[r["text"]]
            for i in np.flatnonzero(np.diff(cuts)):
                some = order[cuts[i] : cuts[i + 1]]
                sent = some[~r["settled"][some]]
                values = (r["key"][some], own[some], marks[r["text"][some]], (r["start"] - begins)[some], r["size"][some], r["settled"][some])
                packed = [pa.array([_pack(v.astype(kind))], pa.binary()) for v, kind in zip(values, KINDS.values())]
                text = pa.array([_pack(data[_spread(r["start"][sent], r["size"][sent])])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), *packed, text], ["range", *REGION, "bytes"])

    return texts.mapInArrow(run, f"range int, {' binary, '.join(REGION)} binary, bytes binary")


def _suffixes(data: np.ndarray) -> np.ndarray:
    """The starts of all rotations of a text, sorted by at least their first LENGTH bytes."""
    n = len(data)
    if n < 16:
        data = np.tile(data, 16)
    order = _words(np.concatenate([data, data[:7]]))[:n].byteswap()
    width = 8
    while True:
        found = np.argsort(order)
        ranked = order[found]
        rank = np.empty(n, np.int64)
        rank[found] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
        if width >= LENGTH or rank[found[-1]] == n - 1:
            return found
        order = rank * n + np.roll(rank, -(width % n))
        width *= 2


def _borders(before: np.ndarray, length: int) -> np.ndarray:
    """Where sorted suffixes differ within ``length`` bytes from the one above, given the byte before each suffix.

    An interval holds all suffixes that start with some string.  Putting a byte before the string
    leads to the interval of the longer string.  Its end is a new border, or one that a shorter
    string has found; then whatever follows from it is known too.
    """
    n = len(before)
    order = np.argsort(before, kind="stable").astype(np.int32)
    to = np.empty(n, np.int32)
    to[order] = np.arange(n, dtype=np.int32)
    same = before[order[1:]] == before[order[:-1]]
    following, previous = np.full(n, n, np.int32), np.full(n, -1, np.int32)
    following[order[:-1][same]] = order[1:][same]
    previous[order[1:][same]] = order[:-1][same]
    found = np.zeros(n + 1, bool)
    found[n] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        at = _spread(low, sizes)
        ends = to[at[following[at] >= np.repeat(high, sizes)]] + 1
        starts = to[at[previous[at] < np.repeat(low, sizes)]]
        ends.sort()
        starts.sort()
        new = ~found[ends]
        found[ends] = True
        low, high = starts[new].astype(np.int64), ends[new].astype(np.int64)
        if not len(low):
            break
    return found[:n]


def _tails(size: np.ndarray) -> np.ndarray:
    """The places in joined regions that are too near the end of their region for a window."""
    return _spread(np.cumsum(size) - LENGTH + 1, np.full(len(size), LENGTH - 1))


def _maybe_repeated(data: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The starts of windows whose hash occurs again in joined regions.  Equal windows have equal hashes, so none is missed."""
    inside = np.ones(len(data), bool)
    inside[_tails(size)] = False
    starts = np.flatnonzero(inside)
    hashes = _whole(_grams(data), slice(len(data) - LENGTH + 1))[starts]
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(data), bool)
    again[starts[order[1:][same]]] = True
    again[starts[order[:-1][same]]] = True
    return np.flatnonzero(again)


def _first_ids(data: np.ndarray, ids: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each byte of joined regions, the least id of a window equal to the one that starts there.

    A window that occurs once keeps its own id.
    """
    out = ids.copy()
    maybe = _maybe_repeated(data, size)
    if not len(maybe):
        return out
    opens = np.flatnonzero(np.diff(maybe, prepend=-2) > 1)
    windows = np.diff(opens, append=len(maybe))
    size = windows + LENGTH - 1
    at = _spread(maybe[opens], size)
    data, ids = data[at], ids[at]
    ids[_tails(size)] = NO_ID
    suffixes = _suffixes(data)
    groups = np.flatnonzero(np.concatenate([[True], _borders(data[suffixes - 1], LENGTH)[1:]]))
    least = np.empty(len(data), np.int64)
    least[suffixes] = np.repeat(np.minimum.reduceat(ids[suffixes], groups), np.diff(groups, append=len(data)))
    out[maybe] = least[_spread(np.cumsum(size) - size, windows)]
    return out


def _look(data: np.ndarray, size: np.ndarray) -> np.ndarray:
    starts = np.cumsum(size) - size
    place = _spread(np.zeros_like(size), size).astype(np.uint64)
    return np.add.reduceat(_stir(place + MIX[0]) * (data + np.uint64(1)), starts)


def _match(blocks: pa.Table) -> pa.Table:
    """The stretches to remove among the regions of one range of keys."""
    rows = blocks.to_pylist()
    r = {name: np.concatenate([_unpack(row[name], kind) for row in rows]) for name, kind in KINDS.items()}
    settled = r.pop("settled") > 0
    spans = [(r["id"][settled], r["mark"][settled], r["start"][settled], r["start"][settled] + r["size"][settled])]
    r = {name: v[~settled] for name, v in r.items()}
    _, at, n = np.unique(r["key"], return_inverse=True, return_counts=True)
    again = n[at] > 1
    texts, done = [np.zeros(0, np.uint8)], 0
    for row in rows:
        data, here = _unpack(row.pop("bytes"), np.uint8), int((_unpack(row["settled"], np.uint8) == 0).sum())
        size = r["size"][done : done + here].astype(np.int64)
        kept = again[done : done + here]
        texts.append(data[_spread((np.cumsum(size) - size)[kept], size[kept])])
        done += here
    r = {name: v[again] for name, v in r.items()}
    if len(r["key"]):
        spans.append(_repeats(np.concatenate(texts), **r))
    return pa.table([np.concatenate(x).astype(np.int64) for x in zip(*spans)], ["id", "mark", "start", "stop"])


def _repeats(data: np.ndarray, key: np.ndarray, id: np.ndarray, mark: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """id, mark, start and stop of the stretches whose windows a smaller id has too."""
    size = size.astype(np.int64)
    begin = np.cumsum(size) - size
    first = _first_equal(data, begin, size, _look(data, size), id)
    distinct = np.flatnonzero(first == np.arange(len(first)))
    distinct = distinct[np.argsort(key[distinct], kind="stable")]
    least = np.full(len(data), NO_ID, np.int64)
    # Blocks end between keys, since equal windows have equal keys.
    sums, ends = np.cumsum(size[distinct]), np.flatnonzero(np.diff(key[distinct].astype(np.int64), append=-1)) + 1
    a = 0
    while a < len(distinct):
        room = np.searchsorted(sums, (sums[a - 1] if a else 0) + BLOCK_BYTES, "right")
        b = ends[max(np.searchsorted(ends, room, "right") - 1, np.searchsorted(ends, a, "right"))]
        some = distinct[a:b]
        at = _spread(begin[some], size[some])
        least[at] = _first_ids(data[at], np.repeat(id[some], size[some]), size[some])
        a = b
    windows = size - LENGTH + 1
    gone = least[_spread(begin[first], windows)] < np.repeat(id, windows)
    region, place = np.repeat(np.arange(len(size)), windows), _spread(np.zeros_like(windows), windows)
    opens = np.flatnonzero(gone & ~(np.concatenate([[False], gone[:-1]]) & (place > 0)))
    closes = np.flatnonzero(gone & ~(np.concatenate([gone[1:], [False]]) & (np.concatenate([place[1:], [0]]) > 0)))
    of = region[opens]
    return id[of], mark[of], start[of] + place[opens], start[of] + place[closes] + LENGTH


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What remains of each text without its stretches."""
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data, at, n, pieces = text.as_py(), 0, 0, []
            end = -1
            for span in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                if span[0] > end:
                    pieces.append(data[at : span[0]])
                    n += 1
                end = at = max(end, span[1])
            pieces.append(data[at:])
            kept.append(b"".join(pieces))
            removed.append(len(data) - len(kept[-1]))
            runs.append(n)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_bytes, n_removed, n_spans and the remaining bytes as ``kept``, for every row."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")).withColumn("order", F.coalesce("id", F.lit(NO_ID)).cast("long"))
    path = new_run_dir(spark, "passages-ids")
    rows.groupBy("order").count().filter("count > 1").select("order", F.lit(True).alias("shared")).write.parquet(path)
    # Where several rows share an id, their texts tell them apart.
    marked = rows.join(spark.read.parquet(path), "order", "left").withColumn("mark", F.when(F.col("shared"), F.xxhash64("text")).otherwise(F.lit(0).cast("long")))
    texts = marked.select(F.col("order").alias("id"), "mark", "text")

    n_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    cut = _cut(texts, n_bytes // RANGE_BYTES + 1, _common_keys(texts, n_bytes))
    spans = cut.groupBy("range").applyInArrow(_match, "id long, mark long, start long, stop long")
    path = new_run_dir(spark, "passages-spans")
    spans.groupBy(F.col("id").alias("order"), "mark").agg(F.collect_list(F.struct("start", "stop")).alias("spans")).write.parquet(path)

    found = marked.join(spark.read.parquet(path), ["order", "mark"], "left").select("id", "text", F.octet_length("text").cast("long").alias("n_bytes"), "spans")
    kind = docs.schema[id_col].dataType.simpleString()
    return found.mapInArrow(_apply, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
