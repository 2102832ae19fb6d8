"""Languages of the words of a text, labelled by a linear-chain conditional random field.

Every word gets a score per language from its affixes, its character n-grams and word lists;
learned transition weights then say how readily one language follows another, and
forward-backward turns both into a probability per word and language.  Texts that switch
between languages are labelled word by word, and a text's language is the one with the most
probability over its words.

Training texts carry one language each, so switches are made by joining passages of different
training texts.  Every text is one chain, however long.  To label many at once, texts are laid
out in windows of ``WINDOW`` words, and what a window tells its neighbours is worked out before
the words inside it.  Defined results: missing texts and texts without a letter are ``und`` with
score 0; repeated rows are labelled alike; an empty table gives an empty result; a model fitted
without any labelled text knows no language and calls every text ``und``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 128
SAMPLE_TEXTS = 250  # per language, at most about that many
BUCKETS = 1 << 16
WIDTH = 24  # bytes of a piece; longer words, and texts without spaces, have several
PIECES = 20_000  # whose weights are looked up at once
LEXICON_WORDS = 2000  # per language
NOTHING = "und"


def pieces(words: list[str]) -> tuple[list[bytes], np.ndarray]:
    """The bytes of all words after a start mark, cut into pieces, and the place of each word's first piece.

    A further piece begins with the two bytes before it, so that no n-gram is cut.
    """
    cut, starts = [], []
    for word in words:
        letters = b"\x01" + word.encode("utf-8")
        starts.append(len(cut))
        cut.append(letters[:WIDTH])
        cut += [letters[i - 2 : i + WIDTH] for i in range(WIDTH, len(letters), WIDTH)]
    return cut, np.array(starts, np.int64)


def features(cut: list[bytes], first: np.ndarray, final: np.ndarray) -> np.ndarray:
    """Buckets of each piece's 1-, 2- and 3-grams, which include a word's affixes, and of the suffixes of final pieces."""
    b = np.array(cut, dtype=f"S{WIDTH + 2}").view(np.uint8).reshape(len(cut), WIDTH + 2).astype(np.int64)
    last = (b > 0).sum(axis=1)
    rows = np.arange(len(cut))
    grams = [b, b[:, :-1] * 257 + b[:, 1:] + 7919, (b[:, :-2] * 257 + b[:, 1:-1]) * 257 + b[:, 2:] + 104729]
    suffixes, tail = [], np.zeros(len(cut), np.int64)
    for k in range(1, 4):
        tail = tail * 257 + b[rows, np.maximum(last - k, 0)]
        suffixes.append(np.where(final, tail + k * 15485863, 0)[:, None])
    inside = [np.where(g_start > 0, g, 0) for g, g_start in zip(grams, (b, b[:, 1:], b[:, 2:]))]
    inside[0][~first, :2] = inside[1][~first, :1] = 0  # counted in the piece before
    mixed = np.hstack([*inside, *suffixes])
    return np.where(mixed == 0, 0, 1 + (mixed * 2654435761 % 4294967291) % (BUCKETS - 1))


def _ends(n: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each of ``n`` pieces is the first and the final one of its word."""
    first = np.zeros(n, bool)
    first[starts] = True
    return first, np.roll(first, -1)


@dataclass(frozen=True)
class LanguageModel:
    """Weights per feature bucket, per word-list hit and per transition."""

    languages: list[str]
    weights: np.ndarray
    lexicon: dict[str, np.ndarray]
    lexicon_weight: np.ndarray
    transitions: np.ndarray

    def listed(self, words: list[str]) -> np.ndarray:
        none = np.zeros(len(self.languages))
        return np.array([self.lexicon.get(w, none) for w in words]).reshape(len(words), len(self.languages))

    def word_scores(self, words: list[str]) -> np.ndarray:
        cut, starts = pieces(words)
        first, final = _ends(len(cut), starts)
        blocks = [slice(i, i + PIECES) for i in range(0, len(cut), PIECES)]
        sums = np.concatenate([self.weights[features(cut[x], first[x], final[x])].sum(axis=1) for x in blocks])
        return np.add.reduceat(sums, starts, axis=0) + self.listed(words) * self.lexicon_weight


def marginals(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray | None = None, first: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains.

    ``scores`` is windows x words x languages.  Each window is a chain of its own, or continues
    the window before it where ``first`` is false.  ``lengths`` tells how many words of a window
    count; only the last window of a chain may have fewer than all.  Returns each word's
    probabilities, and without ``lengths`` also the expected number of each transition.
    """
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions - transitions.max())
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0]
    if first is not None and not first.all():
        before, after = _messages(emit, move, lengths, first)
        ahead[:, 0] *= before
        behind[:, -1] = after
    for t in range(1, emit.shape[1]):
        ahead[:, t - 1] /= ahead[:, t - 1].sum(axis=1, keepdims=True)
        ahead[:, t] = (ahead[:, t - 1] @ move) * emit[:, t]
    pairs = np.zeros_like(move)
    for t in range(emit.shape[1] - 2, -1, -1):
        later = emit[:, t + 1] * behind[:, t + 1]
        behind[:, t] = later @ move.T
        behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        if lengths is not None:
            behind[lengths <= t + 1, t] = 1.0  # nothing follows the last word
            continue
        joint = ahead[:, t, :, None] * move * later[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    both = ahead * behind
    return both / both.sum(axis=2, keepdims=True), pairs


def _messages(emit: np.ndarray, move: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the windows before tell each window's first word, and those after it its last word."""
    through = emit[:, 0, :, None] * np.eye(len(move))  # from the state of a window's first word to that of its last
    for t in range(1, emit.shape[1]):
        through = np.where((lengths > t)[:, None, None], (through @ move) * emit[:, t, None, :], through)
        through /= through.sum(axis=(1, 2), keepdims=True)
    before, after = np.ones((len(emit), len(move))), np.ones((len(emit), len(move)))
    place = np.arange(len(first)) - np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))  # in its chain
    order = np.argsort(place, kind="stable")
    steps = np.split(order, np.cumsum(np.bincount(place))[:-1])[1:]
    for at in steps:
        told = np.einsum("ni,nij->nj", before[at - 1], through[at - 1]) @ move
        before[at] = told / told.sum(axis=1, keepdims=True)
    for at in reversed(steps):
        told = np.einsum("nij,nj->ni", through[at], after[at]) @ move.T
        after[at - 1] = told / told.sum(axis=1, keepdims=True)
    return before, after


def fit(texts: list[str], languages: list[str], steps: int = 40, chains: int = 3000, seed: int = 5) -> LanguageModel:
    """Learn from texts in one language each, joined into chains that switch languages."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0)), {}, np.zeros(0), np.zeros((0, 0)))
    by_language = [[t.lower().split() for t, l in zip(texts, languages) if l == name] for name in names]
    by_language = [[w for w in group if w] or [["-"]] for group in by_language]
    lexicon: dict[str, np.ndarray] = {}
    for i, group in enumerate(by_language):
        for word, _ in Counter(w for text in group[::2] for w in text).most_common(LEXICON_WORDS):
            lexicon.setdefault(word, np.zeros(len(names)))[i] = 1.0
    rng = np.random.default_rng(seed)
    length, words, labels = 32, [], []
    for _ in range(chains):
        row, tags = [], []
        while len(row) < length:
            i = int(rng.integers(len(names)))
            text = by_language[i][rng.integers(len(by_language[i]))]
            start, n = int(rng.integers(len(text))), int(rng.integers(4, 25))
            row += text[start : start + n]
            tags += [i] * len(text[start : start + n])
        words += row[:length]
        labels.append(tags[:length])
    gold = np.eye(len(names))[np.array(labels)]
    switches = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
    distinct, place = np.unique(np.array(words, dtype=object), return_inverse=True)
    cut, starts = pieces(list(distinct))
    first, final = _ends(len(cut), starts)
    grams, owner = features(cut, first, final), np.cumsum(first) - 1
    model = LanguageModel(names, np.zeros((BUCKETS, len(names))), lexicon, np.zeros(len(names)), np.zeros((len(names), len(names))))
    listed = model.listed(list(distinct))
    sums = [np.zeros_like(model.weights), np.zeros_like(model.lexicon_weight), np.zeros_like(model.transitions)]
    for _ in range(steps):
        sums_of_pieces = np.concatenate([model.weights[grams[i : i + PIECES]].sum(axis=1) for i in range(0, len(grams), PIECES)])
        scores = np.add.reduceat(sums_of_pieces, starts, axis=0) + listed * model.lexicon_weight
        chance, pairs = marginals(scores[place].reshape(chains, length, -1), model.transitions)
        off = (gold - chance).reshape(-1, len(names))
        per_word = np.stack([np.bincount(place, off[:, i], len(distinct)) for i in range(len(names))], axis=1)
        spread = np.stack([np.bincount(grams.ravel(), np.repeat(per_word[owner, i], grams.shape[1]), BUCKETS) for i in range(len(names))], axis=1)
        spread[0] = 0.0  # the bucket of padding
        for parameter, gradient, total in zip(
            (model.weights, model.lexicon_weight, model.transitions), (spread, (per_word * listed).sum(axis=0), switches - pairs), sums
        ):
            total += gradient**2
            parameter += 0.3 * gradient / (np.sqrt(total) + 1.0)
    return model


def sample_texts(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int = SAMPLE_TEXTS) -> tuple[list[str], list[str]]:
    """About ``per_language`` whole texts of each language, chosen by a hash of their ids."""
    usable = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = usable.groupBy(F.col(lang_col).alias("_lang")).agg(F.least(F.lit(1.0), per_language / F.count("*")).alias("_share"))
    chosen = usable.join(F.broadcast(share), F.col(lang_col) == F.col("_lang")).filter(
        F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < F.col("_share") * 1_000_000
    )
    rows = chosen.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).orderBy("lang", F.xxhash64("text")).toArrow()
    return rows["text"].to_pylist(), rows["lang"].to_pylist()


def label(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, lang_pred, score and the runs of words in one language, in order."""
    n_langs = len(model.languages)
    names = [*model.languages, NOTHING]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        table, used = np.zeros((1024, n_langs + 1)), 0
        for batch in batches:
            found = []
            for start in range(0, batch.num_rows, 500):
                texts = [(t or "").lower().split() for t in batch.column(1).slice(start, 500).to_pylist()]
                fresh = list(set().union(*texts).difference(known))
                if fresh:
                    while used + len(fresh) > len(table):
                        table = np.vstack([table, np.zeros_like(table)])
                    spelled = np.array([any(c.isalpha() for c in w) for w in fresh])
                    table[used : used + len(fresh), :-1] = model.word_scores(fresh) * spelled[:, None]
                    table[used : used + len(fresh), -1] = spelled
                    known.update(zip(fresh, range(used, used + len(fresh))))
                    used += len(fresh)
                found += _label_texts([[known[w] for w in words] for words in texts], table, model.transitions)
                if used > 400_000:
                    known, used = {}, 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([names[best] for best, _, _ in found], pa.string()),
                    pa.array([float(score) for _, score, _ in found], pa.float64()),
                    pa.array([[{"lang": names[l], "words": n} for l, n in runs] for _, _, runs in found], pa.list_(pa.struct({"lang": pa.string(), "words": pa.int32()}))),
                ],
                ["id", "lang_pred", "score", "runs"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, lang_pred string, score double, runs array<struct<lang:string,words:int>>"
    return docs.select(id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _label_texts(texts: list[list[int]], table: np.ndarray, transitions: np.ndarray) -> list[tuple[int, float, list[tuple[int, int]]]]:
    """For each text: its language, that language's mean probability, and its runs."""
    lengths = np.array([len(t) for t in texts], np.int64)
    windows = -(-lengths // WINDOW)
    starts = (np.cumsum(windows) - windows) * WINDOW
    if not windows.sum() or not len(transitions):
        return [(-1, 0.0, [])] * len(texts)
    flat = np.full(int(windows.sum()) * WINDOW, -1)
    for start, words in zip(starts, texts):
        flat[start : start + len(words)] = words
    rows = np.where(flat[:, None] >= 0, table[flat], 0.0)
    first = np.zeros(int(windows.sum()), bool)
    first[starts[lengths > 0] // WINDOW] = True
    chance, _ = marginals(rows[:, :-1].reshape(len(first), WINDOW, -1), transitions, (flat >= 0).reshape(-1, WINDOW).sum(axis=1), first)
    chance = chance.reshape(len(flat), -1)
    spelled = rows[:, -1]
    best = chance.argmax(axis=1)
    out = []
    for start, n in zip(starts, lengths):
        here = slice(start, start + n)
        count = spelled[here].sum()
        if not count:
            out.append((-1, 0.0, []))
            continue
        mean = (chance[here] * spelled[here, None]).sum(axis=0) / count
        cuts = np.flatnonzero(np.diff(best[here])) + 1
        bounds = [0, *cuts.tolist(), int(n)]
        runs = [(int(best[start + a]), b - a) for a, b in zip(bounds, bounds[1:])]
        out.append((int(mean.argmax()), min(1.0, float(mean.max())), runs))
    return out
