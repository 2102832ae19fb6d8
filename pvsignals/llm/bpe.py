"""Byte-level BPE encoding and decoding through a table of distinct words.

A byte-level tokenizer encodes every word of a text on its own, so a word needs encoding only
once.  Spark counts the words of all documents and encodes each distinct one; the most
frequent, up to a fixed number, are broadcast, and their ids take the words' places in the
texts.  Rarer words, which no bounded broadcast can hold, are encoded once per group of texts
where they occur.  Decoding looks every id up in the table of pieces and joins the bytes.

Ids are kept as little-endian unsigned 32-bit integers in one binary value per text.  Results
equal those of the tokenizer itself, special tokens in the text included.  Defined results: a
missing text counts as empty and has no ids; repeated rows are encoded alike; an empty table
gives an empty result; only the id and text columns are read.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TABLE_WORDS = 500_000
LONGEST_TABLE_WORD = 64  # characters; with the number of words this bounds the broadcast
GROUP_CHARS = 2_000_000  # of the texts that a task holds as words at once
BATCH_WORDS = 10_000

#: Here Unicode versions may disagree about what is a letter, so the tokenizer splits itself.
RARE_SCRIPTS = re.compile("[԰-᷿⁰-\U0010ffff]")


def _characters(kind: str) -> str:
    """The characters of a kind outside the rare scripts, written out as a set."""
    return "".join(map(re.escape, regex.findall(kind, "".join(c for c in map(chr, range(0x2070)) if not RARE_SCRIPTS.match(c)))))


def word_pattern() -> re.Pattern[str]:
    """The word pattern of byte-level tokenizers; written-out sets match twice as fast as Unicode properties."""
    letter, number, space = map(_characters, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


WORD = word_pattern()


class WordEncoder:
    """Splits texts into words as the tokenizer does, and encodes single words."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def split(self, text: str) -> list[str]:
        if self.special_split and self.special_split.search(text):
            parts = self.special_split.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._words(part))]
        return self._words(text)

    def _words(self, text: str) -> list[str]:
        if RARE_SCRIPTS.search(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return WORD.findall(text)

    def ids(self, words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), BATCH_WORDS):
            for code in self.tokenizer.encode_batch_fast(words[start : start + BATCH_WORDS], add_special_tokens=False):
                yield np.array(code.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def task_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, kept for its next tasks.

    Spark already runs a task on every core; threads of the tokenizer's own would only take memory.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def _groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch in groups of bounded length, each with the place of its first text."""
    group, size, start = [], 0, 0
    for text in column:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield start, group
            group, size, start = [], 0, start + len(group)
    if group:
        yield start, group


def word_table(docs: DataFrame, tokenizer_json: str, text_col: str = "text", most_words: int = TABLE_WORDS) -> DataFrame:
    """The most frequent words of all documents with their ids, each encoded once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = task_encoder(tokenizer_json), Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

        for batch in batches:
            for _, group in _groups(batch.column(0)):
                for text in group:
                    seen.update(encoder.split(text))
                if len(seen) > most_words:
                    yield rows()
                    seen.clear()
        yield rows()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(tokenizer_json)
        for batch in batches:
            ids = list(encoder.ids(batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_pydict({"word": batch.column(0), "ids": pa.array(ids, pa.binary())})

    counted = docs.select(text_col).mapInArrow(count, "word string, n long")
    frequent = (
        counted.groupBy("word").agg(F.sum("n").alias("n"))
        .filter((F.col("n") > 1) & (F.length("word") <= LONGEST_TABLE_WORD))
        .orderBy(F.desc("n"), "word")
        .limit(most_words)
    )
    return frequent.select("word").mapInArrow(encode, "word string, ids binary")


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", most_words: int = TABLE_WORDS, with_decoded: bool = False) -> DataFrame:
    """id and ids (binary) of every text, and on request ``decoded``, the text that the ids give back.

    ``decode`` gives the same text; asking for it here saves moving the ids to another process.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    table = word_table(docs, tokenizer_json, text_col, most_words).toArrow()
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(table["word"].to_pylist(), table["ids"].to_pylist())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = task_encoder(tokenizer_json), known.value
        pieces = pa.array(pieces_of(encoder.tokenizer), pa.large_binary()) if with_decoded else None
        for batch in batches:
            for start, group in _groups(batch.column(1)):
                split = [encoder.split(text) for text in group]
                rare = list(set().union(*split).difference(table))
                ids, find = dict(zip(rare, encoder.ids(rare))), table.get
                codes = [b"".join([find(w) or ids[w] for w in words]) for words in split]
                del split, ids
                encoded = pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(group)), pa.array(codes, pa.binary())], ["id", "ids"])
                yield encoded.append_column("decoded", pa.array(_texts_of(codes, pieces), pa.string())) if with_decoded else encoded

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, ids binary" + ", decoded string" * with_decoded).withColumnRenamed("id", id_col)


def pieces_of(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each id stands for.

    Byte-level vocabularies write every byte as a printable character: the printable Latin-1
    characters stand for themselves, and the other bytes take the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    pieces = []
    for i in range(tokenizer.get_vocab_size()):
        pieces.append(special[i].encode() if i in special else bytes(byte_of[c] for c in tokenizer.id_to_token(i)))
    return pieces


def decode(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids."""
    with open(tokenizer_path, encoding="utf-8") as file:
        pieces = pieces_of(Tokenizer.from_str(file.read()))
    columns = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces, pa.large_binary())
        for batch in batches:
            texts = _texts_of((code.as_py() for code in batch.column(columns.index(ids_col))), table)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*columns, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded string")


def _texts_of(codes: Iterable[bytes | None], table: pa.LargeBinaryArray) -> list[str]:
    """The text of each row of ids, whose pieces are looked up in ``table``."""
    return [_bytes_of(table.take(pa.array(np.frombuffer(code or b"", "<u4")))).decode("utf-8", "replace") for code in codes]


def _bytes_of(values: pa.LargeBinaryArray) -> bytes:
    """All values of an array, one after the other."""
    if not len(values):
        return b""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, "<i8")[values.offset : values.offset + len(values) + 1]
    return data.to_pybytes()[ends[0] : ends[-1]] if data else b""
