"""Heuristic quality rules, applied as a short-circuit cascade ordered by what pays off first.

Some rules only count words, others look for repeated passages in the whole text.  The cascade
times every rule on a sample of the documents, together with the measures it needs, counts how
many each rejects there, and tries the rules with the most rejections per second first.  A
document leaves the cascade at the first rule that rejects it, so dear measures see few
documents.  The order follows the clock: it changes the cost and the reported reason, also
between two runs, but never which documents are kept.

Defined results: a missing or empty text has no words and fails the word minimum; repeated
rows are judged alike; an empty table gives an empty table and leaves the rules in the given
order; input columns named like a measure or like ``rejected_by`` are replaced.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvsignals.llm.words import numbered, renamed_back, words
from pvsignals.plans.tables import new_run_dir

SYMBOLS = r"[#*$%&|<>]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named condition under which a document is rejected, and the measures it reads."""

    name: str
    rejects: Column
    needs: tuple[str, ...] = ()


@dataclass(frozen=True)
class RuleEstimate:
    """What a rule costs and rejects on the sample."""

    rule: Rule
    seconds: float
    rejected: int

    @property
    def gain(self) -> float:
        return self.rejected / max(self.seconds, 1e-3)


def base_rules() -> list[Rule]:
    """Too few words, or more than half of the words in repeated three-word windows."""
    return [
        Rule("few_words", F.col("n_words") < 50, ("n_words",)),
        Rule("repeated_words", 100 * F.col("n_repeat_words") > 50 * F.col("n_words"), ("n_repeat_words", "n_words")),
    ]


def text_rules(text: str = "text") -> list[Rule]:
    """Rules against markup debris, word salad, boilerplate lines and shouting."""
    body, n_words = F.col(text), F.col("n_words")
    capitals = F.length(F.regexp_replace(body, r"[^\p{Lu}]+", ""))
    letters = F.length(F.regexp_replace(body, r"[^\p{L}]+", ""))
    return [
        Rule("symbols", 4 * F.col("n_symbols") > n_words, ("n_symbols", "n_words")),
        Rule("word_length", (F.col("word_chars") < 2 * n_words) | (F.col("word_chars") > 15 * n_words), ("word_chars", "n_words")),
        Rule("repeated_lines", (F.col("n_dup_lines") > 3) & (10 * F.col("n_dup_lines") > 3 * F.size(F.split(body, "\n"))), ("n_dup_lines",)),
        Rule("capitals", 2 * capitals > letters),
        Rule("few_letters", 2 * letters < F.col("word_chars"), ("word_chars",)),
        Rule("web_debris", F.regexp_count(body, F.lit(r"(?i)lorem ipsum|javascript|cookies")) * 50 > n_words, ("n_words",)),
    ]


def measure(docs: DataFrame, text: str = "text", wanted: Sequence[str] = MEASURES) -> DataFrame:
    """Add the wanted measures of every document's whole text.

    Repeated three-word windows are found inside the row.  Each window becomes one long that
    holds a part of its hash and, in the low bits, its position; sorting the longs brings equal
    windows together.  Those that meet another one are compared again by their whole hashes,
    since the part gets shorter as a text gets longer.  The positions that remain then cover
    words without counting any twice.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns({"_words": words(F.col(text)), "_lines": lines}).withColumn("_size", F.size("_words").cast("long"))
    if "n_repeat_words" in wanted:
        split = (
            split.withColumn("_bits", F.length(F.bin("_size")))
            .withColumn(
                "_windows",
                F.expr(
                    "CASE WHEN _size >= 3 THEN sort_array(transform(sequence(0, CAST(_size AS INT) - 3), i -> "
                    f"coalesce(shiftleft({_window_hash('i')}, _bits) + i, 0L))) END"
                ),
            )
            .withColumn(
                "_likely",
                F.expr(
                    "CASE WHEN size(array_distinct(transform(_windows, w -> coalesce(shiftright(w, _bits), 0L)))) < _size - 2"
                    " THEN transform(filter(_windows, (w, i) -> shiftright(w, _bits) = shiftright(get(_windows, i - 1), _bits)"
                    " OR shiftright(w, _bits) = shiftright(get(_windows, i + 1), _bits)), w -> CAST(w & (shiftleft(1L, _bits) - 1L) AS INT)) END"
                ),
            )
            .withColumn("_hashed", F.expr(f"sort_array(transform(_likely, i -> struct({_window_hash('i')} AS hash, i AS place)))"))
            .withColumn(
                "_starts",
                F.expr(
                    "sort_array(transform(filter(_hashed, (w, i) -> w.hash = get(_hashed, i - 1).hash OR w.hash = get(_hashed, i + 1).hash), w -> w.place))"
                ),
            )
        )
    measures = {
        "n_words": F.col("_size"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.expr(
            "coalesce(aggregate(transform(_starts, (s, i) -> CAST(least(3, coalesce(get(_starts, i + 1) - s, 3)) AS LONG)),"
            " 0L, (total, covered) -> total + covered), 0L)"
        ),
    }
    return split.withColumns({name: measures[name] for name in wanted}).drop("_words", "_lines", "_size", "_bits", "_windows", "_likely", "_hashed", "_starts")


def _window_hash(at: str) -> str:
    return f"xxhash64(_words[{at}], _words[{at} + 1], _words[{at} + 2])"


def estimate_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 2000) -> list[RuleEstimate]:
    """Time every rule with its measures on about ``sample_rows`` documents and count what it rejects there."""
    path = new_run_dir(docs.sparkSession, "rule-sample")
    docs.select(text).sample(fraction=min(1.0, sample_rows / max(docs.count(), 1)), seed=7).write.parquet(path)
    sample = docs.sparkSession.read.parquet(path)

    def timed(rule: Rule) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = measure(sample, text, rule.needs).agg(F.count_if(rule.rejects)).first()[0]
        return time.perf_counter() - began, rejected

    nothing = Rule("nothing", F.col(text).isNull() & F.lit(False))
    timed(nothing)  # the first query over the sample also pays for opening its files
    floor, _ = timed(nothing)
    found = []
    for rule in rules:
        seconds, rejected = timed(rule)
        found.append(RuleEstimate(rule, max(seconds - floor, 0.0), rejected))
    return found


def cascade_order(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """The rules by falling rejections per second; ties keep their given order."""
    return [e.rule for e in sorted(estimates, key=lambda e: -e.gain)]


def first_rejection(rules: Sequence[Rule]) -> Column:
    """The name of the first rule that rejects a row, or null; later rules are not evaluated."""
    verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    return verdict


def judge(docs: DataFrame, text: str = "text", sample_rows: int = 2000) -> DataFrame:
    """Add the measures and ``rejected_by``, the rule that rejects the document (null: kept)."""
    rules = base_rules() + text_rules(text)
    order = cascade_order(estimate_rules(docs, rules, text, sample_rows))
    return measure(docs, text).withColumn("rejected_by", first_rejection(order))


def cascade(docs: DataFrame, rules: Sequence[Rule], text: str = "text") -> DataFrame:
    """Add ``rejected_by`` alone; a measure is taken only of documents that the rules before its first use left.

    Rejected documents have no text any more for the measures that follow.
    """
    judged, known = docs.withColumn("rejected_by", F.lit(None).cast("string")), set()
    for rule in rules:
        if missing := [m for m in rule.needs if m not in known]:
            judged = measure(judged.withColumn("_left", F.when(F.col("rejected_by").isNull(), F.col(text))), "_left", missing).drop("_left")
            known.update(missing)
        judged = judged.withColumn("rejected_by", F.coalesce("rejected_by", F.when(rule.rejects, F.lit(rule.name))))
    return judged.drop(*known)


def keep_good(docs: DataFrame, text: str = "text", sample_rows: int = 2000) -> DataFrame:
    """The documents that no rule rejects, with their own columns.

    Verdicts are written before rows are dropped.  A filter right above them would be pushed
    below the measures and compute these anew for every use.
    """
    path, (named, names) = new_run_dir(docs.sparkSession, "judged"), numbered(docs)
    rules = base_rules() + text_rules(names[text])
    order = cascade_order(estimate_rules(named, rules, names[text], sample_rows))
    cascade(named, order, names[text]).write.parquet(path)
    return renamed_back(docs.sparkSession.read.parquet(path).filter(F.col("rejected_by").isNull()), names)
