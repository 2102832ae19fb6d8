"""How far the sources of a language differ in their use of words.

For every pair of sources, the differences between their shares of each term are added up.
Most terms occur in few sources, so two sources mostly compare zeros.  The sum starts from
the value that all terms would give if neither source had them and is then corrected.  Terms
that one source has are corrected from a list of its counts.  Terms that both have come from
a frequent-pattern tree: every term is a row of its sources' counts, in the order of sources,
and rows that begin alike share a path.  A node and an ancestor of it name two counts of two
sources; their correction is computed once and multiplied by the number of terms below.

The tree is never held as a whole.  Equal rows are counted first; then every task walks its
range of the sorted rows with only the current path in memory, which visits the tree's nodes
in order.

All arithmetic is exact.  The share of a term is in parts of ``UNIT``, smoothed by two
occurrences.

Defined results: missing texts, groups and sources count as empty ones; a language whose terms
are all too rare has differences of 0; a language with one source has no pairs; an empty table
gives an empty result.  Repeated rows count as often as they occur; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvsignals.plans.tables import new_run_dir

UNIT = 1_000_000_000
MIN_DOCS = 10  # a term must occur in so many documents of its language
TOP_TERMS = 10
HELD_TERMS = 500_000  # distinct terms that a task counts before it passes them on
HELD_PAIRS = 200_000
#: Terms are runs of ASCII letters and of all characters beyond ASCII; other bytes separate them.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often, and in how many documents, the texts of a task have each term."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            seen = docs[lang, source]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(terms), pa.string()),
                    pa.array([source] * len(terms), pa.string()),
                    pa.array(list(terms), pa.binary()).cast(pa.string()),
                    pa.array(list(terms.values()), pa.int64()),
                    pa.array([seen[t] for t in terms], pa.int64()),
                ],
                ["lang", "source", "term", "n", "docs"],
            )
        counts.clear()
        docs.clear()

    held = 0
    for batch in batches:
        groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for group, text in zip(groups, batch.column("text")):
            terms = text.as_py().translate(FOLDED).split()
            known = counts[group]
            before = len(known)
            known.update(terms)
            docs[group].update(set(terms))
            held += len(known) - before
            if held > HELD_TERMS:
                yield from flush()
                held = 0
    yield from flush()


def term_counts(docs: DataFrame, group_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """lang, term, and ``counts``: an array of (source, n) in the order of sources, for every term in enough documents."""
    texts = docs.select(
        F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    counted = texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    # Tasks have already added up their own terms; one exchange serves both sums.
    sums = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = sums.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"), F.sum("docs").alias("docs"))
    return terms.filter(F.col("docs") >= MIN_DOCS).drop("docs")


def _share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """A smoothed share in parts of UNIT, rounded down, plus 1."""
    n, total, terms = (F.col(c) if isinstance(c, str) else c for c in (n, total, terms))
    dividend = F.lit(UNIT).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
    return F.call_function("div", dividend, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _gap(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def _correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for terms that two sources share, from sorted rows: the tree's nodes in depth-first order.

    A node stands for a count of a source after the counts before it.  It is left when a row
    differs there; by then its number of terms is complete, and it meets each ancestor once.
    """
    found: dict[tuple, int] = defaultdict(int)
    path: list[list] = []  # [source, share of its count, share of none, number of terms]
    lang = None

    def leave(depth: int) -> None:
        while len(path) > depth:
            source, p, p0, terms = path.pop()
            for other, q, q0, _ in path:
                found[lang, other, source] += terms * (_gap(p, q) - _gap(p, q0) - _gap(p0, q) + _gap(p0, q0))
            if path:
                path[-1][3] += terms

    def flush() -> pa.RecordBatch:
        keys = list(zip(*found)) or [(), (), ()]
        batch = pa.RecordBatch.from_arrays([*(pa.array(k, pa.string()) for k in keys), pa.array(found.values(), pa.int64())], ["lang", "source", "item", "value"])
        found.clear()
        return batch

    for batch in batches:
        for row in batch.to_pylist():
            items = [(c["source"], c["p"], c["p0"]) for c in row["counts"]]
            shared = 0
            if row["lang"] == lang:
                while shared < min(len(path), len(items)) and tuple(path[shared][:3]) == items[shared]:
                    shared += 1
            leave(shared)
            lang = row["lang"]
            path.extend([*item, 0] for item in items[shared:])
            path[-1][3] += row["terms"]
            if len(found) > HELD_PAIRS:
                yield flush()
    leave(0)
    yield flush()


def compare_sources(docs: DataFrame, group_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` has every other source of the language with its difference; part ``term``
    the terms that a source uses more than its language does, the most telling first.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "divergence-terms")
    term_counts(docs, group_col, source_col, text_col).write.parquet(path)
    terms = spark.read.parquet(path)

    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((group_col, "lang"), (source_col, "source"))]).distinct()
    each = terms.select("lang", "term", F.explode("counts").alias("c")).select("lang", "term", "c.source", "c.n")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(F.expr("aggregate(counts, 0L, (s, c) -> s + c.n)")).alias("lang_total"))
    totals = groups.join(each.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
    totals = totals.na.fill(0, ["total", "terms", "lang_total"]).withColumn("p0", F.when(F.col("terms") > 0, _share(F.lit(0).cast("long"), "total", "terms")))
    path = new_run_dir(spark, "divergence-totals")
    totals.write.parquet(path)
    totals = spark.read.parquet(path)

    shares = each.join(totals, ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))
    ranked = _pairs(shares, totals).withColumn("part", F.lit("pair")).unionByName(_telling(terms, shares).withColumn("part", F.lit("term")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return ranked.withColumn("rank", rank).filter(f"part = 'pair' OR rank <= {TOP_TERMS}").select("lang", "source", "part", "item", "value", "rank")


def _gap_of(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) DIV ({p} + {q})")


def _telling(terms: DataFrame, shares: DataFrame) -> DataFrame:
    """The terms that each source uses more than its language, as many as are reported."""
    whole = terms.select("lang", "term", F.expr("aggregate(counts, 0L, (s, c) -> s + c.n)").alias("lang_n"))
    above = shares.join(whole, ["lang", "term"]).withColumn("q", _share("lang_n", "lang_total", "terms")).filter("p > q")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = above.select("lang", "source", F.col("term").alias("item"), _gap_of("p", "q").alias("value"))
    return best.withColumn("rank", F.row_number().over(order)).filter(f"rank <= {TOP_TERMS}").drop("rank")


def _pairs(shares: DataFrame, totals: DataFrame) -> DataFrame:
    """The difference of every two sources of a language, both ways round."""
    other = totals.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    pairs = totals.join(other, "lang").filter("source <> item")
    start = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * _gap_of("p0", "q0"), F.lit(0)).alias("value"))

    # What a source has and the other lacks: once for each of its different counts.
    alone = shares.groupBy("lang", "source", "p", "p0").agg(F.count("*").alias("with_count"))
    alone = alone.join(other, "lang").filter("source <> item")
    alone = alone.groupBy("lang", "source", "item").agg(F.sum(F.col("with_count") * (_gap_of("p", "q0") - _gap_of("p0", "q0"))).alias("value"))

    rows = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "p0"))).alias("counts"))
    rows = rows.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    tree = rows.repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts")
    both = tree.mapInArrow(_correct, "lang string, source string, item string, value long")

    one_way = alone.unionByName(both)
    turned = one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return start.unionByName(one_way).unionByName(turned).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
