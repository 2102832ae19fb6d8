"""A hash tree over a table, with a proof for every row.

Each row is hashed to a leaf.  The leaves of a group (a language, say) are ordered by id, and
every ``FANOUT`` neighbours are hashed to one node, level by level, until one is left.  The
groups' roots are joined to one root in the same way.  Whoever holds a row, its proof and the
root can check the row without the table.

Leaves are cut into aligned runs, each hashed to its own top by one task.  The runs then climb
together by a butterfly exchange: in each round a run sends the top it has reached to its
counterparts in the neighbouring subtrees, and all of them hash the common parent.  Every run
repeats the hashing of its ancestors, but when the last round ends it holds its whole proof, and
nothing needs to be sent back down.  A round moves at most ``FANOUT`` short rows to each run.

Defined results: a missing value is hashed as ``-``, any other as its length and its text, so
missing and empty differ.  Rows without an id come first, rows that share an id are ordered by
their leaf, and rows without a group form the first group.  A group's only leaf is its root.
An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvsignals.plans.tables import new_run_dir

FANOUT = 8
RUN_LEVELS = 4  # levels that one task hashes, so a run has FANOUT ** RUN_LEVELS leaves
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(values: Sequence[Column | str]) -> Column:
    """The digest of a row's values, each led by its length in bytes."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: str, before: str = "before", after: str = "after") -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    steps = F.zip_with(before, after, lambda left, right: F.struct(left.alias("left"), right.alias("right")))
    return F.aggregate(steps, F.col(leaf), lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with their place in their tree's order, from 0, and the tree's size.  No task ranks a whole tree."""
    path = new_run_dir(rows.sparkSession, "hash-tree-order")
    rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("mark", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("mark", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("mark").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    shifts = parts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(shifts, ["tree", "part"]).withColumn("place", F.col("mark") + F.col("shift")).drop("mark", "part", "shift")


def _exchange(nodes: DataFrame, span: int) -> DataFrame:
    """One round: subtrees of ``span`` nodes meet their neighbours; each node gets the parent's digest and its new siblings.

    In a shorter last subtree, a node serves several counterparts of the full ones.
    """
    sizes = nodes.withColumn("own", F.expr(f"place DIV {span}")).withColumn("low", F.col("place") % span)
    sizes = sizes.withColumn("first", F.expr(f"own - own % {FANOUT}")).withColumn("last", F.expr(f"least(first + {FANOUT - 1}, (size - 1) DIV {span})"))
    receivers = f"""CASE WHEN size <= {span} THEN array(place) ELSE flatten(transform(sequence(first, last), t ->
        CASE WHEN low < least({span}L, size - t * {span})
        THEN transform(sequence(low, least({span}L, size - t * {span}) - 1, least({span}L, size - own * {span})), x -> t * {span} + x)
        ELSE array() END)) END"""
    sent = sizes.withColumn("to", F.explode(F.expr(receivers)))
    mine = F.col("to") == F.col("place")
    met = sent.groupBy("tree", F.col("to").alias("place")).agg(
        F.first("size").alias("size"),
        F.array_sort(F.collect_list(F.struct("own", "digest"))).alias("met"),
        *[F.first(F.when(mine, F.col(side)), ignorenulls=True).alias(side) for side in ("before", "after")],
    )
    joined = {
        "before": f"array_join(transform(filter(met, m -> m.own < place DIV {span}), m -> m.digest), '')",
        "after": f"array_join(transform(filter(met, m -> m.own > place DIV {span}), m -> m.digest), '')",
    }
    higher = F.col("size") > span
    return met.select(
        "tree",
        "place",
        "size",
        F.when(higher, F.sha2(F.expr("array_join(met.digest, '')"), 256)).otherwise(F.col("met")[0]["digest"]).alias("digest"),
        *[F.when(higher, F.concat(side, F.array(F.expr(sql)))).otherwise(F.col(side)).alias(side) for side, sql in joined.items()],
    )


def _climb(nodes: DataFrame) -> DataFrame:
    """For nodes (tree, place, size, digest): the root of their tree as ``digest`` and the siblings on the way to it."""
    size, span = nodes.agg(F.max("size")).first()[0] or 0, 1
    nothing = F.array().cast("array<string>")
    nodes = nodes.select("tree", "place", "size", "digest", nothing.alias("before"), nothing.alias("after"))
    while span < size:
        nodes, span = _exchange(nodes, span), span * FANOUT
    path = new_run_dir(nodes.sparkSession, "hash-tree-tops")
    nodes.write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def _levels(leaves: list[str], size: int, height: int) -> list[list[str]]:
    """A run's nodes from its leaves to its top; a tree of ``size`` leaves ends where one node is left."""
    levels = [leaves]
    while size > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def _top(run: pa.Table, height: int) -> pa.Table:
    run = run.sort_by("place")
    top = _levels(run["leaf"].to_pylist(), run["size"][0].as_py(), height)[-1]
    return run.select(["tree", "run", "size"]).slice(0, 1).append_column("digest", pa.array(top))


def _prove(run: pa.Table, top: pa.Table, height: int) -> pa.Table:
    """The rows of a run with their proofs: siblings inside the run, then those of the run itself."""
    run = run.sort_by("place")
    levels = _levels(run["leaf"].to_pylist(), run["size"][0].as_py(), height)
    above = top.to_pylist()[0]
    before, after = [], []
    for i in range(run.num_rows):
        left, right = [], []
        for level in levels[:-1]:
            first = i - i % FANOUT
            left.append("".join(level[first:i]))
            right.append("".join(level[i + 1 : first + FANOUT]))
            i //= FANOUT
        before.append(left + above["before"])
        after.append(right + above["after"])
    proofs = pa.table({
        "subroot": pa.array([above["subroot"]] * run.num_rows, pa.string()),
        "root": pa.array([above["root"]] * run.num_rows, pa.string()),
        "before": pa.array(before, pa.list_(pa.string())),
        "after": pa.array(after, pa.list_(pa.string())),
    })
    for name in ("claimed", "leaf", "id"):
        proofs = proofs.add_column(0, name, run[name])
    return proofs


def manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang", columns: Sequence[str] = COLUMNS, claimed: Column | None = None, run_levels: int = RUN_LEVELS) -> DataFrame:
    """id, leaf, claimed, subroot, root and proof of every row; the proof's siblings stand ``before`` and ``after``, level by level.

    ``claimed`` is a leaf to be checked against the proof in place of the row's own, if not NULL.
    """
    spark, run_leaves = docs.sparkSession, FANOUT**run_levels
    leaf = leaf_hash(columns)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # sorts missing groups first
    path = new_run_dir(spark, "hash-tree-leaves")
    docs.select(F.col(id_col).alias("id"), tree.alias("tree"), leaf.alias("leaf"), (leaf if claimed is None else F.coalesce(claimed, leaf)).alias("claimed")).write.parquet(path)
    leaves = _numbered(spark.read.parquet(path), ["id", "leaf"]).withColumn("run", F.expr(f"place DIV {run_leaves}"))

    runs = leaves.select("tree", "run", "size", "place", "leaf").groupBy("tree", "run").applyInArrow(lambda run: _top(run, run_levels), "tree string, run long, size long, digest string")
    n_runs = F.expr(f"(size + {run_leaves - 1}) DIV {run_leaves}")
    climbed = _climb(runs.select("tree", F.col("run").alias("place"), n_runs.alias("size"), "digest"))
    groups = climbed.filter("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("digest").alias("leaf"))
    numbered = _numbered(groups, ["group"])
    joined = _climb(numbered.select("tree", "place", "size", F.col("leaf").alias("digest"))).withColumnsRenamed({"digest": "root", "before": "left", "after": "right"})
    roots = numbered.select("place", F.col("group").alias("tree")).join(joined.select("place", "root", "left", "right"), "place").drop("place")
    tops = climbed.join(roots, "tree").select(
        "tree", F.col("place").alias("run"), F.col("digest").alias("subroot"), "root", F.concat("before", "left").alias("before"), F.concat("after", "right").alias("after")
    )
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, leaf string, claimed string, subroot string, root string, before array<string>, after array<string>"
    return leaves.groupBy("tree", "run").cogroup(tops.groupBy("tree", "run")).applyInArrow(lambda run, top: _prove(run, top, run_levels), schema).withColumnRenamed("id", id_col)
