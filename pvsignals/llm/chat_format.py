"""Chats repaired to a legal order of roles at the lowest cost, and rendered.

A legal chat may open with a system turn and then alternates user and assistant, user first.
A turn that breaks the order is merged into the turn before it, given another role, or
preceded by an empty turn.  Dynamic programming over the automaton of legal turns picks the
cheapest set of such repairs for the whole chat.

A chat may hold any number of turns.  Turns are sorted over the cluster and cut into blocks;
each block is reduced to the lowest cost between every pair of automaton states, the few
blocks of a long chat are chained through these tables, and then every block repairs its own
turns between the states it was given.

The result has one row per turn; its ``rendered`` pieces, in the order of ``place``, are the
chat.  Defined results: turns without a number come first and ties are ordered by role and
text; repeated rows are turns of their own; a missing role may become any; a missing text is
rendered as empty; control marks inside texts are broken up; rows without a conversation id
form one chat; an empty table gives an empty result.  Only the four named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvsignals.plans.tables import new_run_dir

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = ("start", *ROLES)
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
BLOCK_TURNS = 4096


def steps(role: str | None) -> list[tuple[int, int, float, str, int]]:
    """Ways to take a turn: from state, to state, cost, action and the role inserted before (0: none)."""
    found = []
    for state, follows in NEXT.items():
        for new in (SYSTEM, USER, ASSISTANT):
            relabel = 0.0 if STATES[new] == role else RELABEL if role in ROLES else RELABEL / 2
            if new == state:
                found.append((state, new, relabel + MERGE, "merge", 0))
            elif new in follows:
                found.append((state, new, relabel, "relabel" if relabel else "keep", 0))
            else:
                found += [(state, new, relabel + INSERT, "insert", x) for x in follows if new in NEXT[x]]
    return found


STEPS = {role: steps(role) for role in (*ROLES, None)}


def _ways(role: str | None) -> list[tuple[int, int, float, str, int]]:
    return STEPS[role if role in ROLES else None]


def block_costs(roles: list[str | None]) -> np.ndarray:
    """The lowest cost of taking the turns from each state (row) to each state (column)."""
    costs = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        after = np.full((4, 4), np.inf)
        for a, b, cost, _, _ in _ways(role):
            after[:, b] = np.minimum(after[:, b], costs[:, a] + cost)
        costs = after
    return costs


def chain(tables: list[np.ndarray]) -> list[int]:
    """The states between blocks on the cheapest way through all of them; ties take the first state."""
    best, came = np.array([0.0, np.inf, np.inf, np.inf]), []
    for table in tables:
        total = best[:, None] + table
        came.append(total.argmin(axis=0))
        best = total.min(axis=0)
    states = [int(best.argmin())]
    for back in reversed(came):
        states.append(int(back[states[-1]]))
    return states[::-1]


def repair(roles: list[str | None], first: int = START, last: int | None = None) -> list[tuple[int, str, int]]:
    """New role, action and inserted role of every turn on the cheapest way between two states."""
    best, came = [0.0 if s == first else np.inf for s in range(4)], []
    for role in roles:
        after, back = [np.inf] * 4, [None] * 4
        for way in _ways(role):
            if best[way[0]] + way[2] < after[way[1]]:
                after[way[1]], back[way[1]] = best[way[0]] + way[2], way
        best = after
        came.append(back)
    state, out = int(np.argmin(best)) if last is None else last, []
    for back in reversed(came):
        way = back[state]
        out.append((way[1], way[3], way[4]))
        state = way[0]
    return out[::-1]


def _head(state: int) -> str:
    return f"<|im_start|>{STATES[state]}\n"


END = "<|im_end|>\n"


def _rendered(taken: list[tuple[int, str, int]], texts: list[str | None], first: int, closes: bool) -> list[str]:
    """The piece of each turn; a turn is closed by the next one, and the chat's last by itself."""
    pieces, before = [], first
    for (role, action, inserted), text in zip(taken, texts):
        text = (text or "").replace("<|", "< |")
        close = "" if before == START else END
        empty = f"{_head(inserted)}{END}" if inserted else ""
        pieces.append("\n\n" + text if action == "merge" else close + empty + _head(role) + text)
        before = role
    if closes and pieces:
        pieces[-1] += END
    return pieces


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn: conversation, block and place for the order, turn, role, new_role, action, rendered."""
    spark, path = turns.sparkSession, new_run_dir(turns.sparkSession, "chat-blocks")
    named = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    tie = F.xxhash64("text")
    order = ["conv", "turn", "role", "tie"]
    kinds = {f.name: f.dataType.simpleString() for f in named.schema}

    def number(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = 0
        for part in parts:
            part["place"] = part["partition"] * (1 << 33) + np.arange(seen, seen + len(part))
            seen += len(part)
            yield part.drop(columns=["partition", "tie"])

    (
        named.withColumn("tie", tie)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("partition", F.spark_partition_id().cast("long"))
        .mapInPandas(number, f"conv {kinds['conv']}, turn {kinds['turn']}, role string, text string, place long")
        .withColumn("block", F.floor(F.col("place") / BLOCK_TURNS))
        .write.parquet(path)
    )
    placed = spark.read.parquet(path)

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        rows = [
            (part["conv"].iloc[0], part["block"].iloc[0], block_costs(part["role"].tolist()).ravel().tolist())
            for _, part in block.sort_values("place").groupby("conv", sort=False, dropna=False)
        ]
        return pd.DataFrame(rows, columns=["conv", "block", "costs"])

    def connect(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block", ignore_index=True)
        states = chain([np.array(c).reshape(4, 4) for c in blocks["costs"]])
        blocks["first"], blocks["last"] = states[:-1], states[1:]
        blocks["closes"] = [False] * (len(blocks) - 1) + [True]
        return blocks[["conv", "block", "first", "last", "closes"]]

    # Only chats that span blocks need chaining; the others start and end in their block.
    spans = placed.groupBy("conv", "block").count().groupBy("conv").count().filter("count > 1").select(F.col("conv").alias("_conv"))
    long_turns = placed.select("conv", "block", "place", "role").join(spans, F.col("conv").eqNullSafe(F.col("_conv")), "left_semi")
    ends = (
        long_turns.groupBy("block").applyInPandas(reduce, f"conv {kinds['conv']}, block long, costs array<double>")
        .groupBy("conv").applyInPandas(connect, f"conv {kinds['conv']}, block long, first int, last int, closes boolean")
        .select(F.col("conv").alias("_conv"), F.col("block").alias("_block"), "first", "last", "closes")
    )

    def finish(block: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in block.sort_values("place").groupby("conv", sort=False, dropna=False):
            alone = pd.isna(part["first"].iloc[0])
            first, last = (START, None) if alone else (int(part["first"].iloc[0]), int(part["last"].iloc[0]))
            taken = repair(part["role"].tolist(), first, last)
            part = part.assign(new_role=[STATES[t[0]] for t in taken], action=[t[1] for t in taken])
            part["rendered"] = _rendered(taken, part["text"].tolist(), first, alone or bool(part["closes"].iloc[0]))
            out.append(part[["conv", "place", "turn", "role", "new_role", "action", "rendered"]])
        return pd.concat(out)

    schema = f"conv {kinds['conv']}, place long, turn {kinds['turn']}, role string, new_role string, action string, rendered string"
    return (
        placed.join(ends, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")), "left")
        .drop("_conv", "_block")
        .groupBy("block").applyInPandas(finish, schema)
        .withColumnRenamed("conv", conv_col)
    )
