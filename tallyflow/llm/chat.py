"""Repair of the roles in a conversation, and its rendering as one text.

A legal conversation has at most one system turn, at its start; then user and
assistant take turns, beginning with the user. A conversation that breaks
this is repaired at the least cost: dynamic programming over the automaton
of legal turns chooses, turn by turn, between keeping a turn, merging it into
the turn before, giving it another role and inserting an empty turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.sources.tables import load

ROLES = ("system", "user", "assistant")
# Which role may follow which; the start of the conversation is None.
FOLLOWS = {None: ("user", "system"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


class Costs(NamedTuple):
    """Prices of the repairs. Merging is cheap, as it loses nothing."""

    merge: int = 1
    insert: int = 3
    relabel: int = 4


def repair_roles(roles: list[str | None], costs: Costs = Costs()) -> tuple[int, list[tuple[str, str]]]:
    """The cheapest way to make a sequence of roles legal.

    Returns its cost and one (action, role) for each step: ``keep``,
    ``merge`` and ``relabel`` use up the next turn, ``insert`` adds an empty
    one. An unknown or null role always costs a relabel, also when merged.
    Among equal costs, the step listed first here wins.
    """
    best: dict[str | None, int] = {None: 0}
    trail: list[dict[str, tuple[str | None, tuple[tuple[str, str], ...]]]] = []
    for role in roles:
        reached: dict[str, int] = {}
        came: dict[str, tuple[str | None, tuple[tuple[str, str], ...]]] = {}
        for state, spent in best.items():
            options = []
            if state is not None:
                options.append((state, costs.merge + (0 if role == state else costs.relabel), (("merge", state),)))
            for following in FOLLOWS[state]:
                take = "keep" if following == role else "relabel"
                options.append((following, 0 if take == "keep" else costs.relabel, ((take, following),)))
                for later in FOLLOWS[following]:
                    if later == role:
                        options.append((later, costs.insert, (("insert", following), ("keep", later))))
            for end, price, steps in options:
                if end not in reached or spent + price < reached[end]:
                    reached[end], came[end] = spent + price, (state, steps)
        best = reached
        trail.append(came)
    state = min(best, key=best.get)
    total, steps = best[state], []
    for came in reversed(trail):
        state, taken = came[state]
        steps.append(taken)
    return total, [step for taken in reversed(steps) for step in taken]


def escaped(text: str) -> str:
    """A text in which no ``<|`` is left, so it can't end its turn or start another.

    A backslash goes between the two, also behind backslashes that are there
    already. Taking one away again gives back the text.
    """
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def render(roles: list[str | None], texts: list[str], costs: Costs = Costs()) -> tuple[int, int, str]:
    """Cost, number of turns and text of a repaired conversation.

    Each turn is ``<|role|>``, a newline, its text and ``<|end|>``; merged
    texts are joined by a newline. Such marks inside a text are escaped.
    """
    total, steps = repair_roles(roles, costs)
    turns: list[tuple[str, list[str]]] = []
    waiting = map(escaped, texts)
    for action, role in steps:
        if action == "merge":
            turns[-1][1].append(next(waiting))
        else:
            turns.append((role, [] if action == "insert" else [next(waiting)]))
    return total, len(turns), "".join(f"<|{role}|>\n" + "\n".join(parts) + "<|end|>\n" for role, parts in turns)


def format_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation with its repaired, rendered text.

    Takes conv_id, turn, role and text; roles are read without outer white
    space and in lower case. Null texts are empty, null turn numbers come
    first and exact repeats of a turn count once. Turns of equal number are
    ordered by role and text. Returns conv_id, n_turns, n_rendered, cost and
    rendered. The turns arrive sorted and one conversation is held at a time,
    so memory follows the longest conversation, which is one text in the end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in zip(*(column.to_pylist() for column in batch.columns)))
        done: list[tuple] = []
        waiting = 0
        for conv_id, group in groupby(turns, itemgetter(0)):
            _, roles, texts = zip(*group)
            cost, n_rendered, rendered = render([r if r in ROLES else None for r in roles], list(texts), costs)
            done.append((conv_id, len(roles), n_rendered, cost, rendered))
            waiting += len(rendered)
            if waiting > 4_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
                done, waiting = [], 0
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("n_rendered", pa.int64()), ("cost", pa.int64()), ("rendered", pa.string())])
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.lower(F.regexp_replace("role", r"^\s+|\s+$", "")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return dealt.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, n_turns long, n_rendered long, cost long, rendered string")


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, repaired at least cost and rendered for training."""
    return format_conversations(load(spark, data_dir, "conversations"))
