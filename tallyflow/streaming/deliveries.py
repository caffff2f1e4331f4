"""Redelivered messages dropped from a stream, with state as small as its gaps.

Brokers number the messages of a topic partition one after another, so the
positions already seen form a few runs. The state holds these runs, not the
positions: a partition read without gaps costs one run per block of offsets,
however many messages it has had.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.sources.topics import POSITION

# Offsets per state entry: a topic partition with much traffic is checked by several tasks.
BLOCK = 1_000_000

_BLOCK_KEY = "__block"


def first_deliveries(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """The messages without redelivered copies: one row per topic, partition and offset.

    In a stream, copies of earlier batches are dropped too, however late they
    arrive. Which one of several copies in a batch stays is open. Give only
    the columns that are needed later, and give messages of every kind: a
    filter before this step would leave gaps, which cost state.
    """
    if not messages.isStreaming:
        return messages.dropDuplicates(POSITION)
    blocks = messages.withColumn(_BLOCK_KEY, F.floor(F.col("offset") / F.lit(int(block))))
    return blocks.groupBy("topic", "partition", _BLOCK_KEY).applyInPandasWithState(
        _unseen, messages.schema, "firsts BINARY, ends BINARY", "append", "NoTimeout"
    )


def _unseen(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    runs = tuple(np.frombuffer(b, dtype=np.int64) for b in state.get) if state.exists else (np.empty(0, np.int64),) * 2
    for part in parts:
        part = part.drop(columns=_BLOCK_KEY).drop_duplicates("offset")
        new = part[~in_runs(runs, part["offset"].to_numpy())]
        runs = add_to_runs(runs, new["offset"].to_numpy())
        yield new
    state.update(tuple(bytes(side.tobytes()) for side in runs))


def in_runs(runs: tuple[np.ndarray, np.ndarray], offsets: np.ndarray) -> np.ndarray:
    """Which offsets lie in one of the runs, given as sorted first offsets and ends (last + 1)."""
    firsts, ends = runs
    at = np.searchsorted(firsts, offsets, side="right") - 1
    found = at >= 0
    found[found] = offsets[found] < ends[at[found]]
    return found


def add_to_runs(runs: tuple[np.ndarray, np.ndarray], offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs with distinct new offsets added; runs that touch become one."""
    firsts = np.concatenate([runs[0], offsets])
    ends = np.concatenate([runs[1], offsets + 1])
    order = np.argsort(firsts)
    firsts, ends = firsts[order], ends[order]
    apart = firsts[1:] != ends[:-1]
    edge = np.ones(min(1, len(firsts)), dtype=bool)
    return firsts[np.concatenate([edge, apart])], ends[np.concatenate([apart, edge])]
