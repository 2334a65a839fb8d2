"""Computes a finite automaton's start state for each input block using a parallel prefix scan.

A block's start state depends on all preceding blocks, but its transition table (the end state for
each possible start state) does not. Transitions compose, so adjacent blocks are merged level by
level until one group spans an input. The actual start states are then propagated back down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.operators.joins import lookup
from anaquel.scratch import pin

_FAN_IN = 256

_COMPOSED_TRANSITIONS = """aggregate(slice(run, 2, size(run)), run[0].step,
    (done, next) -> transform(done, state -> next.step[state]))"""
_RUNNING_STATES = """aggregate(slice(run, 1, size(run) - 1), CAST(array(state) AS array<int>),
    (states, next) -> array_append(states, next.step[element_at(states, -1)]))"""


def compute_start_states(
    transitions: DataFrame, key: str, stride: int, max_offset: int
) -> DataFrame:
    """Return key, place and start ``state`` per (key, place, step) row. Each key starts in state 0.

    ``step`` maps each start state to the block's end state. ``place`` is the block's offset, from 0
    to at most ``max_offset``. Offsets are normally at least ``stride`` apart, which bounds group size.
    """
    group_span = stride * _FAN_IN
    sorted_blocks = F.expr("sort_array(collect_list(struct(place, step))) AS run")
    groups = transitions.groupBy(key, F.expr(f"place DIV {group_span} AS run_no")).agg(
        sorted_blocks
    )
    if max_offset < group_span:
        groups = groups.withColumn("state", F.lit(0))
    else:
        groups = pin(groups)
        composed = groups.selectExpr(
            key, "run_no AS place", f"{_COMPOSED_TRANSITIONS} AS step"
        )
        start_states = compute_start_states(composed, key, 1, max_offset // group_span)
        groups = lookup(
            groups, start_states.withColumnRenamed("place", "run_no"), [key, "run_no"]
        )
    return groups.selectExpr(
        key, f"inline(arrays_zip(run.place, {_RUNNING_STATES})) AS (place, state)"
    )
