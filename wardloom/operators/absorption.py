"""Absorption probabilities of an absorbing Markov chain estimated from observed transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardloom.scratch import checkpoint

_DOUBLINGS_PER_CHECKPOINT = 2


def absorption_probabilities(
    transition_counts: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Compute, per ``state``, the ``probability`` that a random walk from it ends in the target outcome.

    ``transition_counts`` has one row per ``state`` and ``next_state``, both strings, with the count in ``moves``.
    A null ``next_state`` marks absorption, and ``hits`` counts the absorptions in the target outcome. Absorption
    must be reachable from every state, which holds when the transitions come from finite paths.

    The transition matrix is squared by self-join until no state's unabsorbed probability exceeds ``tolerance``. Each
    join doubles the number of steps a row represents, so walks of a billion steps need about thirty joins. The row
    count scales with the number of connected state pairs, not with the number of observed transitions.
    """
    outcomes = "stack(2, true, hits, false, moves - hits) AS (hit, share)"
    transitions = _normalize_transitions(
        transition_counts.selectExpr("state", "next_state", outcomes)
    )
    while True:
        for _ in range(_DOUBLINGS_PER_CHECKPOINT):
            transitions = _square_transitions(transitions)
        transitions = checkpoint(transitions)
        probabilities = transitions.groupBy("state").agg(
            expr("least(sum(if(hit, share, 0)), 1) AS probability"),
            expr("sum(if(next_state IS NULL, 0, share)) AS under_way"),
        )
        if probabilities.filter(col("under_way") > tolerance).isEmpty():
            return probabilities.drop("under_way")


def _square_transitions(transitions: DataFrame) -> DataFrame:
    next_hop = transitions.selectExpr(
        "state AS next_state",
        "next_state AS reached",
        "hit AS then_hit",
        "share AS then_share",
    )
    return _normalize_transitions(
        transitions.join(next_hop, "next_state", "left").selectExpr(
            "state",
            "reached AS next_state",
            "coalesce(then_hit, hit) AS hit",
            "share * coalesce(then_share, 1) AS share",
        )
    )


def _normalize_transitions(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, which only delay absorption, and normalize each state's outgoing probabilities."""
    outgoing = transitions.filter("share > 0 AND NOT state <=> next_state")
    summed = outgoing.groupBy("state", "next_state", "hit").agg(
        F.sum("share").alias("share")
    )
    return summed.withColumn(
        "share", col("share") / F.sum("share").over(Window.partitionBy("state"))
    )
