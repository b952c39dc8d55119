"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen 1995)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Weight of a negative example relative to a positive one while growing a rule. A later rule can still recover a false
# negative, but no rule can undo a false positive.
_FALSE_POSITIVE_COST = 30


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with its support and precision at training time."""

    conditions: tuple[Condition, ...]
    support: int
    precision: float

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE WHEN`` expression that returns the text of the first matching rule, or null."""
        expression = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            expression = expression.when(
                _matches_all(rule.conditions, features), str(rule)
            )
        return expression

    def __str__(self) -> str:
        return "\n".join(
            f"{rule}  ({rule.precision:.1%} of {rule.support})" for rule in self.rules
        )


def learn_decision_list(
    features: pd.DataFrame,
    labels: pd.Series,
    min_precision: float = 0.7,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that match the positive examples. The examples should be in random order.

    Each rule is grown on two thirds of the examples not covered by earlier rules, and pruned on the held-out third.
    Learning stops at the first rule whose holdout precision is below 50%, or whose smoothed precision on all remaining
    examples is below ``min_precision``. No rules are learned unless both classes are present.
    """
    rules = []
    while labels.any():
        is_holdout = labels.groupby(labels).cumcount() % 3 == 2
        unpruned = _grow_rule(
            features[~is_holdout], labels[~is_holdout], max_conditions
        )
        if not unpruned:
            break
        conditions = _prune_rule(unpruned, features[is_holdout], labels[is_holdout])
        covered = _matches_all(conditions, features)
        if (
            _smoothed_precision(labels[covered & is_holdout]) < 0.5
            or _smoothed_precision(labels[covered]) < min_precision
        ):
            break
        rules.append(
            Rule(conditions, int(covered.sum()), float(labels[covered].mean()))
        )
        features = features[~covered]
        labels = labels[~covered]
    return DecisionList(tuple(rules))


def _matches_all(
    conditions: Sequence[Condition], features: pd.DataFrame | Mapping[str, Column]
) -> pd.Series | Column:
    return reduce(and_, (condition.holds(features) for condition in conditions))


def _smoothed_precision(labels: pd.Series) -> float:
    return (labels.sum() + 1) / (len(labels) + 2)


def _grow_rule(
    features: pd.DataFrame, labels: pd.Series, max_conditions: int
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until no negative example is covered, up to ``max_conditions``."""
    conditions = []
    while len(conditions) < max_conditions and not labels.all():
        splits = [
            split
            for name in features
            for split in _find_best_splits(features[name], labels)
        ]
        if not splits:
            break
        *_, condition = max(splits, key=lambda split: split[:2])
        conditions.append(condition)
        covered = condition.holds(features)
        features, labels = features[covered], labels[covered]
    return tuple(conditions)


def _find_best_splits(
    feature: pd.Series, labels: pd.Series
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction with positive gain, as (FOIL gain, threshold margin, condition)."""
    values, value_indices = np.unique(feature, return_inverse=True)
    if len(values) < 2:
        return []
    rows_below = np.cumsum(np.bincount(value_indices))[:-1]
    positives_below = np.cumsum(np.bincount(value_indices, labels))[:-1]
    sides = {
        False: (positives_below, rows_below),
        True: (labels.sum() - positives_below, len(labels) - rows_below),
    }
    splits = []
    for above, (n_positives, n_rows) in sides.items():
        gains = n_positives * np.log2(
            _weighted_precision(np.maximum(n_positives, 1), n_rows)
            / _weighted_precision(labels.sum(), len(labels))
        )
        best = gains.argmax()
        if gains[best] > 0:
            low, high = values[best : best + 2]
            condition = Condition(feature.name, above, float(low + high) / 2)
            splits.append((gains[best], (high - low) / feature.std(), condition))
    return splits


def _weighted_precision(n_positives: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
    return n_positives / (n_positives + _FALSE_POSITIVE_COST * (n_rows - n_positives))


def _prune_rule(
    conditions: tuple[Condition, ...], features: pd.DataFrame, labels: pd.Series
) -> tuple[Condition, ...]:
    """Return the prefix of ``conditions`` with the best holdout precision, preferring the shortest on ties."""
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    return max(
        prefixes,
        key=lambda prefix: _smoothed_precision(labels[_matches_all(prefix, features)]),
    )
