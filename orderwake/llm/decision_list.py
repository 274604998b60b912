"""Learn an ordered list of threshold rules by sequential covering with reduced-error pruning (after Cohen, 1995)."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

MAX_RULES = 16
MAX_CONDITIONS = 4
# Minimum count and fraction of bad examples that a rule must cover, to avoid fitting noise.
MIN_SUPPORT = 2
MIN_SUPPORT_SHARE = 0.01
MIN_PRECISION = 2 / 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column | np.ndarray]) -> Column | np.ndarray:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """A rejection rule that matches when all of its conditions hold."""

    conditions: Sequence[Condition]

    def holds(self, features: Mapping[str, Column | np.ndarray]) -> Column | np.ndarray:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
    case = when(lit(False), lit(""))
    for rule in rules:
        case = case.when(rule.holds(features), str(rule))
    return case


def learn_rules(features: Mapping[str, np.ndarray], is_bad: np.ndarray) -> list[Rule]:
    """Learn rules that cover the ``is_bad`` examples, strongest first. Return no rules if nothing separates the classes.

    Each rule is grown on two thirds of the remaining uncovered examples and pruned on the held-out third. Examples
    should be in random order.
    """
    rules = []
    min_support = max(MIN_SUPPORT, MIN_SUPPORT_SHARE * is_bad.sum())
    while len(rules) < MAX_RULES:
        is_holdout = np.where(is_bad, is_bad.cumsum(), (~is_bad).cumsum()) % 3 == 0
        if not (
            conditions := _grow_rule(_rows(features, ~is_holdout), is_bad[~is_holdout])
        ):
            break
        rule = _prune_rule(conditions, _rows(features, is_holdout), is_bad[is_holdout])
        covered = rule.holds(features)
        holdout_labels = is_bad[covered & is_holdout]
        if (
            is_bad[covered].sum() < min_support
            or is_bad[covered].mean() < MIN_PRECISION
            or 2 * holdout_labels.sum() < len(holdout_labels)
        ):
            break
        rules.append(rule)
        features = _rows(features, ~covered)
        is_bad = is_bad[~covered]
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray], is_bad: np.ndarray
) -> list[Condition]:
    """Greedily add the condition with the highest information gain until no good example is covered."""
    conditions = []
    while is_bad.any() and not is_bad.all() and len(conditions) < MAX_CONDITIONS:
        splits = [
            _find_best_split(name, above, values, is_bad)
            for name, values in features.items()
            for above in (True, False)
        ]
        if not (splits := [split for split in splits if split]):
            break
        conditions.append(max(splits, key=lambda split: split[0])[1])
        covered = conditions[-1].holds(features)
        features, is_bad = _rows(features, covered), is_bad[covered]
    return conditions


def _find_best_split(
    name: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition] | None:
    """Return the score and condition of a feature's best split in one direction, or None if no split has any gain.

    The score is the information gain, boosted by up to 50% for a wide margin. A threshold placed close to the good
    examples just to cover one more bad example would overfit and reject unseen good texts.
    """
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    bad_counts = is_bad[order].cumsum()
    split_indices = np.flatnonzero((values[1:] != values[:-1]) & (bad_counts[:-1] > 0))
    gains = bad_counts[split_indices] * np.log2(
        bad_counts[split_indices] / (split_indices + 1) / is_bad.mean()
    )
    scores = gains * (
        1 + np.minimum(np.abs(np.diff(values))[split_indices] / values.std(), 1) / 2
    )
    if not len(split_indices) or scores.max() <= 0:
        return None
    low, high = sorted(values[split_indices[scores.argmax()] :][:2].tolist())
    return scores.max(), Condition(name, above, _round_between(low, high))


def _prune_rule(
    conditions: list[Condition], features: Mapping[str, np.ndarray], is_bad: np.ndarray
) -> Rule:
    """Return the shortest prefix of ``conditions`` that scores best on the held-out examples.

    A condition is therefore kept only if the examples it excludes are not bad often enough to warrant rejection.
    """
    rules = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    covered_labels = [is_bad[rule.holds(features)] for rule in rules]
    return rules[
        np.argmax(
            [labels.sum() - MIN_PRECISION * len(labels) for labels in covered_labels]
        )
    ]


def _round_between(low: float, high: float) -> float:
    """Return a value with few significant digits in the middle half of the interval, falling back to ``low``."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _rows(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}
