"""Decision lists of threshold rules, learnt by sequential covering and emitted as one Spark ``CASE`` expression."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __call__(self, features: np.ndarray | Column) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in the order they were learnt. A row is positive if it matches any rule, and negative otherwise."""

    rules: tuple[Rule, ...]

    def __str__(self) -> str:
        return "\n".join(map(_format_rule, self.rules))

    def first_match(self, features: Column) -> Column:
        """Return the text of the first rule that matches the ``features`` struct, or null if none does."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(
                _evaluate_rule(rule, features, F.lit(True)), _format_rule(rule)
            )
        return case_expr


def fit_decision_list(
    examples: np.ndarray,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Fit a decision list to a record array of features, in arbitrary order, and their boolean labels.

    Each rule is grown on two thirds of the examples not covered by earlier rules and pruned on the other third.
    Training stops at the first rule that is below ``min_support`` overall or below ``min_precision`` on either split.
    """
    rules = []
    while labels.any() and not labels.all():
        prune_mask = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        rule = _prune_rule(
            _grow_rule(examples[~prune_mask], labels[~prune_mask]),
            examples[prune_mask],
            labels[prune_mask],
        )
        covered = _coverage_mask(rule, examples)
        covered_labels = labels[covered & prune_mask], labels[covered & ~prune_mask]
        if (
            not rule
            or labels[covered].sum() < min_support
            or any(y.sum() < min_precision * len(y) for y in covered_labels)
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        labels = labels[~covered]
    return DecisionList(tuple(rules))


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


def _evaluate_rule(
    rule: Sequence[Condition], features: np.ndarray | Column, mask: np.ndarray | Column
) -> np.ndarray | Column:
    for condition in rule:
        mask = mask & condition(features)
    return mask


def _coverage_mask(rule: Sequence[Condition], examples: np.ndarray) -> np.ndarray:
    return _evaluate_rule(rule, examples, np.ones(len(examples), dtype=bool))


def _grow_rule(examples: np.ndarray, labels: np.ndarray) -> Rule:
    """Greedily add conditions by information gain until no negatives are covered or no split has a positive gain."""
    rule = []
    while not labels.all():
        gain, _, condition = max(
            _find_best_splits(examples, labels), default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        examples, labels = examples[condition(examples)], labels[condition(examples)]
    return tuple(rule)


def _find_best_splits(
    examples: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[float, float, Condition]]:
    """Yield the information gain, relative margin and condition of the best split for each feature and direction."""
    for feature in examples.dtype.names:
        values, value_indices = np.unique(examples[feature], return_inverse=True)
        if len(values) == 1:
            continue
        cum_positives = np.cumsum(np.bincount(value_indices, labels))[:-1]
        cum_counts = np.cumsum(np.bincount(value_indices))[:-1]
        for above, true_positives, n_covered in (
            (False, cum_positives, cum_counts),
            (True, labels.sum() - cum_positives, len(labels) - cum_counts),
        ):
            gains = true_positives * np.log(
                np.maximum(true_positives, 1) / n_covered / labels.mean()
            )
            low, high = values[gains.argmax() : gains.argmax() + 2]
            yield gains.max(), (high - low) / (abs(high) + abs(low)), Condition(
                feature, above, float(low + high) / 2
            )


def _prune_rule(rule: Rule, examples: np.ndarray, labels: np.ndarray) -> Rule:
    """Return the shortest rule prefix that maximizes true positives minus false positives on the pruning set."""

    def score_prefix(prefix: Rule) -> int:
        return (2 * labels[_coverage_mask(prefix, examples)] - 1).sum()

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=rule,
    )
