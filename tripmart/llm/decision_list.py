"""Quality rules learned by sequential covering.

Labelled documents yield an ordered list of rules, each a conjunction of
thresholds on text statistics that marks low quality, such as

    symbol_share >= 0.08 and words >= 120  ->  reject

A rule is grown on two thirds of the rows still uncovered by adding the
threshold with the highest information gain, then pruned on the remaining third;
rows that it covers are set aside before the next rule is sought. The list is
readable, and applies as one conditional expression inside Spark's code.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Threshold:
    feature: str
    at_least: bool
    value: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        x = rows[self.feature].to_numpy()
        return x >= self.value if self.at_least else x <= self.value

    def expression(self) -> Column:
        return F.col(self.feature) >= self.value if self.at_least else F.col(self.feature) <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<='} {self.value:g}"


@dataclass(frozen=True)
class Rule:
    """All thresholds hold: the document is of low quality."""

    thresholds: tuple[Threshold, ...]
    precision: float
    covered: int

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        return reduce(and_, (t.holds(rows) for t in self.thresholds))

    def __str__(self) -> str:
        return f"{' and '.join(map(str, self.thresholds))}  ({self.precision:.3f} of {self.covered} rows)"


def _best_threshold(rows: pd.DataFrame, bad: np.ndarray, features: list[str], cuts: int) -> tuple[float, Threshold | None]:
    """The threshold with the highest gain: bad rows kept, times the growth of their log share."""
    base, best = np.log2(bad.mean()), (1e-9, None)
    for feature in features:
        x = rows[feature].to_numpy()
        values = np.unique(np.quantile(x, np.linspace(0, 1, cuts), method="nearest"))
        order = np.argsort(x, kind="stable")
        bad_up_to = np.concatenate([[0], np.cumsum(bad[order])])
        below, up_to = np.searchsorted(x[order], values, "left"), np.searchsorted(x[order], values, "right")
        for at_least, n, p in (
            (True, len(x) - below, bad_up_to[-1] - bad_up_to[below]),
            (False, up_to, bad_up_to[up_to]),
        ):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1e-9) / np.maximum(n, 1)) - base), 0)
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                best = (float(gain[k]), Threshold(feature, at_least, float(values[k])))
    return best


def learn_rules(
    rows: pd.DataFrame,
    low_quality: np.ndarray,
    features: list[str],
    min_precision: float = 0.95,
    min_covered: int = 5,
    max_thresholds: int = 4,
    cuts: int = 64,
) -> list[Rule]:
    """Rules for the low-quality rows, in the order in which they were found.

    A rule is accepted if at least `min_precision` of the rows it covers, in both
    the growing and the pruning part, are of low quality. Without labels of both
    kinds the list is empty: nothing is rejected.
    """
    rows, bad, rules = rows.reset_index(drop=True), np.asarray(low_quality, bool), []
    part = np.arange(len(rows)) % 3 == 2
    while bad.sum() >= min_covered and not bad.all():
        grow, grow_bad = rows[~part], bad[~part]
        thresholds: list[Threshold] = []
        while len(thresholds) < max_thresholds and grow_bad.any() and not grow_bad.all():
            _, t = _best_threshold(grow, grow_bad, features, cuts)
            if t is None:
                break
            thresholds.append(t)
            keep = t.holds(grow)
            grow, grow_bad = grow[keep], grow_bad[keep]
        if not thresholds:
            break

        def worth(k: int) -> float:
            hit = Rule(tuple(thresholds[:k]), 0, 0).holds(rows) & part
            p = int((hit & bad).sum())
            return (2 * p - int(hit.sum())) / (int(hit.sum()) + 1)

        kept = max(range(1, len(thresholds) + 1), key=lambda k: (worth(k), -k))
        hit = Rule(tuple(thresholds[:kept]), 0, 0).holds(rows)
        precision = float(bad[hit].mean()) if hit.any() else 0.0
        if hit.sum() < min_covered or precision < min_precision:
            break
        rules.append(Rule(tuple(thresholds[:kept]), precision, int(hit.sum())))
        rows, bad, part = rows[~hit].reset_index(drop=True), bad[~hit], part[~hit]
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that holds for a row of statistics, NULL if none does."""
    number = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        number = F.when(reduce(and_, (t.expression() for t in rule.thresholds)), F.lit(k)).otherwise(number)
    return number
