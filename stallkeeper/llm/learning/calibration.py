"""Isotonic calibration of model margins into probabilities (Zadrozny and Elkan 2002)."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import when


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing piecewise linear function through (margin, probability) `knots`, clamped at both ends."""

    knots: tuple[tuple[float, float], ...]

    def probability(self, margin: Column) -> Column:
        expr = when(margin <= self.knots[0][0], self.knots[0][1])
        for (start, low), (end, high) in pairwise(self.knots):
            expr = expr.when(
                margin < end, low + (margin - start) / (end - start) * (high - low)
            )
        return expr.otherwise(self.knots[-1][1])


class _Pool(NamedTuple):
    start: float
    end: float
    positives: float
    rows: int


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit with the pool adjacent violators algorithm. Tied margins share a probability; empty input gives a constant 0."""
    distinct, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    positives = np.bincount(inverse, labels, len(distinct))
    pools: list[_Pool] = []
    for pool in map(
        _Pool, distinct.tolist(), distinct.tolist(), positives.tolist(), counts.tolist()
    ):
        while (
            pools and pools[-1].positives * pool.rows >= pool.positives * pools[-1].rows
        ):
            previous = pools.pop()
            pool = _Pool(
                previous.start,
                pool.end,
                previous.positives + pool.positives,
                previous.rows + pool.rows,
            )
        pools.append(pool)
    knots = {
        margin: pool.positives / pool.rows
        for pool in pools
        for margin in (pool.start, pool.end)
    }
    return Calibration(tuple(knots.items()) or ((0.0, 0.0),))
