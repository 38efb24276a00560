"""How large paired differences are: the estimate and interval that belong to the signed-rank test.

The estimate is the median of the averages of every two differences, and the interval
ends at two of these averages counted from both sides. There are n(n+1)/2 of them, so they
are never formed. Differences lie between -1 and 1; they are counted on a grid of fixed
width, one map-side-combined aggregation that leaves at most 40,001 rows per sample, however
many pairs there are. The k-th smallest average is then found by bisection: how many
averages lie at or below a value follows from running totals of the counts.

Rounding to the grid moves a difference by at most half a step, so it moves each average,
and each result, by at most that.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typoclock.operators.signed_rank import PAIR_KEYS

STEP = 5e-5
NORMAL_975 = 1.96


class Averages:
    """The averages of all pairs of values, and of each value with itself, from counts on the grid."""

    def __init__(self, positions: np.ndarray, counts: np.ndarray):
        self.low, self.high = int(positions.min()), int(positions.max())
        self.n = sum(map(int, counts))
        # Pairs are counted exactly; beyond 2**31 values their number needs Python's integers.
        filled = np.zeros(self.high - self.low + 1, np.int64 if self.n < 2**31 else object)
        filled[positions - self.low] = counts
        self.counts, self.running = filled, np.concatenate([filled[:1] * 0, np.cumsum(filled)])

    def at_most(self, total: int) -> int:
        """Number of averages whose two positions add up to ``total`` or less."""
        size = len(self.counts)
        partners = np.clip(total - 2 * self.low - np.arange(size) + 1, 0, size)
        itself = min(max(total // 2 - self.low + 1, 0), size)
        return (int((self.counts * self.running[partners]).sum()) + int(self.running[itself])) // 2

    def smallest(self, k: int) -> float:
        """The ``k``-th smallest average."""
        low, high = 2 * self.low, 2 * self.high
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.at_most(middle) >= k else (middle + 1, high)
        return low * STEP / 2


def _summary(positions: np.ndarray, counts: np.ndarray) -> tuple:
    """Number of values, estimate and interval; nulls without values."""
    if not len(positions):
        return 0, None, None, None
    averages = Averages(positions, counts)
    n = averages.n
    total = n * (n + 1) // 2
    k = max(1, math.floor(n * (n + 1) / 4 - NORMAL_975 * math.sqrt(n * (n + 1) * (2 * n + 1) / 24)))
    middle = (averages.smallest((total + 1) // 2) + averages.smallest(total // 2 + 1)) / 2
    return n, middle, averages.smallest(k), averages.smallest(total + 1 - k)


def effect_sizes(pairs: DataFrame, all_groups: DataFrame, groups: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """``n_pairs``, ``effect``, ``ci_low`` and ``ci_high`` of ``diff`` for each row of ``all_groups``.

    Null differences are not counted; groups without any have ``n_pairs`` 0 and nulls.
    """
    groups = list(groups)
    position = F.round(F.col("diff") / STEP).cast("long").alias("position")
    counts = pairs.where("diff is not null").groupBy(*groups, position).agg(F.count(F.lit(1)).alias("n"))
    rows = all_groups.select(*groups).distinct().join(counts, groups, "left")
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join(f"{g} {types[g]}" for g in groups) + ", n_pairs long, effect double, ci_low double, ci_high double"

    def summarise(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.dropna(subset=["position"])
        found = _summary(part["position"].to_numpy(np.int64), part["n"].to_numpy(np.int64))
        return pd.DataFrame([[*key, *found]], columns=[*groups, "n_pairs", "effect", "ci_low", "ci_high"])

    return rows.groupBy(*groups).applyInPandas(summarise, schema)
