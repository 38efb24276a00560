"""Effects of categorical factors when every author is compared only with themselves.

Least squares for ``value = author + factor 1 + factor 2 ...`` with one term per author. The
author terms are never solved for: taking each author's own averages off both sides
removes them and leaves equations in the few levels of the factors. Their coefficients are
sums over authors, so one aggregation per author and one over all authors give a single
row, whatever the number of authors, and only that row is solved.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAME = 1e-9  # relative size below which an eigenvalue counts as zero


def solve_effects(sizes: Sequence[np.ndarray], matrix: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Effects per factor, each adding up to zero over its levels; NaN for absent levels or undetermined fits.

    Within an author the levels of a factor always add up to the same, so each factor
    leaves one direction open. The solution of least length has none of it, which makes the
    effects add up to zero. Any further open direction leaves effects undetermined.
    """
    present = np.concatenate(sizes) > 0
    effects = np.full(len(present), np.nan)
    if present.any():
        values, vectors = np.linalg.eigh(matrix[np.ix_(present, present)])
        solid = values > SAME * max(values.max(), 1.0)
        if solid.sum() == present.sum() - sum((s > 0).any() for s in sizes):
            effects[present] = vectors[:, solid] @ (vectors[:, solid].T @ right[present] / values[solid])
    return np.split(effects, np.cumsum([len(s) for s in sizes])[:-1])


def author_effects(rows: DataFrame, value: str, factors: Mapping[str, Sequence[str]], author: str = "user_id") -> DataFrame:
    """``factor``, ``level``, ``n_means`` and ``effect`` for every level listed in ``factors``.

    Every row weighs the same. Rows with a null value or a level that is not listed are
    not used. A level without rows has a null effect and takes no part; if what is left
    does not determine all effects, all are null.
    """
    levels = [(factor, level) for factor, names in factors.items() for level in names]
    number = range(len(levels))
    used = rows.where(F.col(value).isNotNull())
    for factor, names in factors.items():
        used = used.where(F.col(factor).isin(*names))
    is_level = [F.col(factor) == level for factor, level in levels]
    together = [(i, j) for i in number for j in number if i < j and levels[i][0] != levels[j][0]]
    per_author = used.groupBy(author).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean"),
        *[F.count_if(is_level[i]).alias(f"n{i}") for i in number],
        *[F.coalesce(F.sum(F.when(is_level[i], F.col(value))), F.lit(0.0)).alias(f"s{i}") for i in number],
        *[F.count_if(is_level[i] & is_level[j]).alias(f"n{i}_{j}") for i, j in together],
    )
    both = lambda i, j: F.col(f"n{i}") if i == j else F.col(f"n{i}_{j}") if (i, j) in together else F.lit(0)
    sums = per_author.agg(
        *[F.sum(f"n{i}").alias(f"n{i}") for i in number],
        *[F.sum(F.col(f"s{i}") - F.col(f"n{i}") * F.col("mean")).alias(f"r{i}") for i in number],
        *[F.sum(both(i, j) - F.col(f"n{i}") * F.col(f"n{j}") / F.col("n")).alias(f"m{i}_{j}") for i in number for j in number if i <= j],
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.fillna(0).to_dict("records"):
                counts = np.array([int(row[f"n{i}"]) for i in number])
                matrix = np.array([[row[f"m{min(i, j)}_{max(i, j)}"] for j in number] for i in number], float)
                sizes = np.split(counts, np.cumsum([len(names) for names in factors.values()])[:-1])
                effects = np.concatenate(solve_effects(sizes, matrix, np.array([row[f"r{i}"] for i in number], float)))
                found = [(*levels[i], counts[i], None if np.isnan(effects[i]) else effects[i]) for i in number]
                yield pd.DataFrame(found, columns=["factor", "level", "n_means", "effect"])

    return sums.mapInPandas(solve, "factor string, level string, n_means long, effect double")
