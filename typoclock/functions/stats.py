"""Column expressions for the signed-rank test.

* :func:`normal_cdf` is Phi(z) = erfc(-z / sqrt 2) / 2, evaluated by the
  ``Erf`` class of the Apache Commons Math library that ships with Spark,
  through Spark SQL's ``reflect``.
* :func:`subset_sum_counts` is the exact null distribution of the signed-rank
  statistic: element ``w`` counts the subsets of ``{1..n}`` whose elements sum
  to ``w``. It is a dynamic programme over ``k = 1..n`` written with the
  higher-order functions ``aggregate`` and ``transform``, so it runs on the
  executors. Counts fit in a BIGINT up to n = 62; the exact branch uses n <= 50.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_MAX_N = 50


def normal_cdf(z: Column) -> Column:
    x = (-z / F.lit(math.sqrt(2.0))).cast("double")
    erfc = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x)
    return F.when(z.isNotNull(), F.lit(0.5) * erfc.cast("double"))


def subset_sum_counts(n: Column) -> Column:
    """Array of length n(n+1)/2 + 1: element w counts the subsets of {1..n} summing to w."""
    size = (n * (n + F.lit(1)) / F.lit(2)).cast("int")
    init = F.concat(F.array(F.lit(1).cast("bigint")), F.array_repeat(F.lit(0).cast("bigint"), size))

    def step(acc: Column, k: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: x + F.when(i >= k, F.get(acc, i - k)).otherwise(F.lit(0).cast("bigint")),
        )

    return F.aggregate(F.sequence(F.lit(1), n), init, step)


def exact_p_value(n: Column, statistic: Column) -> Column:
    """Share of the 2^n sign assignments whose positive-rank sum is at most ``statistic``."""
    counts = subset_sum_counts(n)
    upto = F.slice(counts, 1, F.floor(statistic).cast("int") + 1)
    total = F.aggregate(upto, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return total.cast("double") / F.pow(F.lit(2.0), n.cast("double"))
