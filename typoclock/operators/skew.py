"""Joins that stay balanced when one key holds a large share of the rows.

A single automated account, or a very common word, can hold a third of the rows
of a join key. A plain shuffle join sends all of them to one task. Here the
heavy keys are found from counts the caller already has (no extra pass over the
big side), and their rows are spread over several salt values: the big side
gets a deterministic salt from a row hash, the small side is repeated once per
salt value for those keys only.

Size bounds: a key is heavy only if it holds at least ``min_hot_rows`` rows, so
at most ``total_rows / min_hot_rows`` keys are heavy; the broadcast table of
heavy keys stays a few megabytes even at 10**11 rows.
The salt is a hash of row content, so a recomputed task after an executor loss
assigns the same salts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SPLITS = "_n_splits"


def heavy_keys(
    counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    *,
    min_hot_rows: int = 1_000_000,
    rows_per_split: int = 250_000,
) -> DataFrame:
    """Keys with at least ``min_hot_rows`` rows, with how many splits each gets.

    ``counts`` has one row per key and the key's row count in ``count_col``
    (an aggregate the caller already has). At most ``total_rows / min_hot_rows``
    keys qualify, so the result is small enough to broadcast at any data size:
    a 10**11-row input yields at most 10**5 heavy keys of a few bytes each.
    """
    n_splits = F.ceil(F.col(count_col) / F.lit(rows_per_split)).cast("int")
    return (
        counts.where(F.col(count_col) >= F.lit(min_hot_rows))
        .select(*keys, n_splits.alias(SPLITS))
        .where(F.col(SPLITS) > 1)
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    heavy: DataFrame,
    salt_cols: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys``, splitting heavy keys across tasks.

    ``heavy`` is the output of :func:`heavy_keys` (bounded size, broadcast).
    ``salt_cols`` are columns of ``big`` hashed to pick a row's split. ``how`` is
    ``inner`` or ``left`` (big side preserved). ``tasks`` fixes the number of tasks; by
    default the planner chooses it, and may broadcast the small side. The result has the
    columns of ``big`` followed by the non-key columns of ``small``.
    """
    keys = list(keys)
    hk = F.broadcast(heavy)
    big_s = (
        big.join(hk, keys, "left")
        .withColumn(
            SALT,
            F.when(F.col(SPLITS).isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.col(SPLITS)).cast("int")
            ),
        )
        .drop(SPLITS)
    )
    small_s = (
        small.join(hk, keys, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SPLITS), F.lit(1)) - 1)))
        .drop(SPLITS)
    )
    if tasks:
        big_s, small_s = big_s.repartition(tasks, *keys, SALT), small_s.hint("merge")
    return big_s.join(small_s, keys + [SALT], how).drop(SALT)


def join_balance(
    big: DataFrame, small: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], tasks: int, min_hot_rows: int
) -> DataFrame:
    """How many rows of ``big`` each task of the join receives, without and with splitting frequent keys.

    Runs the join itself both ways and counts its rows by task. ``small`` has one row per
    key at most. Returns ``hot_split``, ``n_rows``, ``max_key_rows`` and ``task_rows`` (largest first).
    """
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    most = counts.select(F.max("n")).scalar()
    hot = heavy_keys(counts, keys, "n", min_hot_rows=min_hot_rows, rows_per_split=max(1, min_hot_rows // 4))
    out = None
    for split in (False, True):
        joined = salted_join(big, small, keys, hot if split else hot.limit(0), salt_cols, "left", tasks)
        received = joined.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("n"))
        listed = received.agg(F.sum("n").alias("n"), F.sort_array(F.collect_list("n"), asc=False).alias("task_rows"))
        zero = lambda n: F.coalesce(n, F.lit(0).cast("long"))
        row = listed.select(F.lit(split).alias("hot_split"), zero(F.col("n")).alias("n_rows"), zero(most).alias("max_key_rows"), "task_rows")
        out = row if out is None else out.unionByName(row)
    return out
