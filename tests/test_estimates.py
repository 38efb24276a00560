"""Approximate jobs against their exact counterparts, and the balance of skewed joins."""

import random

import pytest

from typoclock.operators import signed_rank
from typoclock.operators.skew import join_balance
from typoclock.operators.spelling import nearest_spellings


def test_join_balance(spark):
    big = spark.createDataFrame([(0 if k % 3 == 0 else k, k) for k in range(300)], "key long, n long")
    small = spark.createDataFrame([(k,) for k in range(0, 300, 2)], "key long")
    whole, split = sorted(join_balance(big, small, ["key"], ["n"], tasks=8, min_hot_rows=40).collect())
    assert (whole.hot_split, split.hot_split) == (False, True)
    for row in (whole, split):
        assert (row.n_rows, row.max_key_rows, sum(row.task_rows)) == (300, 100, 300) and row.task_rows == sorted(row.task_rows, reverse=True)
    assert whole.task_rows[0] >= 100 > split.task_rows[0]
    assert [(r.n_rows, r.max_key_rows, r.task_rows) for r in join_balance(big.limit(0), small, ["key"], ["n"], 8, 40).collect()] == [(0, 0, [])] * 2
