"""Conversations as one row each, with their turns in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gather_turns(rows: DataFrame, copies: Column | int = 1) -> DataFrame:
    """One row per ``conv_id`` with ``turns``: structs of ``turn``, ``role`` and ``text``, by turn, nulls first.

    Turns with the same number follow by role and text. ``copies`` says how often each
    row counts; a conversation whose rows all count 0 times keeps an empty array.
    """
    turn = F.struct("turn", "role", "text")
    return rows.groupBy("conv_id").agg(F.sort_array(F.flatten(F.collect_list(F.array_repeat(turn, copies)))).alias("turns"))
