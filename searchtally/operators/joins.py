"""Keyed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on ``key``; repeated keys multiply, one-sided keys drop.

    No strategy is forced.  With adaptive execution Spark measures both sides
    at run time, broadcasts a side only when it is actually small, and splits
    a skewed key's partitions across tasks in a sort-merge join.
    """
    return left.join(right, key, "inner")
