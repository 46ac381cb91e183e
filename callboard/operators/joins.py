"""Lookup joins, key filters and unmatched rows.

The joins are plain equi-joins, so each side is read once.  With adaptive
execution (see ``callboard.session.RECOMMENDED_CONF``) a side that turns out small
at run time is broadcast, and the partitions of a hot key, or of null keys, are
split among tasks; neither is hinted here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left outer join on ``left_key = right_key``.

    Unmatched rows stay once with null right columns, null keys never match and
    a repeated right key multiplies the left row.  ``right`` must not share
    column names with ``left``; rename before joining.
    """
    return left.join(right, left[left_key] == right[right_key], "left")


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """The distinct non-null values of one column (partially aggregated)."""
    return df.where(F.col(key).isNotNull()).select(F.col(key).alias(alias or key)).distinct()


def filter_by_keys(left: DataFrame, keys: DataFrame, left_key: str | list[str], keep: bool) -> DataFrame:
    """Rows of ``left`` whose key is (``keep``) or is not among the rows of
    ``keys``.  ``left_key`` is one column, or a list matched in order to the columns
    of ``keys``.  A null key matches nothing."""
    columns = [left_key] if isinstance(left_key, str) else left_key
    same = [left[c] == keys[k] for c, k in zip(columns, keys.columns)]
    return left.join(keys, same, "left_semi" if keep else "left_anti")


def unmatched_rows(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key is null or has no partner in ``right``."""
    return filter_by_keys(left, distinct_keys(right, right_key, "__key"), left_key, keep=False)
