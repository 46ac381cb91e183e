"""Grouped totals, ratios of sums and per-group summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.numbers import safe_ratio


ROWS_PER_TASK = 500_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """The rows with those of equal keys together, for grouping by the keys.

    The number of tasks grows with the table, so none has to hold more groups than
    ``ROWS_PER_TASK`` rows or so can form.
    """
    tasks = -(-df.count() // ROWS_PER_TASK)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)


def grouped_sum(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Sum ``value`` per key; null keys form a group, nulls are skipped."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def ratio_of_sums(numerator: str, denominator: str) -> Column:
    """sum(numerator) / sum(denominator) as an aggregate expression.

    A weighted ratio, not a mean of row ratios; null when a sum is null or
    the denominator sums to zero.
    """
    return safe_ratio(F.sum(numerator), F.sum(denominator))
