"""Estimates and samples that stay cheap on very large tables.

All of them aggregate partially before the shuffle (sketches merge), so a hot
group never sends its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(
    df: DataFrame, groups: list[str], value: str, name: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per group
    (relative standard deviation ``rsd``)."""
    return df.groupBy(*groups).agg(F.approx_count_distinct(value, rsd).alias(name))


def approx_quantiles_per_group(
    df: DataFrame, groups: list[str], value: str, quantiles: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of non-null ``value`` per group; each returned
    value occurs in the group.  Groups without a non-null value are left out.
    """
    probs = list(quantiles.values())
    agg = df.groupBy(*groups).agg(
        F.percentile_approx(value, probs, accuracy).alias("__q"), F.count(value).alias("__n")
    )
    return agg.where(F.col("__n") > 0).select(
        *groups, *[F.col("__q")[i].alias(name) for i, name in enumerate(quantiles)]
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float, name: str = "rows") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row count.

    Counts are exact: a grouped count aggregates partially per task, so its
    shuffle carries one row per key and task, and the table total is a
    scalar subquery rather than a join.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col(name) >= total * F.lit(min_share))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``.

    ``df`` is read from files: a row's place in its file and the seed decide,
    so the same seed gives the same rows however the files are split."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1 << 32)) < F.lit(int(fraction * (1 << 32))))
