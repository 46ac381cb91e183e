"""Days on which a caller's volume moved to another level.

Each delivered business day is compared with the days around it: the units of the
days before against those from that day on.  A day without deals counts as zero, so a
caller who stops selling shows up on the first day without any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.plans.landing_jobs import caller_activity_trend
from callboard.sources.tables import Tables

# Delivered days compared on each side, and how many standard errors apart the two
# means must be.
WINDOW_DAYS = 10
CLEAR_SHIFT = 5.0


def volume_shifts(
    daily: DataFrame, delivered: DataFrame, window_days: int = WINDOW_DAYS, clear_shift: float = CLEAR_SHIFT
) -> DataFrame:
    """Shifts in ``daily`` (caller_id, batch_date, units), given the days ``delivered``
    (batch_date).

    Columns: caller_id, batch_date (the first day on the new level), units_before and
    units_after (means a day over ``window_days`` days on each side), and score, their
    difference in standard errors.  Of neighbouring days that all tell the two levels
    apart, the one with the largest score stays, the earlier one of equals.  Days with
    fewer delivered days on a side are not judged.

    Only days with deals and those right after them are looked at: between two days
    without deals the levels differ least.
    """
    in_order = Window.orderBy("batch_date")  # one row per calendar day
    calendar = delivered.where("batch_date is not null").select("batch_date").distinct().select(
        "batch_date",
        F.row_number().over(in_order).alias("day"),
        F.lead("batch_date").over(in_order).alias("next_date"),
        F.count("*").over(Window.partitionBy()).alias("last_day"),
    )
    sold = F.struct("day", "batch_date", F.coalesce("units", F.lit(0)).cast("double").alias("units"))
    after = F.struct((F.col("day") + 1).alias("day"), F.col("next_date").alias("batch_date"), F.lit(0.0).alias("units"))
    points = (
        daily.join(calendar, "batch_date")
        .repartition("caller_id")
        .select("caller_id", "last_day", F.inline(F.array(sold, after)))
        .groupBy("caller_id", "day")
        .agg(F.sum("units").alias("units"), F.max("batch_date").alias("batch_date"), F.max("last_day").alias("last_day"))
    )

    by_day = Window.partitionBy("caller_id").orderBy("day")
    sides = {"before": by_day.rangeBetween(-window_days, -1), "after": by_day.rangeBetween(0, window_days - 1)}
    squares = F.col("units") * F.col("units")
    for side, days in sides.items():
        points = points.withColumn(f"units_{side}", F.coalesce(F.sum("units").over(days), F.lit(0.0)) / window_days)
        points = points.withColumn(f"squares_{side}", F.coalesce(F.sum(squares).over(days), F.lit(0.0)) / window_days)
    variance = lambda side: F.col(f"squares_{side}") - F.col(f"units_{side}") * F.col(f"units_{side}")
    # Steady days have no variance; one unit of it keeps their score finite.
    error = F.sqrt((F.greatest(variance("before") + variance("after"), F.lit(0.0)) + 1) / window_days)
    judged = points.withColumn("score", (F.col("units_after") - F.col("units_before")) / error).where(
        (F.col("day") > window_days) & (F.col("day") + window_days - 1 <= F.col("last_day"))
    )
    strongest = F.max(F.struct(F.abs("score"), -F.col("day"))).over(by_day.rangeBetween(1 - window_days, window_days - 1))
    return (
        judged.withColumn("strongest", strongest)
        .where((F.abs("score") >= clear_shift) & (F.struct(F.abs("score"), -F.col("day")) == F.col("strongest")))
        .select("caller_id", "batch_date", "units_before", "units_after", "score")
    )


def caller_volume_shifts_job(spark: SparkSession, base: str) -> DataFrame:
    """Volume shifts of every caller over the first deliveries of the landed deal files."""
    t = Tables(spark, base)
    spec = t.specs()["deals"]
    delivered = t.csv_landing.where(F.col("dataset") == spec.dataset)
    return volume_shifts(caller_activity_trend(t.csv_landing, spec), delivered)
