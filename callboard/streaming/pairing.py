"""Deals beside the call counts of the same day, joined while both stream in.

Deal files and call files of a business day land hours or days apart, in either order.
A stream-to-stream join keeps the lines of each side until the other side has come.  The
business day is the event time of both, so a day leaves the state once days that are
``kept_days`` newer are being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions.numbers import safe_ratio
from callboard.plans.landing_jobs import FIRST_DELIVERY_DEALS_SQL, PARSED_CALL_AREAS_SQL
from callboard.sources.landing import parse_landed
from callboard.sources.tables import TableSpec
from callboard.streaming.landing import DELIVERY_SCHEMA, read_batches, run_until_caught_up, write_batch

_CALL_LINE = ["calls_file", "calls_landed", "calls_line"]
_COUNTS = ["batch_date", "caller_id", "area", "calls_made", "calls_successful"]
_STORED = (
    "calls_file string, calls_landed timestamp, calls_line int, batch_date date, caller_id bigint, area string, "
    "calls_made int, calls_successful int, deals_file string, deals_landed timestamp, deals bigint, units bigint"
)


class DealsAndCalls:
    """One row per landed call line whose employee has landed deals of the same day.

    Columns: batch_date, caller_id, area, calls_made, calls_successful, success_ratio,
    deals, units.  An employee with call lines in several areas has the day's deals in each.
    Lines without an employee id match nothing.  Only the first delivery of each file
    counts, in whatever order deliveries are read.

    A line that is read when days over ``kept_days`` newer were read before is too late and
    is left out.  A busy caller's deals of one day are dealt over ``salts`` tasks.
    """

    def __init__(self, specs: dict[str, TableSpec], folder: str, kept_days: int = 21, salts: int = 8):
        self.specs = specs
        self.folder = folder.rstrip("/")
        self.kept_days, self.salts = kept_days, salts

    def pairs(self, stream: DataFrame) -> DataFrame:
        """Each deal line with each call line of its caller and day."""
        day = F.timestamp_micros(F.unix_date("batch_date").cast("bigint") * 86_400_000_000)
        lines = stream.withColumn("day", day).withWatermark("day", f"{self.kept_days} days")
        deals = parse_landed(lines, self.specs["deals"], well_formed_only=True, keep=["day"]).select(
            F.col("day").alias("deals_day"),
            F.col("caller_id").alias("deals_caller"),
            F.pmod(F.xxhash64("file_name", "line_no"), F.lit(self.salts)).cast("int").alias("deals_salt"),
            F.col("file_name").alias("deals_file"),
            F.col("landed_at").alias("deals_landed"),
            "quantity",
        )
        calls = parse_landed(lines, self.specs["call_areas"], well_formed_only=True, keep=["day", "batch_date"]).select(
            "day",
            "batch_date",
            F.col("id").alias("caller_id"),
            F.explode(F.sequence(F.lit(0), F.lit(self.salts - 1))).alias("salt"),
            F.col("file_name").alias("calls_file"),
            F.col("landed_at").alias("calls_landed"),
            F.col("line_no").alias("calls_line"),
            "area",
            "calls_made",
            "calls_successful",
        )
        same = (F.col("deals_day") == F.col("day")) & (F.col("deals_caller") == F.col("caller_id"))
        return deals.where("deals_caller is not null").join(
            calls.where("caller_id is not null"), same & (F.col("deals_salt") == F.col("salt"))
        )

    def _write_sums(self, pairs: DataFrame, batch_id: int) -> None:
        sums = pairs.groupBy(*_CALL_LINE, *_COUNTS, "deals_file", "deals_landed").agg(
            F.count("*").alias("deals"), F.sum("quantity").alias("units")
        )
        write_batch(sums, f"{self.folder}/sums", batch_id)

    def _write_deliveries(self, lines: DataFrame, batch_id: int) -> None:
        write_batch(lines.distinct(), f"{self.folder}/deliveries", batch_id)

    def run(self, stream: DataFrame) -> DataFrame:
        """Work off what has landed, then return the pairs so far."""
        run_until_caught_up(self.pairs(stream).writeStream.foreachBatch(self._write_sums), f"{self.folder}/pairing")
        seen = stream.select("file_name", "landed_at").writeStream.foreachBatch(self._write_deliveries)
        run_until_caught_up(seen, f"{self.folder}/seen")
        return self.result(stream.sparkSession)

    def result(self, spark: SparkSession) -> DataFrame:
        deliveries = read_batches(spark, f"{self.folder}/deliveries", DELIVERY_SCHEMA)
        first = deliveries.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
        sums = read_batches(spark, f"{self.folder}/sums", _STORED)
        for side in ("deals", "calls"):
            own = first.select(F.col("file_name").alias(f"{side}_file"), F.col("landed_at").alias(f"{side}_landed"))
            sums = sums.join(own, own.columns, "left_semi")
        per_line = sums.groupBy(*_CALL_LINE, *_COUNTS).agg(F.sum("deals").alias("deals"), F.sum("units").alias("units"))
        ratio = safe_ratio("calls_successful", "calls_made").alias("success_ratio")
        return per_line.select(*_COUNTS, ratio, "deals", "units")


STREAM_DEALS_AND_CALLS_SQL = f"""
WITH calls AS (
  SELECT p.* FROM ({PARSED_CALL_AREAS_SQL}) p
  JOIN (SELECT file_name, min(landed_at) AS landed_at FROM csv_landing GROUP BY file_name) f
    ON p.file_name = f.file_name AND p.landed_at = f.landed_at
  WHERE p.reason IS NULL
),
sold AS (
  SELECT batch_date, caller_id, count(*) AS deals, CAST(sum(quantity) AS BIGINT) AS units
  FROM ({FIRST_DELIVERY_DEALS_SQL}) GROUP BY ALL
)
SELECT c.batch_date, caller_id, area, calls_made, calls_successful,
       CASE WHEN calls_made <> 0 THEN calls_successful / calls_made END AS success_ratio, deals, units
FROM calls c JOIN sold s ON c.id = s.caller_id AND c.batch_date = s.batch_date
"""
