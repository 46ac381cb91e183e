"""Stream jobs over the ``csv_landing`` Parquet table of a folder.

Each job reads the landed lines as a file stream, processes everything that
has landed, and keeps its checkpoint and logs below ``folder``.  Called again
with the same folder it resumes where it stopped; without one it starts over
in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callboard.plans.landing_jobs import FIRST_DELIVERY_DEALS_SQL, PARSED_DEALS_SQL, UPSERT_LANDED_DEALS_SQL
from callboard.session import scratch_path
from callboard.sources.tables import Tables
from callboard.streaming.landing import (
    DailyUnits,
    LandingIngest,
    TopProducts,
    UnitsPerCountry,
    first_arrivals,
    hourly_arrivals,
    landing_stream,
)
from callboard.streaming.overdue import OverdueFiles
from callboard.streaming.pairing import DealsAndCalls

# A backlog is worked off in micro-batches of at most this many files.
FILES_PER_BATCH = 500
# A stored table may hold its days in any order, so deals and calls wait this long for each other.
BACKLOG_DAYS = 400


def _landing(spark: SparkSession, base: str) -> DataFrame:
    # The glob matches the table whether it is one Parquet file or a folder
    # of part files.
    return landing_stream(spark, f"{base.rstrip('/')}/csv_landing.parquet*", max_files_per_trigger=FILES_PER_BATCH)


def stream_units_per_country_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    spec = Tables(spark, base).specs()["deals"]
    job = UnitsPerCountry(spec, folder or scratch_path(spark, "stream-units-per-country"))
    return job.run(_landing(spark, base))


def stream_daily_units_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    spec = Tables(spark, base).specs()["deals"]
    job = DailyUnits(spec, folder or scratch_path(spark, "stream-daily-units"))
    return job.run(_landing(spark, base))


def stream_missing_files_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    job = OverdueFiles(folder or scratch_path(spark, "stream-missing-files"))
    return job.run(_landing(spark, base))


def stream_deals_and_calls_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    specs = Tables(spark, base).specs()
    job = DealsAndCalls(specs, folder or scratch_path(spark, "stream-deals-and-calls"), kept_days=BACKLOG_DAYS)
    return job.run(_landing(spark, base))


def stream_top_products_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    spec = Tables(spark, base).specs()["deals"]
    job = TopProducts(spec, folder or scratch_path(spark, "stream-top-products"))
    return job.run(_landing(spark, base))


def stream_dedup_deals_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    spec = Tables(spark, base).specs()["deals"]
    return first_arrivals(_landing(spark, base), spec, folder or scratch_path(spark, "stream-dedup"))


def stream_hourly_arrivals_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    return hourly_arrivals(_landing(spark, base), folder or scratch_path(spark, "stream-hourly"))


def restartable_landing_ingest_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    ingest = LandingIngest(t.specs(), folder or scratch_path(spark, "landing-ingest"))
    return ingest.run(_landing(spark, base), t.deals)


# DuckDB statements of the final result of each stream once every landed
# line has been read.
STREAM_UNITS_PER_COUNTRY_SQL = f"""
SELECT country, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM ({FIRST_DELIVERY_DEALS_SQL}) GROUP BY country
"""

STREAM_DAILY_UNITS_SQL = f"""
SELECT batch_date, country, CAST(sum(quantity) AS BIGINT) AS units
FROM ({FIRST_DELIVERY_DEALS_SQL})
WHERE epoch(landed_at) - epoch(CAST(batch_date AS TIMESTAMP)) <= 48 * 3600
GROUP BY batch_date, country
"""

STREAM_TOP_PRODUCTS_SQL = f"""
SELECT product_sold, CAST(sum(quantity) AS BIGINT) AS amount
FROM ({FIRST_DELIVERY_DEALS_SQL}) WHERE country = 'Netherlands'
GROUP BY product_sold ORDER BY amount DESC NULLS LAST, product_sold ASC NULLS LAST LIMIT 3
"""

STREAM_DEDUP_DEALS_SQL = f"""
WITH w AS (
  SELECT id, arg_min(struct_pack(caller_id, company, recipient, age, country, product_sold, quantity, landed_at),
                     struct_pack(landed_at, file_name, line_no)) AS v
  FROM ({PARSED_DEALS_SQL}) WHERE reason IS NULL AND id IS NOT NULL GROUP BY id
)
SELECT id, v.caller_id, v.company, v.recipient, v.age, v.country, v.product_sold, v.quantity, v.landed_at FROM w
"""

STREAM_HOURLY_ARRIVALS_SQL = """
SELECT dataset, to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS window_start,
       count(DISTINCT (file_name, landed_at)) AS deliveries,
       count(*) FILTER (WHERE line_no > 1 AND line <> '') AS data_lines
FROM csv_landing GROUP BY ALL
"""

RESTARTABLE_LANDING_INGEST_SQL = UPSERT_LANDED_DEALS_SQL
