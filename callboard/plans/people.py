"""Employees over time: the dated staff table, deals with what held for their caller
on the day, the best sellers by the country people work from, and people registered
under two ids.

``staff_changes`` logs an employee's name, address and country; each entry holds
from its time on.  Entries without an employee or a time can't be placed and are
set aside.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callboard.functions.text import spelling_key
from callboard.operators.joins import lookup_join
from callboard.operators.ranking import top_n_per_group
from callboard.plans.anomalies import SPELLING_KEY_SQL
from callboard.plans.landing_jobs import WINNING_DEAL_LINES_SQL, winning_deal_lines, write_table
from callboard.session import scratch_path
from callboard.sources.sinks import read_report_csv, write_single_csv
from callboard.sources.tables import Tables, TableSpec

HELD = ["name", "address", "country"]


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode form NFC, so that an accent written as a mark of its own
    equals the accented letter."""
    return text.str.normalize("NFC")


def is_dated() -> Column:
    """True for entries that name their employee and time."""
    return F.col("staff_id").isNotNull() & F.col("changed_at").isNotNull()


def staff_history(changes: DataFrame) -> DataFrame:
    """One row per period in which an employee's name, address and country held.

    Of entries at the same time the one with the greatest change_id counts;
    neighbouring entries with equal values form one period.  valid_to is the start
    of the next period, null for the last.  Columns: staff_id, valid_from, valid_to,
    name, address, country, entries.
    """
    counted = (
        changes.where(is_dated())
        .groupBy("staff_id", "changed_at")
        .agg(F.max_by(F.struct(*HELD), "change_id").alias("held"))
    )
    in_time = Window.partitionBy("staff_id").orderBy("changed_at")
    starts = counted.withColumn("starts", ~F.col("held").eqNullSafe(F.lag("held").over(in_time)))
    numbered = starts.withColumn("period", F.count_if("starts").over(in_time))
    periods = numbered.groupBy("staff_id", "period").agg(
        F.min("changed_at").alias("valid_from"), F.first("held").alias("held"), F.count("*").alias("entries")
    )
    following = F.lead("valid_from").over(Window.partitionBy("staff_id").orderBy("period"))
    return periods.select("staff_id", "valid_from", following.alias("valid_to"), "held.*", "entries")


def current_staff(changes: DataFrame) -> DataFrame:
    """The values that hold now, one row per employee: those of the latest entry,
    which are those of the last period of ``staff_history``."""
    latest = F.max_by(F.struct(*HELD), F.struct("changed_at", "change_id"))
    return changes.where(is_dated()).groupBy("staff_id").agg(latest.alias("held")).select("staff_id", "held.*")


def best_sellers_by_staff_country(deals: DataFrame, changes: DataFrame) -> DataFrame:
    """The names with most units sold among those who work from the same country,
    ties kept.  Deals without a known caller form the group without name and
    country.  Columns: name, country, items_sold."""
    per_caller = deals.groupBy("caller_id").agg(F.sum("quantity").alias("units"))
    people = current_staff(changes).drop("address")
    totals = lookup_join(per_caller, people, "caller_id", "staff_id").groupBy("name", "country").agg(
        F.sum("units").alias("items_sold")
    )
    return top_n_per_group(totals, ["country"], "items_sold", 1)


def reregistered_staff(staff: DataFrame, changes: DataFrame) -> DataFrame:
    """Pairs of ids where the staff record of ``id`` has the name and the address
    that ``other_id`` held at some time, whatever their case, spacing and Unicode form.

    entries counts the log entries that agree, last_held is the latest of their
    times.  Copies are counted before the join, so a repeated record or a log of
    equal entries is one row there.
    """

    def keyed(df: DataFrame, *others: str) -> DataFrame:
        keys = [spelling_key(composed(F.col(c))).alias(f"{c}_key") for c in ("name", "address")]
        return df.select(*others, *keys).where("name_key != '' and address_key != ''")

    records = keyed(staff.where("id is not null"), "id").distinct()
    held = keyed(changes.where("staff_id is not null"), F.col("staff_id").alias("other_id"), "changed_at")
    held = held.groupBy("other_id", "name_key", "address_key").agg(
        F.count("*").alias("entries"), F.max("changed_at").alias("last_held")
    )
    return (
        records.join(held, ["name_key", "address_key"])
        .where("id != other_id")
        .groupBy("id", "other_id")
        .agg(F.sum("entries").alias("entries"), F.max("last_held").alias("last_held"))
    )


def held_on_days(asked: DataFrame, history: DataFrame) -> DataFrame:
    """For each different ``staff_id`` and ``day`` asked for, the period of
    ``staff_history`` that holds when the day (UTC) ends, if there is one.

    Columns: staff_id, day, valid_from, name, address, country.
    """
    ends = (F.unix_date("day").cast("bigint") + 1) * 86_400_000_000
    begun = F.unix_micros("valid_from") < ends
    latest = F.max_by(F.struct("valid_from", *HELD), "valid_from")
    return (
        asked.select("staff_id", "day")
        .distinct()
        .join(history.select("staff_id", "valid_from", *HELD), "staff_id")
        .where(begun)
        .groupBy("staff_id", "day")
        .agg(latest.alias("held"))
        .select("staff_id", "day", "held.*")
    )


def dated_deals(landing: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Every landed deal as its newest line says, with its caller's name, address and
    country at the end of the deal's day.

    A period is looked up once per caller and day, so a busy caller's deals meet one
    row, not all periods.  Deals without a caller known on that day have nulls there.
    Columns: those of the deal with ``batch_date`` after ``id``, caller_name,
    caller_address, caller_country, valid_from.
    """
    deals = winning_deal_lines(landing, spec, keep=("batch_date",))
    asked = deals.select(F.col("caller_id").alias("staff_id"), F.col("batch_date").alias("day")).where("staff_id is not null")
    held = held_on_days(asked, staff_history(changes)).withColumnsRenamed({c: f"caller_{c}" for c in HELD})
    same = (F.col("caller_id") == F.col("staff_id")) & (F.col("batch_date") == F.col("day"))
    first, *others = spec.column_names
    return deals.join(held, same, "left").select(
        first, "batch_date", *others, *[f"caller_{c}" for c in HELD], "valid_from"
    )


def staff_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the dated staff table, and the entries set aside beside it."""
    changes, output = Tables(spark, base)["staff_changes"], scratch_path(spark, "staff-history")
    changes.where(~is_dated()).write.parquet(f"{output}/set_aside")
    staff_history(changes).write.parquet(f"{output}/history")
    return spark.read.parquet(f"{output}/history")


def best_sellers_by_staff_country_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the report as one CSV file and return what the file holds."""
    t, path = Tables(spark, base), scratch_path(spark, "report-best-sellers-by-staff-country")
    write_single_csv(best_sellers_by_staff_country(t.deals, t["staff_changes"]), path)
    return read_report_csv(spark, path, "name string, country string, items_sold bigint")


def dated_deals_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the fact table of dated deals below the checkpoint folder."""
    t = Tables(spark, base)
    facts = dated_deals(t.csv_landing, t["staff_changes"], t.specs()["deals"])
    return write_table(facts, scratch_path(spark, "dated-deals"))


def reregistered_staff_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reregistered_staff(t.staff, t["staff_changes"])


STAFF_HISTORY_SQL = """
WITH counted AS (
  SELECT * FROM staff_changes WHERE staff_id IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY staff_id, changed_at ORDER BY change_id DESC) = 1
),
marked AS (
  SELECT *, lag(change_id) OVER w IS NULL
            OR name IS DISTINCT FROM lag(name) OVER w
            OR address IS DISTINCT FROM lag(address) OVER w
            OR country IS DISTINCT FROM lag(country) OVER w AS starts
  FROM counted WINDOW w AS (PARTITION BY staff_id ORDER BY changed_at)
),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY staff_id ORDER BY changed_at) AS period FROM marked),
sized AS (SELECT *, count(*) OVER (PARTITION BY staff_id, period) AS entries FROM numbered)
SELECT staff_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY staff_id ORDER BY changed_at) AS valid_to,
       name, address, country, entries
FROM sized WHERE starts
"""

BEST_SELLERS_BY_STAFF_COUNTRY_SQL = f"""
WITH now AS (SELECT * FROM ({STAFF_HISTORY_SQL}) WHERE valid_to IS NULL)
SELECT now.name, now.country, CAST(sum(quantity) AS BIGINT) AS items_sold
FROM deals LEFT JOIN now ON caller_id = staff_id GROUP BY now.name, now.country
QUALIFY rank() OVER (PARTITION BY now.country ORDER BY sum(quantity) DESC NULLS LAST) = 1
"""

DATED_DEALS_SQL = f"""
WITH w AS ({WINNING_DEAL_LINES_SQL}), h AS ({STAFF_HISTORY_SQL})
SELECT w.id, w.batch_date, w.caller_id, w.company, w.recipient, w.age, w.country, w.product_sold, w.quantity,
       h.name AS caller_name, h.address AS caller_address, h.country AS caller_country, h.valid_from
FROM w LEFT JOIN h ON h.staff_id = w.caller_id AND h.valid_from < w.batch_date + INTERVAL 1 DAY
  AND (h.valid_to IS NULL OR h.valid_to >= w.batch_date + INTERVAL 1 DAY)
"""

_NAME, _ADDRESS = (SPELLING_KEY_SQL.format(f"nfc_normalize({c})") for c in ("name", "address"))
REREGISTERED_STAFF_SQL = f"""
WITH s AS (SELECT id, {_NAME} AS n, {_ADDRESS} AS a FROM staff),
c AS (SELECT *, {_NAME} AS n, {_ADDRESS} AS a FROM staff_changes)
SELECT id, staff_id AS other_id, count(DISTINCT change_id) AS entries, max(changed_at) AS last_held
FROM s JOIN c ON s.n = c.n AND s.a = c.a AND s.n <> '' AND s.a <> '' AND id <> staff_id
GROUP BY id, staff_id
"""
