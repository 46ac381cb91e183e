"""Sizes and totals of the six reports after every load day, without running them for
each day.

Loading changes little of what the reports add up.  So each figure is kept as periods in
which it held, from one change to the next, and only those that can reach a report's
places are looked at day by day.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.functions.numbers import safe_ratio
from callboard.operators.joins import lookup_join
from callboard.plans.landing_jobs import newest_lines
from callboard.session import reliable_checkpoint
from callboard.sources.landing import first_delivery_only, parse_landed
from callboard.sources.tables import Tables, TableSpec

# Days count from 1970.  What the tables held before any load is there from BEFORE on.
BEFORE, FOR_EVER = -(1 << 30), 1 << 30


def load_day() -> Column:
    """The UTC date on which a delivery landed, as a number."""
    return F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000)).cast("int")


def deal_changes(deals: DataFrame, landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows that enter deals (``n`` is 1) or leave it (-1), with the ``day`` from which on.

    A landed line holds from its day until a newer one of its id; deals that were there
    before leave with the first line of their id.
    """
    lines = parse_landed(landing, spec, well_formed_only=True).where("id is not null").withColumn("day", load_day())
    fields = ["caller_id", "country", "product_sold", "quantity"]
    newest = reliable_checkpoint(newest_lines(lines, ["id", "day"], fields).select("id", "day", *fields))
    until = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    landed = newest.withColumn("until", until)
    first = newest.groupBy(F.col("id").alias("landed_id")).agg(F.min("day").alias("until"))
    held = lookup_join(deals.select("id", *fields), first, "id", "landed_id").withColumn("day", F.lit(BEFORE))
    periods = landed.select("day", "until", *fields).unionByName(held.select("day", "until", *fields))
    steps = F.array(F.struct(F.col("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))
    return periods.select(F.inline(steps), *fields).where("day is not null")


def call_rows(call_areas: DataFrame, landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Call rows with the ``day`` from which they are in call_areas."""
    first = first_delivery_only(landing.where(F.col("dataset") == spec.dataset))
    landed = parse_landed(first, spec, well_formed_only=True).withColumn("day", load_day())
    columns = ["day", *spec.column_names]
    return call_areas.withColumn("day", F.lit(BEFORE)).select(columns).unionByName(landed.select(columns))


def held_totals(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Periods of each key's total from changes: ``day``, number of rows ``n``, number of
    values ``held`` and their sum ``value``.

    Columns: keys, ``since``, ``until`` (the day before which it ends) and ``value``, null
    if there is none.  Times without a row are left out.
    """
    daily = changes.groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in ("n", "held", "value")])
    so_far = Window.partitionBy(*keys).orderBy("day")
    running = lambda c: F.sum(c).over(so_far)
    until = F.coalesce(F.lead("day").over(so_far), F.lit(FOR_EVER))
    return (
        daily.select(*keys, F.col("day").alias("since"), until.alias("until"), *[running(c).alias(c) for c in ("n", "held", "value")])
        .where("n > 0")
        .select(*keys, "since", "until", F.when(F.col("held") > 0, F.col("value")).alias("value"))
    )


def best_by_day(periods: DataFrame, days: list[int], places: int, ties: bool) -> DataFrame:
    """``rows`` and ``total`` of the best values in each ``part`` on each day.

    Takes ``part``, ``since``, ``until``, ``value`` and ``n``, the number of rows of that
    value.  Every part has so many places; with ``ties``, rows equal to the last one stay
    too.  Values below what holds all the places throughout can't get one and are
    dropped before the rest is spread over the days.
    """
    in_order = [F.desc_nulls_last("value")]
    throughout = periods.where((F.col("since") <= days[0]) & (F.col("until") > days[-1]))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*in_order))
    floor = (
        throughout.select("part", "value", place.alias("place"))
        .where(F.col("place") <= places)
        .groupBy(F.col("part").alias("floor_part"))
        .agg(F.count("*").alias("taken"), F.min("value").alias("floor"), F.count("value").alias("known"))
        .where(f"known = {places}")
    )
    able = periods.join(floor, F.col("part").eqNullSafe(F.col("floor_part")), "left").where("floor is null or value >= floor")
    within = F.filter(F.array(*map(F.lit, days)), lambda day: (day >= F.col("since")) & (day < F.col("until")))
    counts = able.select("part", "value", "n", F.explode(within).alias("day")).groupBy("day", "part", "value").agg(F.sum("n").alias("n"))
    ahead = F.sum("n").over(Window.partitionBy("day", "part").orderBy(*in_order)) - F.col("n")
    kept = F.col("n") if ties else F.least(F.col("n"), places - F.col("ahead"))
    return (
        counts.withColumn("ahead", ahead)
        .where(F.col("ahead") < places)
        .withColumn("kept", kept)
        .groupBy("day")
        .agg(F.sum("kept").alias("rows"), F.sum(F.col("kept") * F.col("value")).cast("double").alias("total"))
    )


def _amounts(changes: DataFrame, keys: list[str], amount: str, copies: Column | int = 1) -> DataFrame:
    """Rows and amounts as changes for ``held_totals``; each row counts ``copies`` times."""
    n = F.col("n") * copies
    known = F.col(amount).isNotNull()
    return changes.select(
        *keys, "day", n.alias("n"), F.when(known, n).otherwise(0).alias("held"), F.when(known, n * F.col(amount)).otherwise(0).alias("value")
    )


def report_totals_by_load(
    staff: DataFrame, call_areas: DataFrame, deals: DataFrame, landing: DataFrame, specs: dict[str, TableSpec]
) -> DataFrame:
    """``load_day``, ``report``, ``rows`` and ``total`` of each report as it would be after
    that day's deliveries, for all days on which something landed.

    The last day's figures are those of a refresh with all deliveries.
    """
    spark = landing.sparkSession
    days = sorted(r.day for r in landing.select(load_day().alias("day")).distinct().collect())
    if not days:
        return spark.createDataFrame([], "load_day date, report string, rows bigint, total double")

    people = staff.where("id is not null").select(
        F.col("id").alias("staff_id"), "name", F.col("sales_amount").cast("double").alias("sales_amount")
    )
    named = people.groupBy("staff_id", "name").agg(F.count("*").alias("copies"))
    copies = F.coalesce("copies", F.lit(1))

    sold = reliable_checkpoint(deal_changes(deals, landing, specs["deals"]))
    products = held_totals(_amounts(sold.where("country = 'Netherlands'"), ["product_sold"], "quantity"), ["product_sold"])
    per_caller = _amounts(sold, ["caller_id", "country"], "quantity").groupBy("caller_id", "country", "day").agg(
        *[F.sum(c).alias(c) for c in ("n", "held", "value")]
    )
    credited = lookup_join(per_caller, named, "caller_id", "staff_id").select(
        "name", "country", "day", *[(F.col(c) * copies).alias(c) for c in ("n", "held", "value")]
    )
    sellers = held_totals(credited, ["name", "country"])

    calls = reliable_checkpoint(call_rows(call_areas, landing, specs["call_areas"]))
    it = calls.where("area = 'IT'").withColumn("n", F.lit(1))
    called = lookup_join(it, named, "id", "staff_id")
    callers = held_totals(_amounts(called, ["staff_id", "name"], "calls_successful", copies), ["staff_id", "name"])
    good = calls.where(safe_ratio("calls_successful", "calls_made") > 0.75)
    amounts = people.groupBy("staff_id", "sales_amount").agg(F.count("*").alias("copies"))
    performers = (
        lookup_join(good.groupBy("id", "area", "day").agg(F.count("*").alias("n")), amounts, "id", "staff_id")
        .groupBy(F.col("area").alias("part"), F.col("sales_amount").alias("value"), F.col("day").alias("since"))
        .agg(F.sum(F.col("n") * copies).alias("n"))
        .withColumn("until", F.lit(FOR_EVER))
    )

    one = F.lit(1).alias("n")
    whole = F.lit(0).alias("part")
    found = {
        "top_callers": best_by_day(callers.select(whole, "since", "until", "value", one), days, 100, ties=False),
        "top_performers": best_by_day(performers, days, 3, ties=True),
        "top_products": best_by_day(products.select(whole, "since", "until", "value", one), days, 3, ties=False),
        "best_sellers": best_by_day(sellers.select(F.col("country").alias("part"), "since", "until", "value", one), days, 1, ties=True),
        "mailing_list": _growing(_met(calls.where("area = 'Marketing'"), people), days, F.sum("rows"), F.lit(None)),
        "department_summary": _departments(_met(calls, people), days),
    }
    every = spark.createDataFrame([(day, name) for day in days for name in found], "day int, report string")
    figures = None
    for name, table in found.items():
        rows = table.select("day", F.lit(name).alias("report"), F.col("rows").cast("bigint"), F.col("total").cast("double"))
        figures = rows if figures is None else figures.unionByName(rows)
    return every.join(figures, ["day", "report"], "left").select(
        F.date_from_unix_date("day").alias("load_day"), "report", F.coalesce("rows", F.lit(0)).alias("rows"), "total"
    )


def _met(calls: DataFrame, people: DataFrame) -> DataFrame:
    """Per area and day, what its new call rows add to the rows joined with staff:
    ``rows``, and number (``held``) and sum (``sales``) of the known sales amounts."""
    sums = people.groupBy("staff_id").agg(
        F.count("*").alias("copies"), F.count("sales_amount").alias("known"), F.sum("sales_amount").alias("amount")
    )
    n = calls.groupBy("id", "area", "day").agg(F.count("*").alias("n"))
    return lookup_join(n, sums, "id", "staff_id").groupBy("area", "day").agg(
        F.sum(F.col("n") * F.coalesce("copies", F.lit(1))).alias("rows"),
        F.coalesce(F.sum(F.col("n") * F.col("known")), F.lit(0)).alias("held"),
        F.coalesce(F.sum(F.col("n") * F.col("amount")), F.lit(0.0)).alias("sales"),
    )


def _growing(added: DataFrame, days: list[int], rows: Column, total: Column) -> DataFrame:
    """Aggregates of all that was added up to each day; ``added`` has a row per area and
    day at most."""
    later = F.filter(F.array(*map(F.lit, days)), lambda day: day >= F.col("day"))
    spread = added.withColumn("until", F.explode(later))
    return spread.groupBy(F.col("until").alias("day")).agg(rows.alias("rows"), total.alias("total"))


def _departments(added: DataFrame, days: list[int]) -> DataFrame:
    areas = F.count_distinct(F.struct("area"))
    return _growing(added, days, areas, F.when(F.sum("held") > 0, F.sum("sales")))


def report_totals_by_load_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return report_totals_by_load(t.staff, t.call_areas, t.deals, t.csv_landing, t.specs())


def as_of(landing: DataFrame, day: datetime.date) -> DataFrame:
    """The lines that had landed when a day (UTC) ended."""
    return landing.where(load_day() <= (day - datetime.date(1970, 1, 1)).days)
