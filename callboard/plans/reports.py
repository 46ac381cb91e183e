"""The six team reports and their close relatives (the summary with a total
row, the sales leaderboard and mailing batches per postcode district).

Each report is a function of DataFrames returning a lazy DataFrame; writing is
left to ``callboard.sources.sinks``.  The reports' usual settings (area 'IT'
and 100 callers, 'Marketing', ratio 0.75 and 3 performers, 'Netherlands' and
3 products) are parameters with those defaults.

Scale notes.  Reports that aggregate after a join reduce each side to one row
per join key first (partial aggregation happens map-side), so a caller who
holds a large share of all deals becomes one row before any shuffle on the
join key, and repeated keys multiply counts instead of rows.  Reports that
keep every joined row leave hot keys to adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions.addresses import extract_postcode
from callboard.functions.numbers import safe_ratio
from callboard.operators.aggregates import grouped_sum, ratio_of_sums
from callboard.operators.joins import lookup_join
from callboard.operators.ranking import distributed_rank, top_k, top_n_per_group
from callboard.session import reliable_checkpoint, scratch_path
from callboard.sources.sinks import read_report_csv, write_single_csv
from callboard.sources.tables import Tables



def top_callers(call_areas: DataFrame, staff: DataFrame, area: str = "IT", k: int = 100) -> DataFrame:
    """The k employees of ``area`` with most successful calls, with names.

    Call rows of the area join every staff row with the same id; the result
    is grouped by the staff-side id and name, so callers missing from staff
    merge into one (null, null) row that competes for a place.
    Columns: id, name, sum_calls_successful.
    """
    calls = (
        call_areas.where(F.col("area") == F.lit(area))
        .groupBy("id")
        .agg(F.sum("calls_successful").alias("calls_sum"))
    )
    people = staff.where(F.col("id").isNotNull()).groupBy(
        F.col("id").alias("staff_id"), F.col("name")
    ).agg(F.count(F.lit(1)).alias("copies"))
    joined = lookup_join(calls, people, "id", "staff_id")
    totals = joined.groupBy(F.col("staff_id").alias("id"), "name").agg(
        F.sum(F.col("calls_sum") * F.coalesce(F.col("copies"), F.lit(1))).alias(
            "sum_calls_successful"
        )
    )
    return top_k(totals, "sum_calls_successful", k, ["id", "name"])


def mailing_list(call_areas: DataFrame, staff: DataFrame, area: str = "Marketing") -> DataFrame:
    """Address and extracted postcode of every call row of ``area``.

    One row per joined row, repeats kept; a call row without a staff match
    gives (null, null).  Columns: address, post_code.
    """
    calls = call_areas.where(F.col("area") == F.lit(area)).select("id")
    people = staff.select(F.col("id").alias("staff_id"), "address")
    joined = lookup_join(calls, people, "id", "staff_id")
    return joined.select("address", extract_postcode("address").alias("post_code"))


def _per_id_sales(staff: DataFrame) -> DataFrame:
    """Per staff id: summed sales (null if none) and number of records."""
    return staff.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("staff_id")).agg(
        F.sum(F.col("sales_amount").cast("double")).alias("sales_sum"),
        F.count(F.lit(1)).alias("copies"),
    )


def _per_id_area_calls(call_areas: DataFrame) -> DataFrame:
    """Per (id, area): summed call figures and number of call rows."""
    return call_areas.groupBy("id", "area").agg(
        F.sum("calls_made").alias("made_sum"),
        F.sum("calls_successful").alias("ok_sum"),
        F.count(F.lit(1)).alias("rows"),
    )


def _joined_area_figures(call_areas: DataFrame, staff: DataFrame) -> DataFrame:
    """Per (id, area) contributions of the call-row-to-staff-row join.

    Every call row meets every staff record of its id, so sales count once per
    call row and call figures once per staff record (once when unmatched).
    """
    joined = lookup_join(_per_id_area_calls(call_areas), _per_id_sales(staff), "id", "staff_id")
    copies = F.coalesce(F.col("copies"), F.lit(1))
    return joined.select(
        "area",
        (F.col("sales_sum") * F.col("rows")).alias("sales"),
        (F.col("made_sum") * copies).alias("made"),
        (F.col("ok_sum") * copies).alias("ok"),
    )


def department_summary(call_areas: DataFrame, staff: DataFrame) -> DataFrame:
    """Total sales and call success ratio per department (area as stored).

    sum_sales sums sales over the joined rows, so a person with two call rows
    in one area counts twice; successful_ratio is summed successes over summed
    calls, null when a sum is null or the calls sum to zero.
    Columns: area, sum_sales, successful_ratio.
    """
    figures = _joined_area_figures(call_areas, staff)
    return figures.groupBy("area").agg(
        F.sum("sales").alias("sum_sales"),
        ratio_of_sums("ok", "made").alias("successful_ratio"),
    )


def department_summary_rollup(call_areas: DataFrame, staff: DataFrame) -> DataFrame:
    """The department summary plus one grand-total row (area null, is_total).

    Computed with ``rollup`` so one aggregation produces both levels; a stored
    null area stays its own department row, and empty tables give the total row
    alone, with null figures.
    Columns: area, is_total, sum_sales, successful_ratio.
    """
    figures = _joined_area_figures(call_areas, staff).withColumn("stored", F.lit(True))
    # One row of nulls gives the total a row even if there is no other.
    padded = figures.unionByName(figures.sparkSession.range(1).select(F.lit(False).alias("stored")), allowMissingColumns=True)
    return padded.rollup("area").agg(
        F.grouping("area").cast("boolean").alias("is_total"),
        F.bool_or("stored").alias("stored"),
        F.sum("sales").alias("sum_sales"),
        ratio_of_sums("ok", "made").alias("successful_ratio"),
    ).where("stored or is_total").select("area", "is_total", "sum_sales", "successful_ratio")


def top_performers(
    call_areas: DataFrame, staff: DataFrame, min_ratio: float = 0.75, n: int = 3
) -> DataFrame:
    """Per department, the top n by sales among call rows whose own success
    ratio is strictly above ``min_ratio``; ties kept.

    The ratio filter runs before ranking; rows with null counts or no calls
    are dropped.  Columns: name, area, sales_amount.
    """
    ratio = safe_ratio("calls_successful", "calls_made")
    calls = call_areas.where(ratio > F.lit(min_ratio)).select("id", "area")
    people = staff.select(
        F.col("id").alias("staff_id"), "name", F.col("sales_amount").cast("double")
    )
    joined = lookup_join(calls, people, "id", "staff_id")
    best = top_n_per_group(joined, ["area"], "sales_amount", n)
    return best.select("name", "area", "sales_amount")


def top_products(deals: DataFrame, country: str = "Netherlands", k: int = 3) -> DataFrame:
    """The k products with most units sold in ``country`` (exact match).

    amount is units, not money; negative quantities count.
    Columns: product_sold, amount.
    """
    sold = grouped_sum(deals.where(F.col("country") == F.lit(country)), ["product_sold"], "quantity", "amount")
    return top_k(sold, "amount", k, ["product_sold"])


def best_sellers(deals: DataFrame, staff: DataFrame) -> DataFrame:
    """The salesperson with most units sold in each country, ties kept.

    Deals are credited to every staff record of their caller; people sharing
    a name merge, and unknown or null callers form one null-name group that
    can win.  Columns: name, country, items_sold.
    """
    per_caller = deals.groupBy("caller_id", "country").agg(F.sum("quantity").alias("units"))
    names = staff.where(F.col("id").isNotNull()).groupBy(
        F.col("id").alias("staff_id"), "name"
    ).agg(F.count(F.lit(1)).alias("copies"))
    joined = lookup_join(per_caller, names, "caller_id", "staff_id")
    totals = joined.groupBy("name", "country").agg(
        F.sum(F.col("units") * F.coalesce(F.col("copies"), F.lit(1))).alias("items_sold")
    )
    return top_n_per_group(totals, ["country"], "items_sold", 1).select(
        "name", "country", "items_sold"
    )


def sales_leaderboard(call_areas: DataFrame, staff: DataFrame) -> DataFrame:
    """Every call row ranked by its employee's sales within the department.

    Equal amounts share a rank and the next skips (1, 1, 3); nulls rank last.  The
    joined rows are stored once, and the ranks are found and attached there.
    Columns: id, name, area, sales_amount, rank.
    """
    people = staff.select(
        F.col("id").alias("staff_id"), "name", F.col("sales_amount").cast("double")
    )
    joined = lookup_join(call_areas.select("id", "area"), people, "id", "staff_id")
    stored = reliable_checkpoint(joined.select("id", "name", "area", "sales_amount"))
    ranked = distributed_rank(stored, "area", "sales_amount")
    return ranked.select("id", "name", "area", "sales_amount", F.col("rank").cast("int"))


REPORTS = (
    "top_callers",
    "mailing_list",
    "department_summary",
    "top_performers",
    "top_products",
    "best_sellers",
)


def build_report(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """One of the six reports by name, over a dict of the three tables."""
    staff, calls, deals = tables["staff"], tables["call_areas"], tables["deals"]
    if name == "top_callers":
        return top_callers(calls, staff)
    if name == "mailing_list":
        return mailing_list(calls, staff)
    if name == "department_summary":
        return department_summary(calls, staff)
    if name == "top_performers":
        return top_performers(calls, staff)
    if name == "top_products":
        return top_products(deals)
    if name == "best_sellers":
        return best_sellers(deals, staff)
    raise KeyError(name)


# Output schema of each report, used to read a written report back.
REPORT_SCHEMAS = {
    "top_callers": "id bigint, name string, sum_calls_successful bigint",
    "mailing_list": "address string, post_code string",
    "department_summary": "area string, sum_sales double, successful_ratio double",
    "top_performers": "name string, area string, sales_amount double",
    "top_products": "product_sold string, amount bigint",
    "best_sellers": "name string, country string, items_sold bigint",
}


def written_report(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Compute a report from the Parquet tables in ``base``, write it as one
    CSV file with a header below the checkpoint folder, and return the rows
    read back from that file."""
    t = Tables(spark, base)
    df = build_report(name, {"staff": t.staff, "call_areas": t.call_areas, "deals": t.deals})
    path = scratch_path(spark, f"report-{name}")
    write_single_csv(df, path)
    return read_report_csv(spark, path, REPORT_SCHEMAS[name])


def top_callers_report(spark: SparkSession, base: str) -> DataFrame:
    return written_report(spark, base, "top_callers")


def mailing_list_report(spark: SparkSession, base: str) -> DataFrame:
    return written_report(spark, base, "mailing_list")


def department_summary_report(spark: SparkSession, base: str) -> DataFrame:
    return written_report(spark, base, "department_summary")


def top_performers_report(spark: SparkSession, base: str) -> DataFrame:
    return written_report(spark, base, "top_performers")


def top_products_report(spark: SparkSession, base: str) -> DataFrame:
    return written_report(spark, base, "top_products")


def best_sellers_report(spark: SparkSession, base: str) -> DataFrame:
    return written_report(spark, base, "best_sellers")


def department_summary_rollup_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return department_summary_rollup(t.call_areas, t.staff)


def sales_leaderboard_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales_leaderboard(t.call_areas, t.staff)


TOP_CALLERS_SQL = """
SELECT s.id AS id, s.name AS name, CAST(sum(c.calls_successful) AS BIGINT) AS sum_calls_successful
FROM call_areas c LEFT JOIN staff s ON c.id = s.id
WHERE c.area = 'IT'
GROUP BY s.id, s.name
ORDER BY sum_calls_successful DESC NULLS LAST, id ASC NULLS LAST, name ASC NULLS LAST
LIMIT 100
"""

MAILING_LIST_SQL = """
SELECT s.address AS address, regexp_extract(s.address, '([0-9]{4}[ \t]?[A-Za-z]{2})', 1) AS post_code
FROM call_areas c LEFT JOIN staff s ON c.id = s.id
WHERE c.area = 'Marketing'
"""

DEPARTMENT_SUMMARY_SQL = """
SELECT c.area, sum(s.sales_amount) AS sum_sales,
       CAST(sum(c.calls_successful) AS DOUBLE) / NULLIF(sum(c.calls_made), 0) AS successful_ratio
FROM call_areas c LEFT JOIN staff s ON c.id = s.id
GROUP BY c.area
"""

DEPARTMENT_SUMMARY_ROLLUP_SQL = """
SELECT c.area, false AS is_total, sum(s.sales_amount) AS sum_sales,
       CAST(sum(c.calls_successful) AS DOUBLE) / NULLIF(sum(c.calls_made), 0) AS successful_ratio
FROM call_areas c LEFT JOIN staff s ON c.id = s.id
GROUP BY c.area
UNION ALL
SELECT NULL, true, sum(s.sales_amount),
       CAST(sum(c.calls_successful) AS DOUBLE) / NULLIF(sum(c.calls_made), 0)
FROM call_areas c LEFT JOIN staff s ON c.id = s.id
"""

TOP_PERFORMERS_SQL = """
SELECT name, area, sales_amount FROM (
  SELECT s.name, c.area, s.sales_amount,
         rank() OVER (PARTITION BY c.area ORDER BY s.sales_amount DESC NULLS LAST) AS r
  FROM call_areas c LEFT JOIN staff s ON c.id = s.id
  WHERE CAST(c.calls_successful AS DOUBLE) / NULLIF(c.calls_made, 0) > 0.75
) WHERE r <= 3
"""

TOP_PRODUCTS_SQL = """
SELECT product_sold, CAST(sum(quantity) AS BIGINT) AS amount
FROM deals WHERE country = 'Netherlands'
GROUP BY product_sold
ORDER BY amount DESC NULLS LAST, product_sold ASC NULLS LAST
LIMIT 3
"""

BEST_SELLERS_SQL = """
SELECT name, country, items_sold FROM (
  SELECT s.name, d.country, CAST(sum(d.quantity) AS BIGINT) AS items_sold,
         rank() OVER (PARTITION BY d.country ORDER BY sum(d.quantity) DESC NULLS LAST) AS r
  FROM deals d LEFT JOIN staff s ON d.caller_id = s.id
  GROUP BY s.name, d.country
) WHERE r = 1
"""

SALES_LEADERBOARD_SQL = """
SELECT c.id, s.name, c.area, s.sales_amount,
       CAST(rank() OVER (PARTITION BY c.area ORDER BY s.sales_amount DESC NULLS LAST) AS INTEGER) AS rank
FROM call_areas c LEFT JOIN staff s ON c.id = s.id
"""


def mailing_by_postcode(call_areas: DataFrame, staff: DataFrame, area: str = "Marketing") -> DataFrame:
    """The mailing list counted per postcode district (the four digits of
    the extracted postcode), so one mailing batch goes to each district;
    addresses without a postcode form the null district.  Both tables are counted per
    employee before they meet.
    Columns: postcode_digits, mailings."""
    calls = call_areas.where(F.col("area") == F.lit(area)).groupBy("id").agg(F.count("*").alias("calls"))
    post_code = extract_postcode("address")
    digits = F.when(post_code.rlike(r"^[0-9]{4}"), F.substring(post_code, 1, 4))
    people = staff.groupBy(F.col("id").alias("staff_id"), digits.alias("postcode_digits")).agg(F.count("*").alias("records"))
    mailings = F.sum(F.col("calls") * F.coalesce("records", F.lit(1)))
    return lookup_join(calls, people, "id", "staff_id").groupBy("postcode_digits").agg(mailings.alias("mailings"))


MAILING_BY_POSTCODE_SQL = """
WITH m AS (
  SELECT regexp_extract(s.address, '([0-9]{4}[ \t]?[A-Za-z]{2})', 1) AS post_code
  FROM call_areas c LEFT JOIN staff s ON c.id = s.id
  WHERE c.area = 'Marketing'
)
SELECT CASE WHEN regexp_matches(post_code, '^[0-9]{4}') THEN substr(post_code, 1, 4) END AS postcode_digits,
       count(*) AS mailings
FROM m GROUP BY 1
"""


def mailing_by_postcode_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return mailing_by_postcode(t.call_areas, t.staff)
