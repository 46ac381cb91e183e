"""Activity and market profiles of callers, departments, products and
countries.

Deals are the large table and are skewed: one caller holds a large share of
the rows, one country about a third, a few products most of the volume.  Each
job therefore aggregates deals to the grain it needs (caller, country,
product) before any join, and ranks only aggregated rows, so no task receives
a whole hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.functions.addresses import POSTCODE_PATTERN, address_part
from callboard.functions.numbers import safe_ratio
from callboard.operators.ranking import top_n_per_group
from callboard.sources.tables import Tables

# Markets given their own column in the country pivot, with column names.
MAIN_MARKETS = (
    ("Netherlands", "units_netherlands"),
    ("Germany", "units_germany"),
    ("Belgium", "units_belgium"),
    ("France", "units_france"),
)


def caller_scorecard(staff: DataFrame, call_areas: DataFrame, deals: DataFrame) -> DataFrame:
    """One line per distinct staff id: summed calls, success ratio, deals,
    units and distinct countries served; staff repeats multiply nothing.
    Columns: id, calls_made, calls_successful, success_ratio, deals, units,
    countries."""
    ids = staff.where(F.col("id").isNotNull()).select("id").distinct()
    calls = call_areas.groupBy(F.col("id").alias("call_id")).agg(
        F.sum("calls_made").alias("calls_made"), F.sum("calls_successful").alias("calls_successful")
    )
    per_country = (
        deals.where(F.col("caller_id").isNotNull())
        .groupBy("caller_id", "country")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    )
    per_caller = per_country.groupBy("caller_id").agg(
        F.sum("n").alias("deals"), F.sum("q").alias("units"), F.count("country").alias("countries")
    )
    out = ids.join(calls, ids["id"] == calls["call_id"], "left").join(
        per_caller, ids["id"] == per_caller["caller_id"], "left"
    )
    return out.select(
        "id",
        "calls_made",
        "calls_successful",
        safe_ratio("calls_successful", "calls_made").alias("success_ratio"),
        F.coalesce(F.col("deals"), F.lit(0)).cast("bigint").alias("deals"),
        "units",
        F.coalesce(F.col("countries"), F.lit(0)).cast("bigint").alias("countries"),
    )


CALLER_SCORECARD_SQL = """
WITH ids AS (SELECT DISTINCT id FROM staff WHERE id IS NOT NULL),
c AS (SELECT id, sum(calls_made) AS calls_made, sum(calls_successful) AS calls_successful FROM call_areas GROUP BY id),
d AS (SELECT caller_id, count(*) AS deals, sum(quantity) AS units, count(DISTINCT country) AS countries
      FROM deals WHERE caller_id IS NOT NULL GROUP BY caller_id)
SELECT ids.id, CAST(c.calls_made AS BIGINT) AS calls_made, CAST(c.calls_successful AS BIGINT) AS calls_successful,
       CAST(c.calls_successful AS DOUBLE) / NULLIF(c.calls_made, 0) AS success_ratio,
       coalesce(d.deals, 0) AS deals, CAST(d.units AS BIGINT) AS units, coalesce(d.countries, 0) AS countries
FROM ids LEFT JOIN c ON ids.id = c.id LEFT JOIN d ON ids.id = d.caller_id
"""


def caller_areas(call_areas: DataFrame) -> DataFrame:
    """Distinct (id, area) pairs with both present: the departments of each
    caller."""
    return (
        call_areas.where(F.col("id").isNotNull() & F.col("area").isNotNull())
        .select(F.col("id").alias("area_id"), "area")
        .distinct()
    )


def area_country_units(deals: DataFrame, call_areas: DataFrame) -> DataFrame:
    """Deals and units per department and country, each deal counted once
    in each department of its caller; deals with no department are left out.
    Columns: area, country, deals, units."""
    per_caller = (
        deals.where(F.col("caller_id").isNotNull())
        .groupBy("caller_id", "country")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    )
    areas = caller_areas(call_areas)
    joined = per_caller.join(areas, per_caller["caller_id"] == areas["area_id"])
    return joined.groupBy("area", "country").agg(F.sum("n").alias("deals"), F.sum("q").alias("units"))


AREA_COUNTRY_UNITS_SQL = """
WITH a AS (SELECT DISTINCT id, area FROM call_areas WHERE id IS NOT NULL AND area IS NOT NULL)
SELECT a.area, d.country, count(*) AS deals, CAST(sum(d.quantity) AS BIGINT) AS units
FROM deals d JOIN a ON d.caller_id = a.id
GROUP BY a.area, d.country
"""


def country_product_pivot(deals: DataFrame) -> DataFrame:
    """Units per product with a column per main market and one for the rest
    (other spellings and null country included); null when nothing counted.
    Columns: product_sold, units_netherlands, units_germany, units_belgium,
    units_france, units_other."""
    country = F.col("country")
    main = F.coalesce(country.isin([m for m, _ in MAIN_MARKETS]), F.lit(False))
    sums = [F.sum(F.when(country == F.lit(m), F.col("quantity"))).alias(c) for m, c in MAIN_MARKETS]
    sums.append(F.sum(F.when(~main, F.col("quantity"))).alias("units_other"))
    return deals.groupBy("product_sold").agg(*sums)


COUNTRY_PRODUCT_PIVOT_SQL = """
SELECT product_sold,
  CAST(sum(quantity) FILTER (WHERE country = 'Netherlands') AS BIGINT) AS units_netherlands,
  CAST(sum(quantity) FILTER (WHERE country = 'Germany') AS BIGINT) AS units_germany,
  CAST(sum(quantity) FILTER (WHERE country = 'Belgium') AS BIGINT) AS units_belgium,
  CAST(sum(quantity) FILTER (WHERE country = 'France') AS BIGINT) AS units_france,
  CAST(sum(quantity) FILTER (WHERE country IS NULL OR country NOT IN ('Netherlands', 'Germany', 'Belgium', 'France')) AS BIGINT) AS units_other
FROM deals GROUP BY product_sold
"""


def quantity_band(q) -> F.Column:
    """Size band of a deal quantity: return, zero, 1-9, 10-49, 50-999,
    1000+, or unknown for null."""
    q = F.col(q) if isinstance(q, str) else q
    return (
        F.when(q.isNull(), "unknown")
        .when(q < 0, "return")
        .when(q == 0, "zero")
        .when(q <= 9, "1-9")
        .when(q <= 49, "10-49")
        .when(q <= 999, "50-999")
        .otherwise("1000+")
    )


def quantity_band_histogram(deals: DataFrame) -> DataFrame:
    """Deal counts per country and quantity band.  Columns: country, band, deals."""
    return deals.groupBy("country", quantity_band("quantity").alias("band")).agg(
        F.count(F.lit(1)).alias("deals")
    )


QUANTITY_BAND_HISTOGRAM_SQL = """
SELECT country,
  CASE WHEN quantity IS NULL THEN 'unknown' WHEN quantity < 0 THEN 'return' WHEN quantity = 0 THEN 'zero'
       WHEN quantity <= 9 THEN '1-9' WHEN quantity <= 49 THEN '10-49' WHEN quantity <= 999 THEN '50-999'
       ELSE '1000+' END AS band,
  count(*) AS deals
FROM deals GROUP BY ALL
"""


def success_ratio_deciles(call_areas: DataFrame) -> DataFrame:
    """Call rows per department and tenth of success ratio (0-9, a ratio
    of 1 in the top tenth), over rows with possible figures.
    Columns: area, decile, rows."""
    made, ok = F.col("calls_made"), F.col("calls_successful")
    usable = call_areas.where((made > 0) & (ok >= 0) & (ok <= made))
    decile = F.least(F.expr("(10 * cast(calls_successful as bigint)) div calls_made"), F.lit(9)).cast("int")
    return usable.groupBy("area", decile.alias("decile")).agg(F.count(F.lit(1)).alias("rows"))


SUCCESS_RATIO_DECILES_SQL = """
SELECT area, CAST(least((10 * calls_successful) // calls_made, 9) AS INTEGER) AS decile, count(*) AS rows
FROM call_areas WHERE calls_made > 0 AND calls_successful >= 0 AND calls_successful <= calls_made
GROUP BY ALL
"""


def top_companies_per_country(deals: DataFrame, n: int = 5) -> DataFrame:
    """The n companies buying most units in each country, ties kept.
    Columns: country, company, units, rank."""
    units = (
        deals.where(F.col("company").isNotNull())
        .groupBy("country", "company")
        .agg(F.sum("quantity").alias("units"))
    )
    ranked = top_n_per_group(units, ["country"], "units", n, rank_name="rank")
    return ranked.select("country", "company", "units", F.col("rank").cast("int"))


TOP_COMPANIES_PER_COUNTRY_SQL = """
SELECT * FROM (
  SELECT country, company, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(rank() OVER (PARTITION BY country ORDER BY sum(quantity) DESC NULLS LAST) AS INTEGER) AS rank
  FROM deals WHERE company IS NOT NULL GROUP BY country, company
) WHERE rank <= 5
"""


def company_accounts(deals: DataFrame) -> DataFrame:
    """One line per company: deals, units, distinct callers and countries.
    Columns: company, deals, units, callers, countries."""
    # Rows first collapse per (company, caller, country), so the two distinct
    # counts expand the reduced rows, not every deal.
    reduced = (
        deals.where(F.col("company").isNotNull())
        .groupBy("company", "caller_id", "country")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    )
    return reduced.groupBy("company").agg(
        F.sum("n").alias("deals"),
        F.sum("q").alias("units"),
        F.count_distinct("caller_id").alias("callers"),
        F.count_distinct("country").alias("countries"),
    )


COMPANY_ACCOUNTS_SQL = """
SELECT company, count(*) AS deals, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT caller_id) AS callers, count(DISTINCT country) AS countries
FROM deals WHERE company IS NOT NULL GROUP BY company
"""


def top_products_per_country(deals: DataFrame, n: int = 3) -> DataFrame:
    """Per country as stored, the n products with most units, ties kept.
    Columns: country, product_sold, units, rank."""
    units = deals.groupBy("country", "product_sold").agg(F.sum("quantity").alias("units"))
    ranked = top_n_per_group(units, ["country"], "units", n, rank_name="rank")
    return ranked.select("country", "product_sold", "units", F.col("rank").cast("int"))


TOP_PRODUCTS_PER_COUNTRY_SQL = """
SELECT * FROM (
  SELECT country, product_sold, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(rank() OVER (PARTITION BY country ORDER BY sum(quantity) DESC NULLS LAST) AS INTEGER) AS rank
  FROM deals GROUP BY country, product_sold
) WHERE rank <= 3
"""


def top_products_per_department(
    deals: DataFrame, call_areas: DataFrame, country: str = "Netherlands", n: int = 3
) -> DataFrame:
    """Per department, the n products with most units sold in ``country``;
    each deal counts once in each department of its caller, ties kept.
    Columns: area, product_sold, units, rank."""
    per_caller = (
        deals.where((F.col("country") == F.lit(country)) & F.col("caller_id").isNotNull())
        .groupBy("caller_id", "product_sold")
        .agg(F.sum("quantity").alias("q"))
    )
    areas = caller_areas(call_areas)
    joined = per_caller.join(areas, per_caller["caller_id"] == areas["area_id"])
    units = joined.groupBy("area", "product_sold").agg(F.sum("q").alias("units"))
    ranked = top_n_per_group(units, ["area"], "units", n, rank_name="rank")
    return ranked.select("area", "product_sold", "units", F.col("rank").cast("int"))


TOP_PRODUCTS_PER_DEPARTMENT_SQL = """
WITH a AS (SELECT DISTINCT id, area FROM call_areas WHERE id IS NOT NULL AND area IS NOT NULL),
u AS (
  SELECT a.area, d.product_sold, CAST(sum(d.quantity) AS BIGINT) AS units
  FROM deals d JOIN a ON d.caller_id = a.id
  WHERE d.country = 'Netherlands'
  GROUP BY a.area, d.product_sold
)
SELECT * FROM (
  SELECT area, product_sold, units,
         CAST(rank() OVER (PARTITION BY area ORDER BY units DESC NULLS LAST) AS INTEGER) AS rank
  FROM u
) WHERE rank <= 3
"""


def buyer_age_profile(deals: DataFrame, min_age: int = 16, max_age: int = 100) -> DataFrame:
    """Per product: buyers with a plausible age, their mean and range.
    Columns: product_sold, buyers, avg_age, min_age, max_age."""
    usable = deals.where(F.col("age").between(min_age, max_age))
    return usable.groupBy("product_sold").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.avg("age").alias("avg_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


BUYER_AGE_PROFILE_SQL = """
SELECT product_sold, count(*) AS buyers, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age
FROM deals WHERE age BETWEEN 16 AND 100 GROUP BY product_sold
"""


def caller_country_share(deals: DataFrame) -> DataFrame:
    """For each caller, units per country and that country's share of the
    caller's units.  The caller total is a window over the already
    aggregated (caller, country) rows.  Columns: caller_id, country, units, share."""
    units = (
        deals.where(F.col("caller_id").isNotNull())
        .groupBy("caller_id", "country")
        .agg(F.sum("quantity").alias("units"))
    )
    total = F.sum("units").over(Window.partitionBy("caller_id"))
    return units.select("caller_id", "country", "units", safe_ratio(F.col("units"), total).alias("share"))


CALLER_COUNTRY_SHARE_SQL = """
WITH u AS (
  SELECT caller_id, country, sum(quantity) AS units FROM deals WHERE caller_id IS NOT NULL GROUP BY caller_id, country
)
SELECT caller_id, country, CAST(units AS BIGINT) AS units,
       CAST(units AS DOUBLE) / NULLIF(sum(units) OVER (PARTITION BY caller_id), 0) AS share
FROM u
"""


def returns_by_product(deals: DataFrame) -> DataFrame:
    """Per product: return deals and units returned against units sold.
    Columns: product_sold, return_deals, returned_units, sold_units."""
    q = F.col("quantity")
    return deals.groupBy("product_sold").agg(
        F.count_if(q < 0).alias("return_deals"),
        F.coalesce(F.sum(F.when(q < 0, -q.cast("bigint"))), F.lit(0)).cast("bigint").alias("returned_units"),
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold_units"),
    )


RETURNS_BY_PRODUCT_SQL = """
SELECT product_sold, count(*) FILTER (WHERE quantity < 0) AS return_deals,
       CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_units
FROM deals GROUP BY product_sold
"""


def area_headcount(call_areas: DataFrame) -> DataFrame:
    """Per department spelling: distinct employees and call rows.
    Columns: area, employees, rows."""
    per_id = call_areas.groupBy("area", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("area").agg(F.count("id").alias("employees"), F.sum("n").alias("rows"))


AREA_HEADCOUNT_SQL = """
SELECT area, count(DISTINCT id) AS employees, count(*) AS rows FROM call_areas GROUP BY area
"""


def postcode_area_summary(staff: DataFrame) -> DataFrame:
    """Staff rows and sales per postcode district (the four digits), from
    well-formed postcodes only.  Columns: postcode_digits, staff, sum_sales."""
    zip_code = address_part("address", 2)
    usable = staff.select(zip_code.alias("zip_code"), "sales_amount").where(
        F.col("zip_code").rlike(POSTCODE_PATTERN)
    )
    return usable.groupBy(F.substring("zip_code", 1, 4).alias("postcode_digits")).agg(
        F.count(F.lit(1)).alias("staff"), F.sum(F.col("sales_amount").cast("double")).alias("sum_sales")
    )


POSTCODE_AREA_SUMMARY_SQL = """
WITH z AS (SELECT trim(string_split(address, ',')[3], ' ') AS zip_code, sales_amount FROM staff)
SELECT substr(zip_code, 1, 4) AS postcode_digits, count(*) AS staff, sum(sales_amount) AS sum_sales
FROM z WHERE regexp_full_match(zip_code, '[0-9]{4} [A-Z]{2}') GROUP BY 1
"""


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def caller_scorecard_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return caller_scorecard(t.staff, t.call_areas, t.deals)


def area_country_units_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return area_country_units(t.deals, t.call_areas)


def country_product_pivot_job(spark: SparkSession, base: str) -> DataFrame:
    return country_product_pivot(_t(spark, base).deals)


def quantity_band_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    return quantity_band_histogram(_t(spark, base).deals)


def success_ratio_deciles_job(spark: SparkSession, base: str) -> DataFrame:
    return success_ratio_deciles(_t(spark, base).call_areas)


def top_companies_per_country_job(spark: SparkSession, base: str) -> DataFrame:
    return top_companies_per_country(_t(spark, base).deals)


def company_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    return company_accounts(_t(spark, base).deals)


def top_products_per_country_job(spark: SparkSession, base: str) -> DataFrame:
    return top_products_per_country(_t(spark, base).deals)


def top_products_per_department_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return top_products_per_department(t.deals, t.call_areas)


def buyer_age_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return buyer_age_profile(_t(spark, base).deals)


def caller_country_share_job(spark: SparkSession, base: str) -> DataFrame:
    return caller_country_share(_t(spark, base).deals)


def returns_by_product_job(spark: SparkSession, base: str) -> DataFrame:
    return returns_by_product(_t(spark, base).deals)


def area_headcount_job(spark: SparkSession, base: str) -> DataFrame:
    return area_headcount(_t(spark, base).call_areas)


def postcode_area_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return postcode_area_summary(_t(spark, base).staff)


def caller_scorecard_by_department(call_areas: DataFrame, deals: DataFrame) -> DataFrame:
    """One line per employee and department (non-null id and area as
    stored): that department's call figures and success ratio, and the
    employee's deals and units, which count once in each of their
    departments.  Columns: id, area, calls_made, calls_successful,
    success_ratio, deals, units."""
    calls = (
        call_areas.where(F.col("id").isNotNull() & F.col("area").isNotNull())
        .groupBy("id", "area")
        .agg(F.sum("calls_made").alias("calls_made"), F.sum("calls_successful").alias("calls_successful"))
    )
    per_caller = (
        deals.where(F.col("caller_id").isNotNull())
        .groupBy("caller_id")
        .agg(F.count(F.lit(1)).alias("deals"), F.sum("quantity").alias("units"))
    )
    joined = calls.join(per_caller, calls["id"] == per_caller["caller_id"], "left")
    return joined.select(
        "id",
        "area",
        "calls_made",
        "calls_successful",
        safe_ratio("calls_successful", "calls_made").alias("success_ratio"),
        F.coalesce(F.col("deals"), F.lit(0)).cast("bigint").alias("deals"),
        "units",
    )


CALLER_SCORECARD_BY_DEPARTMENT_SQL = """
WITH c AS (
  SELECT id, area, sum(calls_made) AS calls_made, sum(calls_successful) AS calls_successful
  FROM call_areas WHERE id IS NOT NULL AND area IS NOT NULL GROUP BY id, area
),
d AS (SELECT caller_id, count(*) AS deals, sum(quantity) AS units FROM deals WHERE caller_id IS NOT NULL GROUP BY caller_id)
SELECT c.id, c.area, CAST(c.calls_made AS BIGINT) AS calls_made, CAST(c.calls_successful AS BIGINT) AS calls_successful,
       CAST(c.calls_successful AS DOUBLE) / NULLIF(c.calls_made, 0) AS success_ratio,
       coalesce(d.deals, 0) AS deals, CAST(d.units AS BIGINT) AS units
FROM c LEFT JOIN d ON c.id = d.caller_id
"""


def caller_scorecard_by_department_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return caller_scorecard_by_department(t.call_areas, t.deals)
