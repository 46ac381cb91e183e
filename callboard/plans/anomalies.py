"""Row-level findings behind the quality checks.

The checks count; these jobs show the rows and keys behind the counts:
malformed addresses, deals without a known caller, ids that fan out a join,
impossible call figures, repeated keys and exact copies, staff with no calls,
people in several departments, shared names and company spellings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions.addresses import PART_NAMES, PART_PATTERNS, address_parts, part_fails
from callboard.functions.text import spelling_key
from callboard.operators.aggregates import spread
from callboard.operators.joins import distinct_keys, filter_by_keys, unmatched_rows
from callboard.sources.tables import Tables

# Address parts in check order and the check names used for them.
ADDRESS_CHECK_NAMES = ("street", "house_number", "postcode")


def split_addresses(staff: DataFrame) -> DataFrame:
    """Every staff row with its address cut into street, house number and
    postcode parts.  Columns: id, address, street_name, house_number, zip_code."""
    parts = address_parts("address")
    return staff.select("id", "address", *[parts[p].alias(p) for p in PART_NAMES])


ADDRESS_PARTS_SQL = """
SELECT id, address,
       trim(string_split(address, ',')[1], ' ') AS street_name,
       trim(string_split(address, ',')[2], ' ') AS house_number,
       trim(string_split(address, ',')[3], ' ') AS zip_code
FROM staff
"""


def bad_address_rows(staff: DataFrame) -> DataFrame:
    """Staff rows whose address has at least one existing part that breaks
    its format, with a flag per part (a missing part is not flagged).
    Columns: id, address, bad_street, bad_house_number, bad_postcode."""
    parts = address_parts("address")
    flags = {
        f"bad_{label}": part_fails(parts[p], PART_PATTERNS[p])
        for label, p in zip(ADDRESS_CHECK_NAMES, PART_NAMES)
    }
    flagged = staff.select("id", "address", *[v.alias(k) for k, v in flags.items()])
    return flagged.where(F.col("bad_street") | F.col("bad_house_number") | F.col("bad_postcode"))


BAD_ADDRESS_ROWS_SQL = """
WITH p AS (
  SELECT id, address,
         trim(string_split(address, ',')[1], ' ') AS s,
         trim(string_split(address, ',')[2], ' ') AS h,
         trim(string_split(address, ',')[3], ' ') AS z
  FROM staff
), f AS (
  SELECT id, address,
         coalesce(NOT regexp_full_match(s, '[A-Za-z0-9 ]+'), false) AS bad_street,
         coalesce(NOT regexp_full_match(h, '[0-9]+'), false) AS bad_house_number,
         coalesce(NOT regexp_full_match(z, '[0-9]{4} [A-Z]{2}'), false) AS bad_postcode
  FROM p
)
SELECT * FROM f WHERE bad_street OR bad_house_number OR bad_postcode
"""


def check_address_format_strict(staff: DataFrame) -> DataFrame:
    """Address format check where a missing part is also a violation.
    Columns: check_name, violations, passed."""
    parts = address_parts("address")
    counts = staff.agg(
        *[
            F.count_if(part_fails(parts[p], PART_PATTERNS[p], strict=True)).alias(label)
            for label, p in zip(ADDRESS_CHECK_NAMES, PART_NAMES)
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("check_name"), F.coalesce(F.col(label), F.lit(0)).cast("bigint").alias("violations"))
            for label in ADDRESS_CHECK_NAMES
        ]
    )
    return counts.select(F.inline(rows)).withColumn("passed", F.col("violations") == 0)


CHECK_ADDRESS_FORMAT_STRICT_SQL = """
WITH p AS (
  SELECT trim(string_split(address, ',')[1], ' ') AS s,
         trim(string_split(address, ',')[2], ' ') AS h,
         trim(string_split(address, ',')[3], ' ') AS z
  FROM staff
), c AS (
  SELECT count(*) FILTER (WHERE NOT coalesce(regexp_full_match(s, '[A-Za-z0-9 ]+'), false)) AS street,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(h, '[0-9]+'), false)) AS house_number,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(z, '[0-9]{4} [A-Z]{2}'), false)) AS postcode
  FROM p
)
SELECT 'street' AS check_name, street AS violations, street = 0 AS passed FROM c
UNION ALL SELECT 'house_number', house_number, house_number = 0 FROM c
UNION ALL SELECT 'postcode', postcode, postcode = 0 FROM c
"""


def orphan_deals(deals: DataFrame, call_areas: DataFrame) -> DataFrame:
    """Deals whose caller is null ('null_caller') or has no call_areas row
    ('unknown_caller'); staff is not consulted.  Deal columns plus reason."""
    orphans = unmatched_rows(deals, call_areas, "caller_id", "id")
    reason = F.when(F.col("caller_id").isNull(), F.lit("null_caller")).otherwise(F.lit("unknown_caller"))
    return orphans.withColumn("reason", reason)


ORPHAN_DEALS_SQL = """
SELECT d.*, 'null_caller' AS reason FROM deals d WHERE d.caller_id IS NULL
UNION ALL
SELECT d.*, 'unknown_caller' FROM deals d
WHERE d.caller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM call_areas c WHERE c.id = d.caller_id)
"""


def fan_out_keys(deals: DataFrame, call_areas: DataFrame) -> DataFrame:
    """Ids with several call rows that callers of deals use, and the rows
    each adds to a deals-to-calls join.
    Columns: id, calls_rows, deals, added_rows."""
    calls = (
        call_areas.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("calls_rows"))
        .where(F.col("calls_rows") > 1)
    )
    per_caller = (
        deals.where(F.col("caller_id").isNotNull())
        .groupBy(F.col("caller_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("deals"))
    )
    joined = calls.join(per_caller, "id")
    return joined.select(
        "id", "calls_rows", "deals", (F.col("deals") * (F.col("calls_rows") - 1)).alias("added_rows")
    )


FAN_OUT_KEYS_SQL = """
WITH c AS (SELECT id, count(*) AS calls_rows FROM call_areas WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
     d AS (SELECT caller_id AS id, count(*) AS deals FROM deals WHERE caller_id IS NOT NULL GROUP BY caller_id)
SELECT c.id, c.calls_rows, d.deals, d.deals * (c.calls_rows - 1) AS added_rows
FROM c JOIN d ON c.id = d.id
"""


def impossible_call_rows(call_areas: DataFrame) -> DataFrame:
    """Call rows with a negative count ('negative') or, else, more successes
    than calls ('more_successes').  Call columns plus reason."""
    made, ok = F.col("calls_made"), F.col("calls_successful")
    reason = F.when((made < 0) | (ok < 0), F.lit("negative")).when(ok > made, F.lit("more_successes"))
    return call_areas.withColumn("reason", reason).where(F.col("reason").isNotNull())


IMPOSSIBLE_CALL_ROWS_SQL = """
SELECT * FROM (
  SELECT id, area, calls_made, calls_successful,
         CASE WHEN calls_made < 0 OR calls_successful < 0 THEN 'negative'
              WHEN calls_successful > calls_made THEN 'more_successes' END AS reason
  FROM call_areas
) WHERE reason IS NOT NULL
"""


def repeated_keys(df: DataFrame, dataset: str, key: str = "id") -> DataFrame:
    """Non-null keys with several rows: rows, and distinct whole rows.

    Only the key is shuffled to find repeated keys; whole rows are grouped
    only for those keys (a semi join, broadcast when the repeated keys are
    few), so the common case of unique keys never moves whole rows.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    repeated = counts.where(F.col("rows") > 1)
    rows = filter_by_keys(df, repeated.select(F.col(key).alias("__key")), key, keep=True)
    contents = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    distinct = contents.groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return repeated.join(distinct, key).select(
        F.lit(dataset).alias("dataset"), F.col(key).cast("bigint").alias("id"), "rows", "distinct_rows"
    )


def duplicate_key_rows(staff: DataFrame, call_areas: DataFrame, deals: DataFrame) -> DataFrame:
    """Ids that occur more than once in each table, telling exact copies
    (distinct_rows = 1) from conflicting records.
    Columns: dataset, id, rows, distinct_rows."""
    parts = [
        repeated_keys(staff, "staff"),
        repeated_keys(call_areas, "call_areas"),
        repeated_keys(deals, "deals"),
    ]
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_KEY_ROWS_SQL = """
SELECT 'staff' AS dataset, id, count(*) AS rows, count(DISTINCT (id, name, address, sales_amount)) AS distinct_rows
FROM staff WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'call_areas', id, count(*), count(DISTINCT (id, area, calls_made, calls_successful))
FROM call_areas WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'deals', id, count(*), count(DISTINCT (id, caller_id, company, recipient, age, country, product_sold, quantity))
FROM deals WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def exact_dedup_deals(deals: DataFrame) -> DataFrame:
    """The deals table with exact repeated rows removed (null equals null,
    text compared exactly); rows sharing an id but differing elsewhere stay."""
    return spread(deals, *deals.columns).dropDuplicates()


EXACT_DEDUP_DEALS_SQL = "SELECT DISTINCT * FROM deals"


def staff_without_calls(staff: DataFrame, call_areas: DataFrame) -> DataFrame:
    """Staff ids with no call_areas row, which vanish from department reports.
    Columns: id, staff_rows."""
    per_id = staff.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("staff_rows"))
    ids = distinct_keys(call_areas, "id", "__call_id")
    return per_id.join(ids, per_id["id"] == ids["__call_id"], "left_anti")


STAFF_WITHOUT_CALLS_SQL = """
SELECT id, count(*) AS staff_rows FROM staff s
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM call_areas c WHERE c.id = s.id)
GROUP BY id
"""


def multi_area_staff(call_areas: DataFrame) -> DataFrame:
    """Ids with call rows in at least two departments (exact spellings).
    Columns: id, areas (sorted), rows."""
    per_area = (
        call_areas.where(F.col("id").isNotNull())
        .groupBy("id", "area")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_id = per_area.groupBy("id").agg(
        F.sort_array(F.collect_list("area")).alias("areas"), F.sum("n").alias("rows")
    )
    return per_id.where(F.size("areas") >= 2)


MULTI_AREA_STAFF_SQL = """
SELECT id, list_sort(list(DISTINCT area) FILTER (WHERE area IS NOT NULL)) AS areas, count(*) AS rows
FROM call_areas WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT area) >= 2
"""


def namesakes(staff: DataFrame) -> DataFrame:
    """Names (compared exactly) held by at least two distinct ids.
    Columns: name, ids, rows."""
    per_name = staff.where(F.col("name").isNotNull()).groupBy("name", "id").agg(F.count(F.lit(1)).alias("n"))
    out = per_name.groupBy("name").agg(F.count("id").alias("ids"), F.sum("n").alias("rows"))
    return out.where(F.col("ids") >= 2)


NAMESAKES_SQL = """
SELECT name, count(DISTINCT id) AS ids, count(*) AS rows FROM staff
WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT id) >= 2
"""


def company_variants(deals: DataFrame) -> DataFrame:
    """Company keys (case and white space folded) spelled in at least two
    ways.  Columns: company_key, spellings, deals, units."""
    per_spelling = (
        deals.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    )
    per_key = per_spelling.groupBy(spelling_key("company").alias("company_key")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("deals"), F.sum("q").alias("units")
    )
    return per_key.where(F.col("spellings") >= 2)


def unknown_callers(deals: DataFrame, staff: DataFrame) -> DataFrame:
    """Per caller and country: deals, units and whether the caller is null
    or unknown to staff.  Deals collapse to one row per (caller, country)
    before the join, so a busy caller is one row."""
    per_caller = deals.groupBy("caller_id", "country").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q")
    )
    ids = distinct_keys(staff, "id", "__staff_id")
    return per_caller.join(ids, per_caller["caller_id"] == ids["__staff_id"], "left").where(
        F.col("__staff_id").isNull()
    )


def unknown_caller_units(deals: DataFrame, staff: DataFrame) -> DataFrame:
    """Per country: deals with a null caller, deals whose caller is not in
    staff, and the units of both.
    Columns: country, null_caller_deals, unknown_caller_deals, units."""
    rows = unknown_callers(deals, staff)
    is_null = F.col("caller_id").isNull()
    return rows.groupBy("country").agg(
        F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).cast("bigint").alias("null_caller_deals"),
        F.coalesce(F.sum(F.when(~is_null, F.col("n"))), F.lit(0)).cast("bigint").alias("unknown_caller_deals"),
        F.sum("q").alias("units"),
    )


UNKNOWN_CALLER_UNITS_SQL = """
SELECT country,
       count(*) FILTER (WHERE caller_id IS NULL) AS null_caller_deals,
       count(*) FILTER (WHERE caller_id IS NOT NULL) AS unknown_caller_deals,
       CAST(sum(quantity) AS BIGINT) AS units
FROM deals d
WHERE caller_id IS NULL OR NOT EXISTS (SELECT 1 FROM staff s WHERE s.id = d.caller_id)
GROUP BY country
"""


def _tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def address_parts_job(spark: SparkSession, base: str) -> DataFrame:
    return split_addresses(_tables(spark, base).staff)


def bad_address_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return bad_address_rows(_tables(spark, base).staff)


def check_address_format_strict_job(spark: SparkSession, base: str) -> DataFrame:
    return check_address_format_strict(_tables(spark, base).staff)


def orphan_deals_job(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return orphan_deals(t.deals, t.call_areas)


def fan_out_keys_job(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return fan_out_keys(t.deals, t.call_areas)


def impossible_call_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return impossible_call_rows(_tables(spark, base).call_areas)


def duplicate_key_rows_job(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return duplicate_key_rows(t.staff, t.call_areas, t.deals)


def exact_dedup_deals_job(spark: SparkSession, base: str) -> DataFrame:
    return exact_dedup_deals(_tables(spark, base).deals)


def staff_without_calls_job(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return staff_without_calls(t.staff, t.call_areas)


def multi_area_staff_job(spark: SparkSession, base: str) -> DataFrame:
    return multi_area_staff(_tables(spark, base).call_areas)


def namesakes_job(spark: SparkSession, base: str) -> DataFrame:
    return namesakes(_tables(spark, base).staff)


def company_variants_job(spark: SparkSession, base: str) -> DataFrame:
    return company_variants(_tables(spark, base).deals)


def unknown_caller_units_job(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return unknown_caller_units(t.deals, t.staff)


# The spelling key of a column, in DuckDB.
SPELLING_KEY_SQL = (
    r"trim(regexp_replace(lower({}), "
    r"'[\t\n\x0B\f\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+',"
    r" ' ', 'g'), ' ')"
)

COMPANY_VARIANTS_SQL = f"""
WITH k AS (SELECT company, quantity, {SPELLING_KEY_SQL.format("company")} AS company_key FROM deals WHERE company IS NOT NULL)
SELECT company_key, count(DISTINCT company) AS spellings, count(*) AS deals, CAST(sum(quantity) AS BIGINT) AS units
FROM k GROUP BY company_key HAVING count(DISTINCT company) >= 2
"""
