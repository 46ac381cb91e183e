"""Quality suites over the Parquet tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callboard.operators.quality import cross_table_verdict, table_quality, validation_results
from callboard.sources.tables import Tables

TABLE_QUALITY_SQL = """
WITH v AS (
  SELECT 'staff' AS dataset, 'row_count' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
         abs((SELECT count(*) FROM staff) - (SELECT expected_rows FROM table_specs WHERE dataset = 'staff')) AS violations
  UNION ALL SELECT 'staff', 'not_null', 'id', (SELECT count(*) FROM staff WHERE id IS NULL)
  UNION ALL SELECT 'staff', 'unique', 'id',
         (SELECT count(*) - count(DISTINCT id) - CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END FROM staff)
  UNION ALL SELECT 'staff', 'non_negative', 'id', (SELECT count(*) FROM staff WHERE id < 0)
  UNION ALL SELECT 'staff', 'non_negative', 'sales_amount', (SELECT count(*) FROM staff WHERE sales_amount < 0)
  UNION ALL SELECT 'call_areas', 'row_count', NULL,
         abs((SELECT count(*) FROM call_areas) - (SELECT expected_rows FROM table_specs WHERE dataset = 'call_areas'))
  UNION ALL SELECT 'call_areas', 'not_null', 'id', (SELECT count(*) FROM call_areas WHERE id IS NULL)
  UNION ALL SELECT 'call_areas', 'unique', 'id',
         (SELECT count(*) - count(DISTINCT id) - CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END FROM call_areas)
  UNION ALL SELECT 'call_areas', 'non_negative', 'id', (SELECT count(*) FROM call_areas WHERE id < 0)
  UNION ALL SELECT 'call_areas', 'non_negative', 'calls_made', (SELECT count(*) FROM call_areas WHERE calls_made < 0)
  UNION ALL SELECT 'call_areas', 'non_negative', 'calls_successful', (SELECT count(*) FROM call_areas WHERE calls_successful < 0)
  UNION ALL SELECT 'deals', 'row_count', NULL,
         abs((SELECT count(*) FROM deals) - (SELECT expected_rows FROM table_specs WHERE dataset = 'deals'))
  UNION ALL SELECT 'deals', 'not_null', 'id', (SELECT count(*) FROM deals WHERE id IS NULL)
  UNION ALL SELECT 'deals', 'unique', 'id',
         (SELECT count(*) - count(DISTINCT id) - CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END FROM deals)
  UNION ALL SELECT 'deals', 'non_negative', 'id', (SELECT count(*) FROM deals WHERE id < 0)
  UNION ALL SELECT 'deals', 'non_negative', 'caller_id', (SELECT count(*) FROM deals WHERE caller_id < 0)
  UNION ALL SELECT 'deals', 'non_negative', 'age', (SELECT count(*) FROM deals WHERE age < 0)
  UNION ALL SELECT 'deals', 'non_negative', 'quantity', (SELECT count(*) FROM deals WHERE quantity < 0)
)
SELECT dataset, check_name, column_name, 'warn' AS severity, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed
FROM v
"""

VALIDATION_RESULTS_SQL = """
WITH c AS (SELECT id, count(*) AS n FROM call_areas WHERE id IS NOT NULL GROUP BY id),
p AS (
  SELECT trim(string_split(address, ',')[1], ' ') AS s,
         trim(string_split(address, ',')[2], ' ') AS h,
         trim(string_split(address, ',')[3], ' ') AS z
  FROM staff
),
v AS (
  SELECT 'deals' AS dataset, 'fan_out' AS check_name, 'caller_id' AS column_name,
         (SELECT coalesce(sum(c.n - 1), 0) FROM deals d JOIN c ON d.caller_id = c.id) AS violations
  UNION ALL SELECT 'deals', 'references', 'caller_id',
         (SELECT count(*) FROM deals d LEFT JOIN c ON d.caller_id = c.id WHERE c.id IS NULL)
  UNION ALL SELECT 'call_areas', 'column_order', 'calls_successful',
         (SELECT count(*) FROM call_areas WHERE calls_made < calls_successful)
  UNION ALL SELECT 'staff', 'address_street', 'address',
         (SELECT count(*) FROM p WHERE NOT regexp_full_match(s, '[A-Za-z0-9 ]+'))
  UNION ALL SELECT 'staff', 'address_house_number', 'address',
         (SELECT count(*) FROM p WHERE NOT regexp_full_match(h, '[0-9]+'))
  UNION ALL SELECT 'staff', 'address_postcode', 'address',
         (SELECT count(*) FROM p WHERE NOT regexp_full_match(z, '[0-9]{4} [A-Z]{2}'))
)
SELECT dataset, check_name, column_name, 'error' AS severity, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed
FROM v
"""

CROSS_TABLE_VERDICT_SQL = f"""
WITH r AS ({VALIDATION_RESULTS_SQL})
SELECT bool_and(passed) AS valid, count(*) FILTER (WHERE NOT passed) AS failed_checks FROM r
"""


def _three(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return t.staff, t.call_areas, t.deals


def table_quality_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return table_quality({"staff": t.staff, "call_areas": t.call_areas, "deals": t.deals}, t.specs())


def validation_results_job(spark: SparkSession, base: str) -> DataFrame:
    return validation_results(*_three(Tables(spark, base)))


def cross_table_verdict_job(spark: SparkSession, base: str) -> DataFrame:
    return cross_table_verdict(*_three(Tables(spark, base)))
