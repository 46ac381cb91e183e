"""Batch loads of delivered CSV files.

Delivered files arrive as lines in ``csv_landing``.  These jobs parse them
with the declared schema, set malformed lines aside with a reason, audit each
delivery, and merge or append the well-formed lines into the loaded tables:

* deals are merged by deal id, the newest delivery winning;
* call rows are appended, each file applied once even if delivered twice.

Each load writes its result table and its quarantine as separate tables, so a
re-run over the same deliveries reproduces the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.operators.joins import filter_by_keys
from callboard.session import scratch_path
from callboard.sources.landing import (
    first_delivery_only,
    header_matches,
    is_data_line,
    malformed_reason,
    parse_landed,
    quarantine,
    well_formed_lines,
    with_fields,
)
from callboard.sources.tables import TableSpec, Tables

# A delivery landing later than this after the start of its business day
# (00:00 UTC) is late.
LATE_AFTER_HOURS = 48


def parse_landed_rows(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Every data line of ``spec.dataset`` as a typed row (see
    ``callboard.sources.landing.parse_landed``)."""
    return parse_landed(landing, spec)


def late_delivery(hours: int = LATE_AFTER_HOURS):
    """True when landed_at is more than ``hours`` after 00:00 UTC of
    batch_date; computed on epoch values, independent of the session zone."""
    start_micros = F.expr("unix_date(batch_date)").cast("bigint") * F.lit(86_400_000_000)
    return (F.expr("unix_micros(landed_at)") - start_micros) > F.lit(hours * 3_600_000_000)


def landed_file_audit(landing: DataFrame, specs: dict[str, TableSpec], late_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """One row per delivery (file_name, landed_at): header check, data,
    blank and malformed line counts, lateness and repeat delivery.

    One aggregation over the lines gives the per-delivery figures; the
    repeat flag is a window over the (small) delivery rows of each file.
    """
    header_ok = None
    malformed = None
    for name, spec in specs.items():
        is_ds = F.col("dataset") == name
        h = header_matches(list(spec.column_names))
        m = malformed_reason(spec, F.col("__fields")).isNotNull()
        header_ok = F.when(is_ds, h) if header_ok is None else header_ok.when(is_ds, h)
        malformed = F.when(is_ds, m) if malformed is None else malformed.when(is_ds, m)
    data = is_data_line()
    per_delivery = (
        with_fields(landing)
        .groupBy("file_name", "landed_at")
        .agg(
            F.first("dataset").alias("dataset"),
            F.first("batch_date").alias("batch_date"),
            F.coalesce(F.max(F.when(F.col("line_no") == 1, header_ok)), F.lit(False)).alias("header_ok"),
            F.count_if(data).alias("data_lines"),
            F.count_if((F.col("line_no") > 1) & (F.col("line") == "")).alias("blank_lines"),
            F.count_if(data & F.coalesce(malformed, F.lit(False))).alias("malformed_lines"),
        )
    )
    earliest = F.min("landed_at").over(Window.partitionBy("file_name"))
    return per_delivery.select(
        "file_name",
        "landed_at",
        "dataset",
        "batch_date",
        "header_ok",
        "data_lines",
        "blank_lines",
        "malformed_lines",
        late_delivery(late_hours).alias("late"),
        (earliest < F.col("landed_at")).alias("repeat"),
    )


def newest_lines(rows: DataFrame, keys: list[str], value_columns: list[str]) -> DataFrame:
    """Per key, the line with the latest landed_at, then greatest file_name,
    then greatest line_no: a max over a struct that puts those first, which
    aggregates partially before the shuffle."""
    order = F.struct(
        F.col("landed_at").alias("landed_at"),
        F.col("file_name").alias("file_name"),
        F.col("line_no").alias("line_no"),
        *[F.col(c).alias(c) for c in value_columns],
    )
    best = rows.groupBy(*keys).agg(F.max(order).alias("__best"))
    return best.select(*keys, "__best.*")


def winning_deal_lines(landing: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per deal id, the newest well-formed line with its file_name, landed_at and
    line_no, and the ``keep`` columns of its delivery."""
    candidates = parse_landed(landing, spec, well_formed_only=True, keep=list(keep)).where(F.col("id").isNotNull())
    return newest_lines(candidates, ["id"], [*(c for c in spec.column_names if c != "id"), *keep])


def deal_corrections(deals: DataFrame, landing: DataFrame, spec: TableSpec) -> DataFrame:
    """What merging the landed lines changes in existing deals: one row per id,
    column and old value that differs from the new one, both as text, with the line
    that brings the new value.  Columns: id, column_name, old_value, new_value,
    file_name, landed_at, line_no."""
    fields = [c for c in spec.column_names if c != "id"]
    old = deals.select("id", *[F.col(c).cast("string").alias(f"old_{c}") for c in fields])
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"old_{c}").alias("old_value"), F.col(c).cast("string").alias("new_value"))
        for c in fields
    ])
    both = old.join(winning_deal_lines(landing, spec), "id")
    return (
        both.select("id", F.inline(changes), "file_name", "landed_at", "line_no")
        .where("not old_value <=> new_value")
        .distinct()
    )


def upsert_landed_deals(deals: DataFrame, landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge well-formed landed deal lines into deals by id.

    Candidates are well-formed lines with an id; per id the newest line wins
    and replaces every deals row of that id.  Rows of other ids (null ids
    included) stay unchanged.  Merging the same deliveries again gives the
    same table.
    """
    cols = list(spec.column_names)
    winners = winning_deal_lines(landing, spec).select(*cols)
    kept = filter_by_keys(deals, winners.select(F.col("id").alias("__id")), "id", keep=False)
    return kept.select(*cols).unionByName(winners)


def append_landed_call_areas(call_areas: DataFrame, landing: DataFrame, spec: TableSpec) -> DataFrame:
    """call_areas plus the well-formed call lines of the earliest delivery of
    each file; a file delivered again adds nothing."""
    cols = list(spec.column_names)
    first = first_delivery_only(landing.where(F.col("dataset") == spec.dataset))
    new_rows = parse_landed(first, spec, well_formed_only=True).select(*cols)
    return call_areas.select(*cols).unionByName(new_rows)


def latest_landed_call_counts(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Per (id, area as written), the newest well-formed landed call line.
    Columns: id, area, calls_made, calls_successful, landed_at."""
    lines = parse_landed(landing, spec, well_formed_only=True).where(F.col("id").isNotNull())
    latest = newest_lines(lines, ["id", "area"], ["calls_made", "calls_successful"])
    return latest.select("id", "area", "calls_made", "calls_successful", "landed_at")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing ``path``) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def split_landed_lines(tables: Tables, output: str) -> DataFrame:
    """Write the malformed lines of every declared dataset to the quarantine and
    the others to ``well_formed``, for loading; returns the quarantine as written."""
    specs, landing = tables.specs(), tables.csv_landing
    write_table(well_formed_lines(landing, specs), f"{output}/well_formed")
    return write_table(quarantine(landing, specs), f"{output}/quarantine")


def load_landed_deals(spark: SparkSession, tables: Tables, output: str) -> DataFrame:
    """Merge landed deal lines into deals and write the merged table and
    the quarantine of the lines that can't be merged, malformed or without an
    id, below ``output``; returns the merged table as written."""
    specs = tables.specs()
    landing = tables.csv_landing
    write_table(quarantine(landing, {"deals": specs["deals"]}, require_id=True), f"{output}/quarantine")
    merged = upsert_landed_deals(tables.deals, landing, specs["deals"])
    return write_table(merged, f"{output}/deals")


def load_landed_call_areas(spark: SparkSession, tables: Tables, output: str) -> DataFrame:
    """Append landed call lines to call_areas, writing the table and the
    quarantine below ``output``; returns the appended table as written."""
    specs = tables.specs()
    landing = tables.csv_landing
    write_table(quarantine(landing, {"call_areas": specs["call_areas"]}), f"{output}/quarantine")
    appended = append_landed_call_areas(tables.call_areas, landing, specs["call_areas"])
    return write_table(appended, f"{output}/call_areas")


def parse_landed_deals_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return parse_landed_rows(t.csv_landing, t.specs()["deals"])


def parse_landed_call_areas_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return parse_landed_rows(t.csv_landing, t.specs()["call_areas"])


def quarantine_landed_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return split_landed_lines(Tables(spark, base), scratch_path(spark, "quarantine"))


def landed_file_audit_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return landed_file_audit(t.csv_landing, t.specs())


def upsert_landed_deals_job(spark: SparkSession, base: str) -> DataFrame:
    return load_landed_deals(spark, Tables(spark, base), scratch_path(spark, "landed-deals"))


def append_landed_call_areas_job(spark: SparkSession, base: str) -> DataFrame:
    return load_landed_call_areas(spark, Tables(spark, base), scratch_path(spark, "landed-calls"))


def latest_landed_call_counts_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return latest_landed_call_counts(t.csv_landing, t.specs()["call_areas"])


def deal_corrections_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return deal_corrections(t.deals, t.csv_landing, t.specs()["deals"])


def quarantine_summary(landing: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """Malformed landed lines per file, dataset and reason, to send back to
    the sender of each file.  Columns: file_name, dataset, reason, lines,
    deliveries, first_line_no."""
    q = quarantine(landing, specs)
    return q.groupBy("file_name", "dataset", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("landed_at").alias("deliveries"),
        F.min("line_no").alias("first_line_no"),
    )


def caller_activity_trend(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Deal lines and units per caller and business day from the first
    delivery of each landed deal file, with the change in units against the
    caller's previous day with deals.  Columns: caller_id, batch_date, lines,
    units, units_change."""
    first = first_delivery_only(landing.where(F.col("dataset") == spec.dataset))
    lines = parse_landed(first, spec, well_formed_only=True, keep=["batch_date"])
    kept = lines.where(F.col("caller_id").isNotNull())
    daily = kept.groupBy("caller_id", "batch_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    previous = F.lag("units").over(Window.partitionBy("caller_id").orderBy("batch_date"))
    return daily.withColumn("units_change", F.col("units") - previous)


def quarantine_summary_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quarantine_summary(t.csv_landing, t.specs())


def caller_activity_trend_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return caller_activity_trend(t.csv_landing, t.specs()["deals"])


# DuckDB statements of what the landing jobs return, over the tables as
# views.  Fields are the runs of quoted segments or other non-comma text
# between commas; the column layouts are those table_specs declares.
LANDED_FIELDS_SQL = """
SELECT file_name, dataset, batch_date, landed_at, line_no, line,
       list_transform(regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,"])*)', 1),
                      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                THEN substr(f, 2, length(f) - 2) ELSE f END) AS fs
FROM csv_landing
WHERE line_no > 1 AND line <> ''
"""

PARSED_DEALS_SQL = f"""
WITH l AS ({LANDED_FIELDS_SQL})
SELECT file_name, landed_at, line_no, batch_date,
  CASE WHEN regexp_full_match(fs[1], '-?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS id,
  CASE WHEN regexp_full_match(fs[2], '-?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS caller_id,
  NULLIF(fs[3], '') AS company,
  NULLIF(fs[4], '') AS recipient,
  CASE WHEN regexp_full_match(fs[5], '-?[0-9]+') THEN TRY_CAST(fs[5] AS INTEGER) END AS age,
  NULLIF(fs[6], '') AS country,
  NULLIF(fs[7], '') AS product_sold,
  CASE WHEN regexp_full_match(fs[8], '-?[0-9]+') THEN TRY_CAST(fs[8] AS INTEGER) END AS quantity,
  CASE WHEN len(fs) <> 8 THEN 'field_count'
       WHEN (fs[1] <> '' AND NOT coalesce(regexp_full_match(fs[1], '-?[0-9]+') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL, false))
         OR (fs[2] <> '' AND NOT coalesce(regexp_full_match(fs[2], '-?[0-9]+') AND TRY_CAST(fs[2] AS BIGINT) IS NOT NULL, false))
         OR (fs[5] <> '' AND NOT coalesce(regexp_full_match(fs[5], '-?[0-9]+') AND TRY_CAST(fs[5] AS INTEGER) IS NOT NULL, false))
         OR (fs[8] <> '' AND NOT coalesce(regexp_full_match(fs[8], '-?[0-9]+') AND TRY_CAST(fs[8] AS INTEGER) IS NOT NULL, false))
       THEN 'bad_number' END AS reason,
  line
FROM l WHERE dataset = 'deals'
"""

PARSED_CALL_AREAS_SQL = f"""
WITH l AS ({LANDED_FIELDS_SQL})
SELECT file_name, landed_at, line_no, batch_date,
  CASE WHEN regexp_full_match(fs[1], '-?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS id,
  NULLIF(fs[2], '') AS area,
  CASE WHEN regexp_full_match(fs[3], '-?[0-9]+') THEN TRY_CAST(fs[3] AS INTEGER) END AS calls_made,
  CASE WHEN regexp_full_match(fs[4], '-?[0-9]+') THEN TRY_CAST(fs[4] AS INTEGER) END AS calls_successful,
  CASE WHEN len(fs) <> 4 THEN 'field_count'
       WHEN (fs[1] <> '' AND NOT coalesce(regexp_full_match(fs[1], '-?[0-9]+') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL, false))
         OR (fs[3] <> '' AND NOT coalesce(regexp_full_match(fs[3], '-?[0-9]+') AND TRY_CAST(fs[3] AS INTEGER) IS NOT NULL, false))
         OR (fs[4] <> '' AND NOT coalesce(regexp_full_match(fs[4], '-?[0-9]+') AND TRY_CAST(fs[4] AS INTEGER) IS NOT NULL, false))
       THEN 'bad_number' END AS reason,
  line
FROM l WHERE dataset = 'call_areas'
"""

PARSE_LANDED_DEALS_SQL = f"""
SELECT file_name, landed_at, line_no, id, caller_id, company, recipient, age, country, product_sold, quantity
FROM ({PARSED_DEALS_SQL})
"""

PARSE_LANDED_CALL_AREAS_SQL = f"""
SELECT file_name, landed_at, line_no, id, area, calls_made, calls_successful
FROM ({PARSED_CALL_AREAS_SQL})
"""

QUARANTINE_LANDED_ROWS_SQL = f"""
SELECT file_name, 'deals' AS dataset, landed_at, line_no, line, reason FROM ({PARSED_DEALS_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, 'call_areas', landed_at, line_no, line, reason FROM ({PARSED_CALL_AREAS_SQL}) WHERE reason IS NOT NULL
"""

LANDED_FILE_AUDIT_SQL = f"""
WITH q AS ({QUARANTINE_LANDED_ROWS_SQL}),
bad AS (SELECT file_name, landed_at, count(*) AS n FROM q GROUP BY ALL),
d AS (
  SELECT file_name, landed_at, any_value(dataset) AS dataset, any_value(batch_date) AS batch_date,
         coalesce(bool_or(line_no = 1 AND
             (CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END) =
             (CASE dataset WHEN 'deals' THEN 'id,caller_id,company,recipient,age,country,product_sold,quantity'
                                      ELSE 'id,area,calls_made,calls_successful' END)), false) AS header_ok,
         count(*) FILTER (WHERE line_no > 1 AND line <> '') AS data_lines,
         count(*) FILTER (WHERE line_no > 1 AND line = '') AS blank_lines
  FROM csv_landing GROUP BY file_name, landed_at
)
SELECT d.file_name, d.landed_at, d.dataset, d.batch_date, d.header_ok, d.data_lines, d.blank_lines,
       coalesce(bad.n, 0) AS malformed_lines,
       epoch(d.landed_at) - epoch(CAST(d.batch_date AS TIMESTAMP)) > 48 * 3600 AS late,
       d.landed_at > min(d.landed_at) OVER (PARTITION BY d.file_name) AS repeat
FROM d LEFT JOIN bad ON d.file_name = bad.file_name AND d.landed_at = bad.landed_at
"""

UPSERT_LANDED_DEALS_SQL = f"""
WITH c AS (SELECT * FROM ({PARSED_DEALS_SQL}) WHERE reason IS NULL AND id IS NOT NULL),
w AS (
  SELECT id, arg_max(struct_pack(caller_id, company, recipient, age, country, product_sold, quantity),
                     struct_pack(landed_at, file_name, line_no)) AS v
  FROM c GROUP BY id
)
SELECT * FROM deals d WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.id = d.id)
UNION ALL
SELECT id, v.caller_id, v.company, v.recipient, v.age, v.country, v.product_sold, v.quantity FROM w
"""

APPEND_LANDED_CALL_AREAS_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_CALL_AREAS_SQL}) WHERE reason IS NULL),
f AS (SELECT file_name, min(landed_at) AS landed_at FROM csv_landing WHERE dataset = 'call_areas' GROUP BY file_name)
SELECT * FROM call_areas
UNION ALL
SELECT p.id, p.area, p.calls_made, p.calls_successful FROM p JOIN f ON p.file_name = f.file_name AND p.landed_at = f.landed_at
"""

LATEST_LANDED_CALL_COUNTS_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_CALL_AREAS_SQL}) WHERE reason IS NULL AND id IS NOT NULL),
w AS (
  SELECT id, area, arg_max(struct_pack(calls_made, calls_successful, landed_at),
                           struct_pack(landed_at, file_name, line_no)) AS v
  FROM p GROUP BY id, area
)
SELECT id, area, v.calls_made AS calls_made, v.calls_successful AS calls_successful, v.landed_at AS landed_at FROM w
"""

FIRST_DELIVERY_DEALS_SQL = f"""
SELECT p.* FROM ({PARSED_DEALS_SQL}) p
JOIN (SELECT file_name, min(landed_at) AS landed_at FROM csv_landing WHERE dataset = 'deals' GROUP BY file_name) f
  ON p.file_name = f.file_name AND p.landed_at = f.landed_at
WHERE p.reason IS NULL
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT file_name, dataset, reason, count(*) AS lines, count(DISTINCT landed_at) AS deliveries,
       min(line_no) AS first_line_no
FROM ({QUARANTINE_LANDED_ROWS_SQL}) GROUP BY file_name, dataset, reason
"""

CALLER_ACTIVITY_TREND_SQL = f"""
WITH daily AS (
  SELECT caller_id, batch_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units
  FROM ({FIRST_DELIVERY_DEALS_SQL}) WHERE caller_id IS NOT NULL GROUP BY caller_id, batch_date
)
SELECT caller_id, batch_date, lines, units,
       units - lag(units) OVER (PARTITION BY caller_id ORDER BY batch_date) AS units_change
FROM daily
"""

WINNING_DEAL_LINES_SQL = f"""
SELECT * FROM ({PARSED_DEALS_SQL}) WHERE reason IS NULL AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
"""

_CORRECTED = ("caller_id", "company", "recipient", "age", "country", "product_sold", "quantity")
DEAL_CORRECTIONS_SQL = f"""
WITH w AS ({WINNING_DEAL_LINES_SQL})
""" + " UNION ALL ".join(
    f"""
SELECT DISTINCT d.id, '{c}' AS column_name, CAST(d.{c} AS VARCHAR) AS old_value, CAST(w.{c} AS VARCHAR) AS new_value,
       file_name, landed_at, line_no
FROM deals d JOIN w ON d.id = w.id WHERE d.{c} IS DISTINCT FROM w.{c}
"""
    for c in _CORRECTED
)
