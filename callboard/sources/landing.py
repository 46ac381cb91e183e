"""Parsing of delivered CSV files that arrive as lines.

``csv_landing`` holds one row per line of each delivered file: the file name,
the dataset it feeds, its business day, when that delivery landed, the line
number and the text.  Line 1 is a header; every later non-empty line is a data
line.  Fields are split at commas outside double quotes, a quoted field loses
its quotes, and fields bind by position to the dataset's declared columns.

Everything here is column expressions over the line table, so parsing runs
inside Spark's generated code, one pass, in parallel over all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.numbers import INTEGER_TEXT_PATTERN, parse_integer
from callboard.sources.tables import INTEGER_TYPE_NAMES, TableSpec

# A comma followed by an even number of double quotes up to the end of the
# line lies outside quotes.  The possessive quantifiers never backtrack, so a
# line may hold any number of quotes.
FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
BYTE_ORDER_MARK = "\ufeff"
DECIMAL_TEXT_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"

LINE_KEY = ["file_name", "landed_at", "line_no"]


def fields_of(line="line") -> Column:
    """The fields of a CSV line, quotes removed; an empty field is ''."""
    c = F.col(line) if isinstance(line, str) else line
    raw = F.split(c, FIELD_SEPARATOR, -1)
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            f.substr(F.lit(2), F.length(f) - 2),
        ).otherwise(f),
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """``lines`` plus their split fields as column ``__fields``.

    The fields come out of a generator (exactly one output row per line), so
    a filter on anything derived from them is not pushed beneath it with the
    split inlined once per reference: the regular-expression split runs once
    per line.
    """
    return lines.select("*", F.explode(F.array(fields_of("line"))).alias("__fields"))


def is_data_line() -> Column:
    """A data line: after the header and not empty."""
    return (F.col("line_no") > 1) & (F.col("line") != "")


def typed_field(text: Column, type_name: str) -> Column:
    """A delivered field in its declared type; empty or unparsable is null."""
    value = F.nullif(text, F.lit(""))
    if type_name in INTEGER_TYPE_NAMES:
        return parse_integer(value, type_name)
    if type_name == "double":
        return F.when(value.rlike(DECIMAL_TEXT_PATTERN), value.try_cast("double"))
    return value


def bound_columns(spec: TableSpec, fields: Column) -> list[Column]:
    """One typed column per declared column, bound by position."""
    return [
        typed_field(F.get(fields, i), t).alias(n)
        for i, (n, t) in enumerate(zip(spec.column_names, spec.column_types))
    ]


def malformed_reason(spec: TableSpec, fields: Column) -> Column:
    """'field_count', 'bad_number' or null for a data line of ``spec``."""
    count_bad = F.size(fields) != F.lit(len(spec.column_names))
    number_bad = F.lit(False)
    for i, (n, t) in enumerate(zip(spec.column_names, spec.column_types)):
        if t not in INTEGER_TYPE_NAMES:
            continue
        text = F.get(fields, i)
        ok = text.rlike(INTEGER_TEXT_PATTERN) & parse_integer(text, t).isNotNull()
        number_bad = number_bad | ((text != "") & ~ok)
    return F.when(count_bad, F.lit("field_count")).when(number_bad, F.lit("bad_number"))


def landed_lines(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Data lines of one dataset with their fields and malformed reason."""
    lines = with_fields(landing.where((F.col("dataset") == F.lit(spec.dataset)) & is_data_line()))
    return lines.withColumn("__reason", malformed_reason(spec, F.col("__fields")))


def parse_landed(
    landing: DataFrame, spec: TableSpec, well_formed_only: bool = False, keep: list[str] = ()
) -> DataFrame:
    """Typed rows, one per data line per delivery, keyed by file_name,
    landed_at and line_no (plus the ``keep`` columns of the line table).
    Unparsable numbers are null and the row is kept, unless
    ``well_formed_only`` drops the lines quarantine sets aside."""
    lines = landed_lines(landing, spec)
    if well_formed_only:
        lines = lines.where(F.col("__reason").isNull())
    return lines.select(*LINE_KEY, *keep, *bound_columns(spec, F.col("__fields")))


def judged_lines(landing: DataFrame, specs: dict[str, TableSpec], require_id: bool = False) -> DataFrame:
    """Every data line of every declared dataset, text unchanged, with the
    ``reason`` why it is malformed, null if it is not.  With ``require_id`` a
    well-formed line whose id is empty has the reason 'missing_id'."""
    data = with_fields(landing.where(is_data_line() & F.col("dataset").isin(list(specs))))
    reason = None
    for name, spec in specs.items():
        branch = malformed_reason(spec, F.col("__fields"))
        if require_id:
            no_id = F.get(F.col("__fields"), list(spec.column_names).index("id")) == ""
            branch = F.coalesce(branch, F.when(no_id, F.lit("missing_id")))
        reason = (F.when(F.col("dataset") == name, branch)) if reason is None else reason.when(
            F.col("dataset") == name, branch
        )
    return data.withColumn("reason", reason).drop("__fields")


def quarantine(landing: DataFrame, specs: dict[str, TableSpec], require_id: bool = False) -> DataFrame:
    """Every malformed data line of every declared dataset with the reason (see
    ``judged_lines``).  Columns: file_name, dataset, landed_at, line_no, line,
    reason."""
    return judged_lines(landing, specs, require_id).where(F.col("reason").isNotNull()).select(
        "file_name", "dataset", "landed_at", "line_no", "line", "reason"
    )


def well_formed_lines(landing: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """The data lines that quarantine lets through, for loading."""
    return judged_lines(landing, specs).where(F.col("reason").isNull()).select(landing.columns)


def first_deliveries(landing: DataFrame) -> DataFrame:
    """(file_name, landed_at) of the earliest delivery of each file."""
    return landing.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))


def first_delivery_only(landing: DataFrame) -> DataFrame:
    """The lines of the earliest delivery of each file."""
    return landing.join(first_deliveries(landing), ["file_name", "landed_at"], "left_semi")


def header_matches(spec_columns: list[str]) -> Column:
    """Line 1, after removing one leading byte-order mark, names the
    declared columns in order."""
    line = F.col("line")
    stripped = F.when(line.startswith(BYTE_ORDER_MARK), F.expr("substring(line, 2)")).otherwise(line)
    return stripped == F.lit(",".join(spec_columns))
