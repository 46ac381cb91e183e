"""A profile of every declared column, to set declarations by what the data hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callboard.sources.tables import Tables


def column_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per row and column: column_name, its value as text, and as a number
    if it is one (-0.0 as 0.0)."""
    entries = []
    for name in columns:
        value, number = F.col(name), F.lit(None).cast("double")
        if isinstance(df.schema[name].dataType, T.NumericType):
            value = F.when(value == 0, F.lit(0).cast(df.schema[name].dataType)).otherwise(value)
            number = value.cast("double")
        entries.append(F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value"), number.alias("number")))
    return df.select(F.inline(F.array(*entries)))


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Measures of each column that holds a row: rows, nulls, distinct_values, range of
    numbers, lengths of texts, and the commonest value with its rows.

    Equal values are counted together first, so the second grouping, by column,
    sees each value once and reduces it before the shuffle.
    """
    counted = column_values(df, columns).groupBy("column_name", "value").agg(
        F.count("*").alias("n"), F.first("number").alias("number")
    )
    known, text = F.col("value").isNotNull(), F.col("number").isNull()
    length = F.when(text, F.length("value"))
    return counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        F.max_by("value", F.when(known, F.col("n"))).alias("top_value"),
        F.max(F.when(known, F.col("n"))).alias("top_rows"),
    )


def column_profile(tables: dict[str, DataFrame], table_specs: DataFrame) -> DataFrame:
    """One row per declared column of each table; an empty table has columns of 0 rows."""
    declared = table_specs.select("dataset", F.explode("column_names").alias("column_name"))
    found = None
    for name, df in tables.items():
        part = profile_columns(df, df.columns).withColumn("dataset", F.lit(name))
        found = part if found is None else found.unionByName(part)
    counts = ["rows", "nulls", "distinct_values", "top_rows"]
    return declared.join(found, ["dataset", "column_name"], "left").fillna(0, counts).select(
        "dataset", "column_name", "rows", "nulls", "distinct_values", "min_number", "max_number",
        "min_length", "max_length", "top_value", "top_rows",
    )


def column_profile_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return column_profile({name: t[name].select(*s.column_names) for name, s in t.specs().items()}, t.table_specs)
