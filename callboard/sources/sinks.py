"""CSV sink: one file with a header row, replacing the folder's content.

On storage mounted as a folder, many tasks write the file and read it back, a
block each.  Elsewhere (an object store, HDFS) a file has one writer: there
``repartition(1)`` adds a shuffle into a single writer task instead of
``coalesce(1)``, which would pull the whole last stage into one task.  Text is
written exactly: outer spaces are kept, quotes are escaped by doubling, and an
empty string is written quoted so it reads back as '' while a null reads back
as null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callboard.sources.blocks import BLOCK_BYTES, is_mounted, join_parts, mounted_files, read_records

# Writer and reader options that make a CSV round trip lossless for text.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
}
# A quoted empty field reads as this marker and is turned back into '' (an
# unquoted empty field is null); a stored text equal to the marker is not
# expected.
EMPTY_TEXT_MARKER = "\u0000callboard-empty\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_TEXT_MARKER,
    "multiLine": "true",
    "mode": "PERMISSIVE",
}


def write_single_csv(df: DataFrame, path: str, sort_by: list | None = None, block_bytes: int = BLOCK_BYTES) -> None:
    """Overwrite ``path`` with one CSV part file that has a header row.

    ``sort_by`` orders the rows inside the file (for ranked reports).
    """
    spark = df.sparkSession
    if not is_mounted(spark, path):
        one = df.repartition(1)
        if sort_by:
            one = one.sortWithinPartitions(*sort_by)
        write_csv_parts(one, path)
        return
    # The folder is marked as finished only when it holds the one file.
    unmarked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ordered = df.orderBy(*sort_by) if sort_by else df
    ordered.write.mode("overwrite").options(**CSV_WRITE_OPTIONS, **unmarked).csv(path)
    parts = mounted_files(spark.read.text(path))
    join_parts(spark, parts, block_bytes)
    open(f"{os.path.dirname(parts[0])}/_SUCCESS", "w").close()


def write_csv_parts(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files that each have a header row, written by as
    many tasks as the table is read by."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read a folder written by ``write_single_csv`` with a known schema."""
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    files = mounted_files(df)
    if sum(map(os.path.getsize, files)) > block_bytes:
        # Spark reads a CSV file whose text may hold line breaks in one task.
        fields = F.from_csv("record", df.schema.toDDL(), {**CSV_READ_OPTIONS, "lineSep": "\n"})
        df = read_records(spark, files, block_bytes).select(fields.alias("fields")).select("fields.*")
    restored = [
        F.when(F.col(f.name) == F.lit(EMPTY_TEXT_MARKER), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*restored)
