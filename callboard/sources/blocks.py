"""One large CSV file written and read by many tasks, a block of bytes each.

This needs storage that is mounted as a folder (``file:`` paths), where a task can
open a file at any place.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bytes that one task writes or reads.
BLOCK_BYTES = 32 << 20
# A record: anything up to a line break outside quotes.  A quote inside a quoted
# field is doubled, which reads as two quoted stretches side by side.
_RECORD = re.compile(rb'(?:[^"\n]+|"[^"]*")+')
_RECORDS_PER_BATCH = 10_000


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies in a folder that tasks can open."""
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    return (urlparse(path).scheme or urlparse(default).scheme) == "file"


def mounted_files(df: DataFrame) -> list[str]:
    """The files that ``df`` reads, in the order in which their tasks wrote them; none
    if they lie in storage that only Spark reaches."""
    files = df.inputFiles()
    if not all(f.startswith("file:") for f in files):
        return []
    return sorted((unquote(urlparse(f).path) for f in files), key=lambda f: (len(f), f))


def join_parts(spark: SparkSession, parts: list[str], block_bytes: int = BLOCK_BYTES) -> None:
    """Turn CSV parts just written to one folder, each with the same header, into one file.

    Each task fills one block of the new file, at its own place, so a task that runs
    again writes the same bytes.  The file takes the first part's name once it is whole.
    """
    if len(parts) < 2:
        return
    folder, name = os.path.split(parts[0])
    whole = f"{folder}/_{name}"
    blocks = list(enumerate(_blocks(parts, _header_bytes(parts[0]), block_bytes)))

    def fill(block: tuple) -> None:
        number, pieces = block
        with open(whole, "r+b") as out:
            out.seek(number * block_bytes)
            for part, start, size in pieces:
                with open(part, "rb") as source:
                    source.seek(start)
                    out.write(source.read(size))

    open(whole, "xb").close()
    spark.sparkContext.parallelize(blocks, len(blocks)).foreach(fill)
    for part in parts:
        checksum = f"{folder}/.{os.path.basename(part)}.crc"
        if os.path.exists(checksum):
            os.remove(checksum)
        os.remove(part)
    os.rename(whole, parts[0])


def _header_bytes(part: str) -> int:
    header = b""
    with open(part, "rb") as source:
        for line in source:
            header += line
            if header.count(b'"') % 2 == 0:
                break
    return len(header)


def _blocks(parts: list[str], header: int, block_bytes: int) -> Iterator[list[tuple[str, int, int]]]:
    """The pieces (part, start, size) of each block: the first part whole, the others
    without their header."""
    pieces, room = [], block_bytes
    for i, part in enumerate(parts):
        start, end = header if i else 0, os.path.getsize(part)
        while start < end:
            size = min(room, end - start)
            pieces.append((part, start, size))
            start, room = start + size, room - size
            if not room:
                yield pieces
                pieces, room = [], block_bytes
    if pieces:
        yield pieces


def read_records(spark: SparkSession, files: list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The records of CSV files as text, one row each, without the header.

    Text may hold line breaks, so whether a block begins inside quotes depends on all
    quotes before it: they are counted per block first.
    """
    sizes = [os.path.getsize(f) for f in files]
    tasks = sum(-(-size // block_bytes) for size in sizes)
    counted = pa.schema({"path": pa.string(), "start": pa.int64(), "quotes": pa.int64()})

    def count_quotes(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                with open(_local(row["path"]), "rb") as source:
                    source.seek(row["start"])
                    row["quotes"] = source.read(block_bytes).count(b'"')
            yield pa.RecordBatch.from_pylist(rows, counted)

    def records(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = _records_after(_local(row["path"]), row["start"], row["quoted"], block_bytes)
                while some := list(islice(found, _RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_arrays([pa.array(some, pa.string())], ["record"])

    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(block_bytes).cast("bigint")))
    return (
        spark.read.format("binaryFile")
        .load([f"file://{f}" for f in files])
        .where("length > 0")
        .select("path", starts.alias("start"))
        .repartition(tasks)
        .mapInArrow(count_quotes, "path string, start bigint, quotes bigint")
        .select("path", "start", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("quoted"))
        .repartition(tasks)
        .mapInArrow(records, "record string")
    )


def _local(path: str) -> str:
    return path.removeprefix("file:").removeprefix("//")


def _records_after(file: str, start: int, quoted: bool, block_bytes: int) -> Iterator[bytes]:
    """The records that follow a line break of this block; the last one may go on behind it."""
    with open(file, "rb") as source:
        source.seek(start)
        # With its opening quote put back, the text reads as if it began outside quotes.
        text = [b'"' * quoted + source.read(block_bytes)]
        quotes = text[0].count(b'"')
        for line in source:
            text.append(line)
            quotes += line.count(b'"')
            if quotes % 2 == 0:
                break
    text = b"".join(text)
    first = _RECORD.match(text)
    for record in _RECORD.finditer(text, first.end() if first else 0):
        yield record.group()
