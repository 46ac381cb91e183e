"""Exact deduplication of whole texts.

Every input split first reduces its own copies to one row per distinct text, in a
trie like those of the owners, so a text that makes up a third of the corpus reaches its owner once per split.
The remaining texts are shuffled by length and content hash.  Their owners
insert the full byte strings into compressed radix tries, whose terminal nodes
give the smallest document id and the number of copies, and each split's
documents then look up what the owner found for their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.llm.batches import record_batches
from callboard.llm.patricia import Copies, PatriciaTrie
from callboard.llm.row_ids import ROW_ID, with_row_ids
from callboard.sources.tables import read_table

# What one task holds of distinct texts before it hands them on or spills them.
SPLIT_BYTES = 64 << 20
TRIE_BYTES = 256 << 20

# One row per document (is_text false), and one per distinct text of a split.
_SPLIT_SCHEMA = pa.schema([
    ("is_text", pa.bool_()), ("split", pa.int64()), ("digest", pa.binary()), ("route", pa.int64()),
    ("doc_id", pa.int64()), ("copies", pa.int64()), ("text", pa.binary()),
])
_SPLIT_DDL = (
    "is_text boolean, split bigint, digest binary, route bigint, doc_id bigint, copies bigint, text binary"
)
_OWNED_SCHEMA = pa.schema([
    ("is_text", pa.bool_()), ("split", pa.int64()), ("digest", pa.binary()),
    ("doc_id", pa.int64()), ("copies", pa.int64()),
])
_OWNED_DDL = "is_text boolean, split bigint, digest binary, doc_id bigint, copies bigint"

_TO_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def single_spaced(text: bytes) -> bytes:
    """The text with each run of white space replaced by one space."""
    text = text.translate(_TO_SPACES)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _reduce_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split = TaskContext.get().partitionId()

    def texts(trie: PatriciaTrie) -> Iterator[tuple]:
        for text, found in trie.strings():
            route = int.from_bytes(found.digest[:8], "little", signed=True) ^ len(text)
            yield True, split, found.digest, route, found.smallest, found.count, text

    def rows() -> Iterator[tuple]:
        trie = PatriciaTrie()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                normal = single_spaced(text.as_py() or b"")
                digest = hashlib.sha256(normal).digest()
                trie.add(normal, Copies(doc_id, 1, digest, []))
                yield False, split, digest, hash(doc_id), doc_id, None, None
                if trie.held > SPLIT_BYTES:
                    yield from texts(trie)
                    trie = PatriciaTrie()
        yield from texts(trie)

    return record_batches(rows(), _SPLIT_SCHEMA)


def _find_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie(TRIE_BYTES)
    for batch in batches:
        is_text = batch.column("is_text")
        yield batch.filter(pc.invert(is_text)).select(_OWNED_SCHEMA.names)
        texts = batch.filter(is_text)
        names = ("text", "doc_id", "copies", "digest", "split")
        for text, smallest, copies, digest, split in zip(*(texts.column(n).to_pylist() for n in names)):
            trie.add(text, Copies(smallest, copies, digest, [split]))

    rows = (
        (True, split, found.digest, found.smallest, found.count) for found in trie.groups() for split in found.places
    )
    yield from record_batches(rows, _OWNED_SCHEMA)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal when they are identical after replacing each run of white
    space by one space; a null text counts as empty.  Columns: ``doc_id``,
    ``keep_id`` (the smallest id among the equal texts), ``group_size``,
    ``kept`` and ``text_sha256`` of the single-spaced text.  Other columns of
    the input are ignored.  Null ids count in ``group_size`` but never own a
    text unless no copy has an id, in which case all such copies are kept; so
    are rows that repeat the smallest id.
    """
    split = docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("binary"))
    reduced = split.mapInArrow(_reduce_split, _SPLIT_DDL)
    owned = reduced.repartition("route").mapInArrow(_find_owners, _OWNED_DDL)
    same_text = Window.partitionBy("split", "digest")
    owner = lambda column: F.max(F.when(F.col("is_text"), F.col(column))).over(same_text)
    return (
        owned.withColumn("keep_id", owner("doc_id"))
        .withColumn("group_size", owner("copies"))
        .where(~F.col("is_text"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def without_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; one without an id stays if no
    copy has one, and then only one of them."""
    rows = with_row_ids(docs, id_column)
    kept = exact_duplicates(rows, ROW_ID, text_column).where("kept")
    return rows.join(kept.select(F.col("doc_id").alias(ROW_ID)), ROW_ID, "left_semi").select(docs.columns)


def exact_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Exact copies among the ``documents`` table."""
    return exact_duplicates(read_table(spark, base, "documents"))
