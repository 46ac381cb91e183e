"""Removing repeated byte strings with suffix arrays.

Shards of text in which repeats are possible are suffix-sorted; windows with
equal bytes then lie next to each other, and all but the first are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from callboard.llm.repeats import Repeats, covered, repeated_windows
from callboard.llm.suffix_array import suffix_order
from callboard.sources.tables import read_table

MIN_BYTES = 100


def shared_windows(text: np.ndarray, begin: np.ndarray, places: np.ndarray, length: int = MIN_BYTES) -> np.ndarray:
    """For each window of ``text`` at ``places``, the first place with equal bytes."""
    wanted = np.zeros(len(text), bool)
    wanted[places] = True
    order = suffix_order(text)
    order = order[wanted[order]]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), 1 << 14):
        here = order[at : at + (1 << 14)]
        new[at : at + len(here)] = (windows[here] != windows[order[at - 1 : at - 1 + len(here)]]).any(axis=1)
    starts = np.flatnonzero(new)
    first = np.empty(len(text), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(order, starts), np.diff(np.append(starts, len(order))))
    return first[places]


BYTE_REPEATS = Repeats(words=False, length=MIN_BYTES, gram=32, shard=1 << 15, shared=shared_windows, confirm=False)


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that repeat earlier text.

    A byte goes if it lies in a string of MIN_BYTES bytes that also starts
    earlier: in a document with a smaller id, or earlier in the same one.
    Strings never cross documents and are judged on the input.  Columns:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken stretches removed)
    and ``kept``, the remaining bytes, which may cut a UTF-8 character.  A null
    text counts as empty, and other columns of the input are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows = []
                for text, repeats in zip(part.column("text"), part.column("repeats")):
                    text = text.as_py() or b""
                    gone, spans = np.zeros(0, bool), 0
                    if repeats.is_valid:
                        gone = covered(repeats.as_py(), len(text), MIN_BYTES)
                        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    rows.append((len(text), int(gone.sum()), spans, kept if spans else text))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                )

    return repeated_windows(docs, BYTE_REPEATS).mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def repeated_bytes_job(spark: SparkSession, base: str) -> DataFrame:
    """What stays of each text of the ``documents`` table, as a SHA-256."""
    return without_repeated_bytes(read_table(spark, base, "documents")).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) as kept_sha256"
    )
