"""Removing repeated word sequences with an FM-index per shard.

Shards of text in which repeats are possible are indexed.  The documents stream
through backward search over the index's wavelet tree, which gives matching
statistics: how far back the text before each word also occurs elsewhere, up to the
length of a window.  A match that long gives the interval of all its places, the
first of which stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from callboard.llm.fm_index import FMIndex
from callboard.llm.repeats import Repeats, covered, repeated_windows
from callboard.sources.tables import read_table

MIN_WORDS = 20


def shared_windows(words: np.ndarray, begin: np.ndarray, places: np.ndarray, length: int = MIN_WORDS) -> np.ndarray:
    """For each window of ``words`` at ``places``, the first place with equal words."""
    _, symbols = np.unique(words, return_inverse=True)
    index = FMIndex(symbols)
    matched, low, high = index.matching_statistics(symbols, places + length, length)
    repeated = matched == length
    first = places.copy()
    if not repeated.any():
        return first
    found, at, which = np.unique(low[repeated], return_index=True, return_inverse=True)
    bounds = np.stack([found, high[repeated][at]], axis=1).ravel()
    # Matches may also run from one piece into the next; those don't count.
    inside = np.full(len(words) + 1, len(words))
    inside[places] = places
    first[repeated] = np.minimum.reduceat(np.append(inside[index.order], len(words)), bounds)[::2][which]
    return first


WORD_REPEATS = Repeats(words=True, length=MIN_WORDS, gram=8, shard=1 << 18, shared=shared_windows, confirm=True)


def without_repeated_words(docs: DataFrame) -> DataFrame:
    """Every document without the words that repeat earlier text.

    A word, a stretch without ASCII white space, goes if it lies in a sequence of
    MIN_WORDS words that also starts earlier: in a document with a smaller id, or
    earlier in the same one.  Sequences never cross documents and are judged on
    the input.  Columns: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by single spaces.  A null text has no words, and
    other columns of the input are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows = []
                for text, repeats in zip(part.column("text"), part.column("repeats")):
                    words = (text.as_py() or b"").split()
                    kept = words
                    if repeats.is_valid:
                        gone = covered(repeats.as_py(), len(words), MIN_WORDS)
                        kept = [word for word, away in zip(words, gone.tolist()) if not away]
                    rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *columns], names=["doc_id", "n_words", "n_removed", "kept"]
                )

    return repeated_windows(docs, WORD_REPEATS).mapInArrow(
        run, "doc_id bigint, n_words bigint, n_removed bigint, kept binary"
    )


def repeated_words_job(spark: SparkSession, base: str) -> DataFrame:
    """What stays of each text of the ``documents`` table, as a SHA-256."""
    return without_repeated_words(read_table(spark, base, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) as kept_sha256"
    )
