"""Removing text that repeats earlier text, window by window.

A window of ``length`` symbols (bytes or words) of one document is a repeat if
the same symbols also start earlier: in a document with a smaller id, or
earlier in the same one.  The steps:

1. Each input split cuts its documents into runs of windows that share an
   anchor (see ``anchors``).  Of runs with equal hashes within the split the first
   moves on, and also the second if the index has to confirm it; the others are
   repeats.
2. Runs meet by anchor, where the same goes for all splits.  If an anchor has
   several runs left, their symbols need comparing, because different ones may
   still share windows.
3. Those symbols are fetched from the documents, and an index over each shard
   of them finds the shared windows.
4. Each document drops what its repeated windows cover.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.anchors import BLOCK, runs, word_hashes
from callboard.session import scratch_path

# Runs that a split holds while it looks for equal ones.
SPLIT_RUNS = 1 << 21

_RUNS = "route bigint, anchor bigint, content bigint, doc_id bigint, start bigint, windows int"
_RUN_NAMES = ["route", "anchor", "content", "doc_id", "start", "windows"]
_FOUND = "compare boolean, anchor bigint, doc_id bigint, start bigint, windows int"


class Repeats(NamedTuple):
    """What counts as a repeat and how a shard finds shared windows.

    ``shared`` gets the symbols of several pieces laid end to end, where each
    piece starts, and the places of all windows; it returns, for each window,
    the first place with equal symbols.  With ``confirm`` it also gets the first two
    of all runs with equal hashes.
    """

    words: bool
    length: int
    gram: int
    shard: int  # symbols that are indexed together, more if one anchor has more
    shared: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    confirm: bool


def symbols(text: bytes, words: bool) -> np.ndarray:
    if words:
        return word_hashes(text)[0]
    return np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)


def _blocks(batches: Iterator[pa.RecordBatch], how: Repeats) -> Iterator[np.ndarray]:
    """Runs of all documents as columns anchor, content, doc_id, start, windows."""
    parts: list[np.ndarray] = []
    ids: list[int] = []
    firsts: list[int] = []
    size = 0

    def flush() -> np.ndarray:
        ends = np.cumsum([len(p) for p in parts])
        anchor, content, start, windows = runs(np.concatenate(parts), ends, how.length, how.gram)
        which = np.searchsorted(ends, start, side="right")
        offset = np.array(firsts) - np.concatenate(([0], ends[:-1]))
        return np.stack([anchor, content, np.array(ids)[which], start + offset[which], windows])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            if doc_id is None or text is None or len(text) < how.length:
                continue
            whole = symbols(text, how.words)
            for first in range(0, max(1, len(whole) - how.length + 1), BLOCK):
                parts.append(whole[first : first + BLOCK + how.length - 1])
                ids.append(doc_id)
                firsts.append(first)
                size += len(parts[-1])
                if size >= BLOCK // 2:
                    yield flush()
                    parts, ids, firsts, size = [], [], [], 0
    if parts:
        yield flush()


def _sift(found: np.ndarray, confirm: bool) -> tuple[np.ndarray, np.ndarray]:
    """Of runs that may be equal, those that stand for their set, and the others
    that come strictly after the first of their set, as stretches of windows.

    The first of each set stands for it, and with ``confirm`` the second, too.
    """
    found = found[:, np.lexsort((found[3], found[2], found[1], found[0]))]
    new = np.ones(found.shape[1], bool)
    new[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    again = (found[2:4] != found[2:4, first]).any(axis=0)
    if confirm:
        second = again & ~np.concatenate(([False], again[:-1]))
        new, again = new | second, again & ~second
    return found[:, new], _joined(found[2:, again])


def _joined(found: np.ndarray) -> np.ndarray:
    """Adjoining stretches of windows as one: columns doc_id, start, windows."""
    found = found[:, np.lexsort((found[1], found[0]))]
    if not found.shape[1]:
        return found
    new = np.ones(found.shape[1], bool)
    new[1:] = (found[0, 1:] != found[0, :-1]) | (found[1, 1:] != found[1, :-1] + found[2, :-1])
    at = np.flatnonzero(new)
    return np.stack([found[0, at], found[1, at], np.add.reduceat(found[2], at)])


def _split_runs(how: Repeats):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            kept, repeats = _sift(np.concatenate(held, axis=1), how.confirm)
            none = pa.nulls(repeats.shape[1], pa.int64())
            yield _batch([pa.array(repeats[0] * 31 + repeats[1]), none, none, *repeats], _RUN_NAMES)
            yield _batch([kept[0], *kept], _RUN_NAMES)

        held, size = [], 0
        for block in _blocks(batches, how):
            held.append(block)
            size += block.shape[1]
            if size >= SPLIT_RUNS:
                yield from rows(held)
                held, size = [], 0
        if held:
            yield from rows(held)

    return run


def _batch(columns: list, names: list[str]) -> pa.RecordBatch:
    arrays = [pa.array(c) if isinstance(c, np.ndarray) else c for c in columns]
    return pa.RecordBatch.from_arrays([*arrays[:-1], arrays[-1].cast(pa.int32())], names=names)


def _meet(how: Repeats):
    names = ["compare", "anchor", "doc_id", "start", "windows"]

    def rows(compare: bool, columns: list) -> pa.RecordBatch:
        return _batch([pa.array(np.full(len(columns[-1]), compare)), *columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            table = [batch.column(n) for n in _RUN_NAMES[1:]]
            settled = batch.filter(table[0].is_null())
            if settled.num_rows:
                yield rows(False, [settled.column(n) for n in names[1:]])
            runs_ = batch.filter(table[0].is_valid())
            held.append(np.stack([runs_.column(n).to_numpy().astype(np.int64) for n in _RUN_NAMES[1:]]))
        if not held:
            return
        kept, repeats = _sift(np.concatenate(held, axis=1), how.confirm)
        yield rows(False, [pa.nulls(repeats.shape[1], pa.int64()), *repeats])
        _, which, count = np.unique(kept[0], return_inverse=True, return_counts=True)
        unclear = kept[:, count[which] > 1]
        yield rows(True, [unclear[0], *unclear[2:]])

    return run


def _fetch(how: Repeats):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                out: list[tuple] = []
                for doc_id, text, wanted in zip(part.column(0).to_pylist(), part.column(1), part.column(2)):
                    text = text.as_py()
                    whole = symbols(text, True) if how.words else text
                    for run in wanted.as_py():
                        start, end = run["start"], run["start"] + run["windows"] + how.length - 1
                        piece = whole[start:end].tobytes() if how.words else whole[start:end]
                        out.append((run["anchor"], doc_id, start, piece))
                columns = list(zip(*out)) or [()] * 4
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "doc_id", "start", "piece"]
                )

    return run


def _shards(batches: Iterator[pa.RecordBatch], how: Repeats) -> Iterator[pa.Table]:
    """Pieces sorted by anchor, cut between anchors into shards."""
    held, size, last = [], 0, None
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        cuts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(), len(anchors)]
        lengths = np.concatenate(([0], np.cumsum(pc.binary_length(batch.column("piece")).to_numpy())))
        begin = 0
        for start, end in zip(cuts, cuts[1:]):
            if size + lengths[start] - lengths[begin] >= how.shard * (8 if how.words else 1) and anchors[start] != last:
                held.append(batch.slice(begin, start - begin))
                yield pa.Table.from_batches(held)
                held, size, begin = [], 0, start
            last = anchors[start]
        held.append(batch.slice(begin))
        size += lengths[-1] - lengths[begin]
    if held:
        yield pa.Table.from_batches(held)


def _compare(how: Repeats):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, how):
            doc_id, start = (shard.column(n).to_numpy() for n in ("doc_id", "start"))
            order = np.lexsort((start, doc_id))
            doc_id, start = doc_id[order], start[order]
            pieces = shard.column("piece").to_pylist()
            pieces = [np.frombuffer(pieces[i], np.uint64 if how.words else np.uint8) for i in order.tolist()]
            sizes = np.array([len(p) for p in pieces])
            begin = np.cumsum(sizes) - sizes
            windows = sizes - how.length + 1
            which = np.repeat(np.arange(len(pieces)), windows)
            inside = np.arange(len(which)) - np.repeat(np.cumsum(windows) - windows, windows)
            places = begin[which] + inside
            first = how.shared(np.concatenate(pieces), begin, places)
            origin = np.searchsorted(begin, first, side="right") - 1
            own = np.stack([doc_id[which], start[which] + inside])
            earlier = (own != np.stack([doc_id[origin], start[origin] + first - begin[origin]])).any(axis=0)
            found = own[:, earlier]
            yield _batch(list(_joined(np.stack([*found, np.ones_like(found[0])]))), ["doc_id", "start", "windows"])

    return run


def repeated_windows(docs: DataFrame, how: Repeats) -> DataFrame:
    """``doc_id``, ``text`` (bytes) and ``repeats``: stretches of repeated windows
    (``start`` in symbols and number of ``windows``), null if there are none.

    Ids should be unique.  Rows that are equal in id and text count as one
    document; a row without an id is left whole and repeats nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    met = texts.mapInArrow(_split_runs(how), _RUNS).repartition("route").mapInArrow(_meet(how), _FOUND)
    path = scratch_path(spark, "repeated-runs")
    met.write.parquet(path)
    found = spark.read.parquet(path)

    unclear = found.where("compare").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("wanted"))
    pieces = (
        texts.join(unclear.hint("shuffle_merge"), "doc_id")
        .mapInArrow(_fetch(how), "anchor bigint, doc_id bigint, start bigint, piece binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    shared = pieces.mapInArrow(_compare(how), "doc_id bigint, start bigint, windows int")
    repeats = (
        found.where("not compare").select("doc_id", "start", "windows").union(shared)
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))
    )
    return texts.join(repeats.hint("shuffle_merge"), "doc_id", "left")


def covered(repeats: list[dict] | None, size: int, length: int) -> np.ndarray:
    """Which of a document's ``size`` symbols its repeated windows cover."""
    change = np.zeros(size + 1, np.int64)
    for stretch in repeats or ():
        change[stretch["start"]] += 1
        change[stretch["start"] + stretch["windows"] + length - 1] -= 1
    return np.cumsum(change[:-1]) > 0
