"""Hard negatives for contrastive training: rows of another label that score high
against an anchor, yet below its positives.

Scores are exact inner products of whole-number vectors, found by the method of the
Four Russians.  Candidates are kept as bit planes: one byte holds the same bit of eight
dimensions.  For every anchor and group of eight dimensions, a table holds the sums of
all 256 subsets of the anchor's components, so a byte looks up its part of the product,
and the planes' sums are shifted and added.

The anchors are a query set against all rows, in blocks: blocks of candidates stream
past a block of anchors, which keeps only the best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.session import reliable_checkpoint

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores between these hundredths of its positive's score.
LEAST, MOST = 30, 90

# Larger components can't be multiplied in 64 bits.
MAX_COMPONENT = 1 << 24

BLOCK_ROWS = 8192
ANCHOR_ROWS = 16384
# Anchors and candidates scored at once, so that tables and sums stay in the cache.
TILE_ANCHORS, TILE_ROWS = 128, 1024
# At most so many blocks of candidates pass a block of anchors in one task.
STREAM_BLOCKS = 512

_BLOCK = "block bigint, size int, ids binary, labels binary, planes binary"


def _whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int32).reshape(-1, size)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of equal length, numbered by partition and place."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            sizes = part.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = part.take(pa.array(np.flatnonzero(sizes == size)))
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([number], pa.int64()),
                        "size": pa.array([size], pa.int32()),
                        "ids": [rows.column("id").to_numpy().astype("<i8").tobytes()],
                        "labels": [rows.column("label").to_numpy().astype("<i8").tobytes()],
                        "planes": [bit_planes(_whole_numbers(rows.column("vector"), int(size))).tobytes()],
                    }
                )
                number += BLOCK_ROWS


def vector_blocks(vectors: DataFrame) -> DataFrame:
    """Pack ``id``, ``label`` and ``vector`` into blocks of at most BLOCK_ROWS rows; a
    row's number is that of its block plus its place there."""
    scaled = lambda x: x * SCALE
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(scaled(x)) < MAX_COMPONENT))
    return (
        vectors.where("id is not null and label is not null and size(vector) > 0")
        .where(usable)
        .mapInArrow(_pack_blocks, _BLOCK)
    )


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Planes of whole numbers (rows x dimensions) in two's complement, lowest bit
    first: planes x groups of eight dimensions x rows, one byte each."""
    planes = max(int(values.max(initial=0)), -int(values.min(initial=0)) - 1).bit_length() + 1
    return np.stack([np.packbits((values >> p) & 1, axis=1, bitorder="little").T for p in range(planes)])


def from_bit_planes(planes: np.ndarray, size: int) -> np.ndarray:
    """The whole numbers (rows x dimensions) that ``bit_planes`` packed."""
    bits = [np.unpackbits(plane.T, axis=1, count=size, bitorder="little").astype(np.int32) for plane in planes]
    return sum(b << p for p, b in enumerate(bits[:-1])) - (bits[-1] << len(bits) - 1)


def _planes(block: dict) -> np.ndarray:
    return np.frombuffer(block["planes"], np.uint8).reshape(-1, -(-block["size"] // 8), len(block["ids"]) // 8)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, the sum of every anchor's
    components at the byte's set bits: groups x 256 x anchors."""
    anchors = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    parts = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(parts), 1, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums = np.concatenate([sums, sums + parts[:, bit : bit + 1]], axis=1)
    return sums


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Rows x anchors, by looking up the planes' bytes, highest plane first."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    for p in range(len(planes) - 1, -1, -1):
        total += total
        for group, table in enumerate(sums):
            np.take(table, planes[p, group], axis=0, out=found, mode="clip")
            if p == len(planes) - 1:  # the sign
                total -= found
            else:
                total += found
    return total


class _Best:
    """The best rows of each slot: highest score, then smallest id and row number."""

    def __init__(self, slots: int, keep: int):
        self.keep = keep
        self.least = np.full(slots, np.iinfo(np.int64).min)
        self.rows = np.empty((4, 0), np.int64)  # slot, -score, id, row

    def add(self, rows: np.ndarray) -> None:
        if rows.shape[1]:
            both = np.concatenate([self.rows, rows], axis=1)
            both = both[:, np.lexsort(both[::-1])]
            place = np.arange(both.shape[1]) - np.searchsorted(both[0], both[0])
            self.rows = both[:, place < self.keep]
            last = both[:, place == self.keep - 1]
            self.least[last[0]] = -last[1]


class _Search:
    """The best rows for a block of anchors, among the blocks of candidates added.

    An anchor has one slot for its positives, or one for the negatives of each of its
    positives, whose scores bound theirs.
    """

    def __init__(self, anchors: dict, keep: int):
        self.values = np.frombuffer(anchors["values"], "<i4").reshape(-1, anchors["size"])
        self.labels, self.rows = (np.frombuffer(anchors[c], "<i8") for c in ("labels", "rows"))
        bounds = anchors["bounds"]
        self.bounds = bounds and np.frombuffer(bounds, "<i8").reshape(len(self.rows), -1)
        self.slots = 1 if bounds is None else self.bounds.shape[1]
        self.largest = int(np.abs(self.values).max(initial=0))
        self.tiles = [slice(at, at + TILE_ANCHORS) for at in range(0, len(self.rows), TILE_ANCHORS)]
        self.best = [_Best(len(self.rows[tile]) * self.slots, keep) for tile in self.tiles]

    def add(self, block: dict) -> None:
        planes = _planes(block)
        ids, labels = (np.frombuffer(block[c], "<i8") for c in ("ids", "labels"))
        numbers = block["block"] + np.arange(len(ids))
        largest_sum = self.largest * block["size"] << len(planes) + 1
        for tile, best in zip(self.tiles, self.best):
            sums = subset_sums(self.values[tile].astype(np.int32 if largest_sum < 1 << 31 else np.int64))
            for at in range(0, len(ids), TILE_ROWS):
                part = slice(at, at + TILE_ROWS)
                scores = inner_products(sums, planes[:, :, part])
                row, slot = self._wanted(tile, best, scores, labels[part], numbers[part])
                found = scores[row, slot // self.slots].astype(np.int64)
                best.add(np.stack([slot, -found, ids[part][row], numbers[part][row]]))

    def _wanted(self, tile: slice, best: _Best, scores: np.ndarray, labels: np.ndarray, numbers: np.ndarray):
        """Places (row, slot) whose scores may be among the best."""
        alike = labels[:, None] == self.labels[tile]
        least = best.least.reshape(-1, self.slots)
        if self.bounds is None:
            return np.nonzero(alike & (scores >= least[:, 0]) & (numbers[:, None] != self.rows[tile]))
        found = []
        for slot in range(self.slots):
            top = self.bounds[tile, slot]
            lowest = np.maximum(least[:, slot], -(-LEAST * top // 100))
            row, anchor = np.nonzero(~alike & (scores >= lowest) & (scores <= MOST * top // 100))
            found.append((row, anchor * self.slots + slot))
        return tuple(np.concatenate(places) for places in zip(*found))

    def results(self) -> Iterator[pa.RecordBatch]:
        for tile, best in zip(self.tiles, self.best):
            slot, score, ids, rows = best.rows
            columns = [self.rows[tile][slot // self.slots], (slot % self.slots).astype(np.int32), rows, ids, -score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "slot", "row", "id", "score"])


def _scan(keep: int) -> Callable:
    """The best rows per block of anchors, which comes before its candidates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = None
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1).to_pylist()[0]
                if block["rows"] is None:
                    search.add(block)
                else:
                    if search:
                        yield from search.results()
                    search = _Search(block, keep)
        if search:
            yield from search.results()

    return run


def _pack_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of anchors of equal vector length, with the bounds that each brings."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 33
    held: dict[tuple, list] = {}

    def packed(key: tuple) -> pa.RecordBatch:
        nonlocal number
        number += 1
        rows = held.pop(key)
        join = lambda c: b"".join(r[c] for r in rows)
        block = [number, key[0], join("value"), np.array([r["label"] for r in rows], "<i8").tobytes()]
        block += [np.array([r["row"] for r in rows], "<i8").tobytes(), join("bounds") if key[1] else None]
        kinds = [pa.int64(), pa.int32()] + [pa.binary()] * 4
        names = ["anchor_block", "size", "values", "labels", "rows", "bounds"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(block, kinds)], names)

    for batch in batches:
        for row in batch.to_pylist():
            bounds = row["bounds"]
            row["bounds"] = bounds and np.array(bounds, "<i8").tobytes()
            key = (len(row["value"]) // 4, len(bounds or []))
            held.setdefault(key, []).append(row)
            if len(held[key]) == ANCHOR_ROWS:
                yield packed(key)
    for key in list(held):
        yield packed(key)


def _best_rows(anchors: DataFrame, blocks: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best rows of each anchor and slot over all blocks.

    Each block of anchors goes to as many tasks as keep the cluster busy, and every
    task reads its share of the candidates past it.
    """
    dense = anchors.repartition(-(-anchors.count() // ANCHOR_ROWS) or 1)
    packed = reliable_checkpoint(
        dense.mapInArrow(
            _pack_anchors, "anchor_block bigint, size int, values binary, labels binary, rows binary, bounds binary"
        )
    )
    groups, supply = max(packed.count(), 1), max(blocks.count(), 1)
    tasks = 2 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = min(max(-(-tasks // groups), -(-supply // STREAM_BLOCKS)), supply)
    none = lambda *names: [F.lit(None).cast("binary").alias(name) for name in names]
    first = packed.select(
        "anchor_block",
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        F.lit(-1).cast("bigint").alias("block"),
        "size", "labels", "values", "rows", "bounds", *none("ids", "planes"),
    )
    # One short row for each ANCHOR_ROWS anchors.
    keys = F.broadcast(packed.select("anchor_block", "size"))
    share = F.pmod(F.xxhash64("block"), F.lit(shares)).cast("int").alias("share")
    candidates = blocks.join(keys, "size").select(
        "anchor_block", share, "block", "size", "labels", *none("values", "rows", "bounds"), "ids", "planes"
    )
    found = (
        first.unionByName(candidates)
        .repartition("anchor_block", "share")
        .sortWithinPartitions("anchor_block", "share", "block")
        .mapInArrow(_scan(keep), "anchor bigint, slot int, row bigint, id bigint, score bigint")
    )
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _anchor_rows(blocks: DataFrame, is_anchor: Callable[[Column], Column]) -> DataFrame:
    """The anchors among the packed rows: row, id, label and value."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1).to_pylist()[0]
                ids, labels = (np.frombuffer(block[c], "<i8") for c in ("ids", "labels"))
                values = [v.tobytes() for v in from_bit_planes(_planes(block), block["size"]).astype("<i4")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["block"] + np.arange(len(ids))), pa.array(ids), pa.array(labels), pa.array(values)],
                    ["row", "id", "label", "value"],
                )

    rows = blocks.mapInArrow(unpack, "row bigint, id bigint, label bigint, value binary")
    return rows.where(is_anchor(F.col("id")))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Callable[[Column], Column],
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels.

    Components x count as floor(256 x), and scores are inner products; higher ones come
    first, ties by smaller id.  An anchor's positives are its POSITIVES best other rows
    of the same label.  A positive's negatives are the NEGATIVES best rows of another
    label that score between LEAST and MOST hundredths of the positive's score.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.  Rows without id or label, and vectors that
    are null, empty, or hold a null, a non-finite number or one of 65,536 or more, take
    no part.  Rows with the same id are different rows.  Vectors of different lengths
    are never compared.  An empty table gives no rows; other columns are ignored.
    """
    given = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(label_column).cast("bigint").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    blocks = reliable_checkpoint(vector_blocks(given))
    anchors = reliable_checkpoint(_anchor_rows(blocks, is_anchor))
    unbound = anchors.withColumn("bounds", F.lit(None).cast("array<bigint>"))
    positives = reliable_checkpoint(_best_rows(unbound, blocks, POSITIVES))
    ranked = positives.groupBy(F.col("anchor").alias("row")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("held")  # POSITIVES at most
    )
    bound = anchors.join(ranked, "row").withColumn("bounds", F.col("held.score")).drop("held")
    negatives = _best_rows(bound, blocks, NEGATIVES)
    return (
        negatives.select("anchor", (F.col("slot") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        .join(positives.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor", "place"])
        .join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
