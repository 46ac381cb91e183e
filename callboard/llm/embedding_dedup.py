"""Near-duplicates among embeddings, by randomised-rotation binary codes.

Each unit vector is rotated at random and stored as its sign bits with a
correction factor, the inner product of the vector and its code.  The code and
the factor give an unbiased estimate of the inner product with any other vector
and a confidence bound on it.  Only pairs whose bound reaches the threshold are
recomputed exactly, in double precision.

Vectors are compared if they share a bucket, the sign bits of random
projections, in one of several tables.  Bits and tables follow from the number
of vectors: buckets stay small, and a pair at the threshold misses every table
with a probability of MISSED at most.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.operators.components import connected_components
from callboard.session import reliable_checkpoint
from callboard.sources.tables import read_table

THRESHOLD = 0.95
MISSED = 0.001
BUCKET_VECTORS = 32
# Standard deviations that the confidence bound of an estimate covers.
CONFIDENCE = 4.0
# Larger buckets are compared block by block, in as many tasks.
BLOCK_VECTORS = 1024
SEED = 29

_CODED = "bucket bigint, node bigint, copies bigint, vector array<float>, code binary, factor double, buckets binary"
_FOUND = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("linked", pa.int64())])


def tables_for(vectors: int) -> tuple[int, int]:
    """Bits of a bucket and number of tables for so many vectors."""
    bits = min(30, max(1, round(math.log2(max(2, vectors / BUCKET_VECTORS)))))
    same = (1 - math.acos(THRESHOLD) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - same))


@functools.lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng([SEED, size]).standard_normal((size, size)))[0]


def _unit(column: pa.ListArray, size: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _encode(bits: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                unit = _unit(part.column("vector"), size)
                rotated = unit @ _rotation(size)
                factor = np.abs(rotated).sum(axis=1) / math.sqrt(size)
                code = np.packbits(rotated > 0, axis=1)
                planes = np.random.default_rng([SEED, size, bits]).standard_normal((size, tables * bits))
                signs = (unit @ planes > 0).reshape(-1, tables, bits)
                buckets = (signs * (1 << np.arange(bits))).sum(axis=2).astype(np.int32)
                shared = [part.column("node"), part.column("copies"), part.column("vector")]
                shared += [pa.array([c.tobytes() for c in code], pa.binary()), pa.array(factor)]
                shared.append(pa.array([b.tobytes() for b in buckets], pa.binary()))
                for table in range(tables):
                    place = (size * 1024 + table) << 32
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(buckets[:, table].astype(np.int64) + place), *shared],
                        names=["bucket", "node", "copies", "vector", "code", "factor", "buckets"],
                    )

    return run


class _Block:
    """Coded vectors of one bucket."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks().to_batches()[0]
        first = rows.column("bucket")[0].as_py() >> 32
        self.size, self.table = first // 1024, first % 1024
        self.node = rows.column("node").to_numpy()
        self.copies = rows.column("copies").to_numpy()
        self.unit = _unit(rows.column("vector"), self.size)
        code = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(len(self.node), -1)
        self.signs = np.unpackbits(code, axis=1, count=self.size).astype(np.float32) * 2 - 1
        self.factor = rows.column("factor").to_numpy()
        self.buckets = np.frombuffer(b"".join(rows.column("buckets").to_pylist()), np.int32).reshape(len(self.node), -1)

    def near(self, other: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of this and the other block at or above the threshold that no
        earlier table has brought together."""
        rotated = (other.unit @ _rotation(self.size)).astype(np.float32)
        estimate = self.signs @ rotated.T / (self.factor * math.sqrt(self.size))[:, None]
        spread = np.sqrt(np.maximum(0, 1 / self.factor**2 - 1) / max(1, self.size - 1))
        i, j = np.nonzero(estimate + CONFIDENCE * spread[:, None] >= THRESHOLD - 1e-5)
        if self is other:
            i, j = i[i < j], j[i < j]
        kept = []
        for at in range(0, len(i), 1 << 16):
            a, b = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
            exact = np.einsum("ij,ij->i", self.unit[a], other.unit[b]) >= THRESHOLD
            met = (self.buckets[a, : self.table] == other.buckets[b, : self.table]).any(axis=1)
            kept.append(exact & ~met)
        kept = np.concatenate(kept) if kept else np.empty(0, bool)
        return i[kept], j[kept]


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each of ``n`` vectors to the smallest one it reaches over pairs."""
    label = np.arange(n)
    while True:
        lowest = label.copy()
        np.minimum.at(lowest, a, label[b])
        np.minimum.at(lowest, b, label[a])
        lowest = lowest[lowest]
        if (lowest == label).all():
            moved = np.flatnonzero(label != np.arange(n))
            return moved, label[moved]
        label = lowest


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector the number of others linked to it here, and one vector
    that connects it to its group."""
    for rows in _consecutive(batches, "pair"):
        halves = rows.column("half").to_numpy()
        one = _Block(rows.filter(pa.array(halves != 1)))
        other = one if (halves == 0).all() else _Block(rows.filter(pa.array(halves == 1)))
        i, j = one.near(other)
        if not len(i):
            continue
        n = len(one.node)
        if other is one:
            node, copies = one.node, one.copies
        else:
            node, copies, j = np.append(one.node, other.node), np.append(one.copies, other.copies), j + n
        links = np.zeros(len(node), np.int64)
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        linked = node.copy()
        moved, to = _spanning(i, j, len(node))
        linked[moved] = node[to]
        some = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (node, links, linked)], schema=_FOUND)


def _consecutive(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Stretches of rows with equal keys, from batches in which they lie together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[-1].column(key)[-1].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _in_blocks(coded: DataFrame) -> DataFrame:
    """Rows under each ``pair`` of blocks to compare: a small bucket is one block
    (``half`` 0), and a large one has its rows dealt into blocks, each of which
    meets each other one (``half`` 0 within a block, else -1 and 1)."""
    sizes = coded.groupBy("bucket").count().where(F.col("count") > BLOCK_VECTORS)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK_VECTORS), F.lit(1)).cast("int")
    dealt = coded.join(sizes, "bucket", "left").withColumn("blocks", blocks)
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    meets = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return meets.select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("pair"),
        F.signum(F.col("other") - F.col("own")).cast("int").alias("half"),
        *coded.columns,
    )


def near_embeddings(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Links at a cosine of THRESHOLD or more, and their connected components.

    One row per vector: ``vec_id``, ``n_links`` (other vectors linked to it),
    ``component_id`` (the smallest id reachable) and ``kept`` (whether it is that
    id).  A vector that is null, empty or zero or has a null or non-finite
    component links with nothing, nor does one without an id or of another
    length.  Equal vectors are compared once.  Other columns are ignored.
    """
    given = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    given = given.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = reliable_checkpoint(
        given.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    bits, tables = tables_for(distinct.count())
    coded = distinct.mapInArrow(_encode(bits, tables), _CODED)
    pairs = _in_blocks(coded).repartition("pair").sortWithinPartitions("pair")
    found = reliable_checkpoint(pairs.mapInArrow(_compare, "node bigint, links bigint, linked bigint"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    groups = distinct.join(links, "node", "left").join(components, "node", "left").select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return given.join(groups, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_embeddings_job(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicates among the ``embeddings`` table."""
    return near_embeddings(read_table(spark, base, "embeddings"))
