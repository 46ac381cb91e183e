"""SimHash near-duplicates by pigeonring filtering.

A fingerprint is cut into a ring of five segments.  If two fingerprints differ
in at most four bits, then some segment starts a chain of neighbours whose
running differences stay within the proportional budget: none in the first,
one in the first two, two in the first three, three in the first four.  Rows
meet on the first two segments of a chain, which leaves few pairs; the longer
chain and then the full distance decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.row_ids import ROW_ID, with_row_ids
from callboard.operators.components import connected_components
from callboard.session import reliable_checkpoint
from callboard.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# First bit and width of the segments on the ring.
_SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, A-Z lower-cased.

    A text with fewer words is one shingle; one without words gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), (ends[size - 1 :] - 1).tolist())],
        dtype="<u8",
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, bits bigint"
    )


def _segment(bits: np.ndarray, i: int) -> np.ndarray:
    start, width = _SEGMENTS[i % 5]
    return bits >> np.uint64(start) & np.uint64((1 << width) - 1)


def _chain_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under every chain it may start: one segment as it is and
    the next with one bit left out, so that both meet if that bit alone differs."""
    for batch in batches:
        node = batch.column(0)
        bits = batch.column(1).to_numpy().view(np.uint64)
        for i in range(5):
            width = _SEGMENTS[(i + 1) % 5][1]
            for left_out in range(width):
                place = np.uint64(i << 4 | left_out)
                rest = _segment(bits, i + 1) & ~np.uint64(1 << left_out)
                key = (place << np.uint64(26)) | (_segment(bits, i) << np.uint64(13)) | rest
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), node, batch.column(1)], names=["chain", "node", "bits"]
                )


def _near(one: np.ndarray, others: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether the pairs pass the longer chains from ``start`` and the distance."""
    differing = one ^ others
    first, width = (np.array(x, dtype=np.uint64) for x in zip(*_SEGMENTS))
    spent = np.zeros(len(differing), np.int64)
    passed = np.ones(len(differing), bool)
    for length in range(5):
        i = (start + length) % 5
        spent += np.bitwise_count(differing >> first[i] & ((np.uint64(1) << width[i]) - np.uint64(1)))
        passed &= spent <= MAX_DISTANCE * (length + 1) // 5
    return passed


def _link_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect, within each chain, all fingerprints that are near.

    A search through each chain compares a fingerprint only with those not
    reached yet, so a dense group costs few comparisons and gives one link per
    member, not one per pair.
    """
    held = list(batches)
    if not held:
        return
    chain, node, bits = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(3))
    order = np.lexsort((node, chain))
    chain, node, bits = chain[order], node[order], bits[order].view(np.uint64)
    starts = np.flatnonzero(np.concatenate(([True], chain[1:] != chain[:-1])))
    sizes = np.diff(np.append(starts, len(chain)))
    segment = chain >> 30

    pairs = starts[sizes == 2]
    near = pairs[_near(bits[pairs], bits[pairs + 1], segment[pairs])]
    a, b = [node[near]], [node[near + 1]]
    for at, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        left = np.arange(at, at + size)
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                this = reached.pop()
                found = _near(bits[this], bits[left], np.full(len(left), segment[at]))
                a.append(np.full(int(found.sum()), node[this]))
                b.append(node[left[found]])
                reached.extend(left[found].tolist())
                left = left[~found]
    links = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits.

    One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over pairs of at most
    MAX_DISTANCE differing bits.  Null and empty texts have fingerprint zero and
    link like any other; null ids have no component of their own but take part
    in one if a row with an id has the same fingerprint.
    """
    marked = reliable_checkpoint(fingerprints(docs, shingle_words))
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("node"))
    chains = (
        distinct.where("node is not null")
        .select("node", "bits")
        .mapInArrow(_chain_starts, "chain bigint, node bigint, bits bigint")
        .repartition("chain")
    )
    components = connected_components(chains.mapInArrow(_link_chains, "a bigint, b bigint"))
    grouped = distinct.join(components, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(grouped, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group, the one with the smallest id, or any if none has an id."""
    rows = with_row_ids(docs)
    groups = near_duplicates(rows.select(F.col(ROW_ID).alias("doc_id"), "text"), shingle_words)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(ROW_ID))
    return rows.join(kept, ROW_ID, "left_semi").select(docs.columns)


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicates among the ``documents`` table."""
    return near_duplicates(read_table(spark, base, "documents"))
