"""Scoring texts by a word n-gram model with deleted interpolation.

The maximum-likelihood estimates of a word by its predecessor, by its own
frequency and by none are mixed.  The weights depend on how often the predecessor
was seen and are learned by expectation-maximisation on documents that are
deleted from the counts while learning.

Documents are packed into blocks of about BLOCK_TOKENS tokens.  A block sends each
of its distinct words and word pairs once, with its count, to the owner of that
part of the hash range; owners add up the counts of the corpus and answer every
block, which then scores its documents.  So a frequent word is one entry per
block, and the counts may grow with the corpus without passing through one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.anchors import word_hashes
from callboard.session import scratch_path
from callboard.sources.tables import read_table

ITERATIONS = 30
FOLDS = 10
SMOOTHING = 0.1
BLOCK_TOKENS = 1 << 19
# Bytes of text whose distinct words one owner counts.
OWNER_BYTES = 4 << 20

WORDS, PAIRS = 1, 2
# The end of a text; it also stands before the first word.
_END = np.uint64(0x9E3779B97F4A7C15)
_PREDECESSOR = np.uint64(0xD6E8FEB86659FD93)
_BUCKETS = 64

# One row per block: the documents, the distinct words and the place of each token
# among them.
_PACKED = pa.schema([
    ("block", pa.int64()), ("deleted", pa.bool_()), ("learned", pa.int64()), ("doc_id", pa.list_(pa.int64())),
    ("fold", pa.list_(pa.int64())), ("size", pa.list_(pa.int64())), ("words", pa.binary()), ("place", pa.binary()),
])
_PACKED_DDL = (
    "block bigint, deleted boolean, learned bigint, doc_id array<bigint>, fold array<bigint>, size array<bigint>, "
    "words binary, place binary"
)
# One row per block, kind and owner with words or pairs.
_SENT = pa.schema([
    ("block", pa.int64()), ("deleted", pa.bool_()), ("kind", pa.int64()), ("owner", pa.int64()),
    ("keys", pa.binary()), ("learned", pa.binary()),
])
_SENT_DDL = "block bigint, deleted boolean, kind bigint, owner bigint, keys binary, learned binary"
_COUNTED_DDL = "block bigint, kind bigint, owner bigint, total binary, removed binary, new bigint"
_SCORED_DDL = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def to_bytes(numbers: np.ndarray, kind: type = np.uint64) -> bytes:
    """Lay out numbers byte plane by byte plane; the planes of small numbers are
    mostly zero, which Spark's compression removes."""
    return numbers.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def from_bytes(data: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _block(number: int, documents: list[tuple], deleted: bool) -> pa.RecordBatch:
    ids, folds, tokens = zip(*documents)
    words, place = np.unique(np.concatenate(tokens), return_inverse=True)
    row = {
        "block": number, "deleted": deleted, "learned": sum(len(t) for f, t in zip(folds, tokens) if f != 0),
        "doc_id": ids, "fold": folds, "size": [len(t) for t in tokens], "words": to_bytes(words), "place": to_bytes(place, np.uint32),
    }
    return pa.RecordBatch.from_pylist([row], _PACKED)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    held, size = {False: [], True: []}, {False: 0, True: 0}
    for batch in batches:
        for doc_id, fold, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            tokens = np.append(word_hashes((text.as_py() or b"").lower())[0], _END)
            deleted = fold == 1  # these documents have blocks of their own
            held[deleted].append((doc_id, fold, tokens))
            size[deleted] += len(tokens)
            if size[deleted] >= BLOCK_TOKENS:
                yield _block(number, held[deleted], deleted)
                held[deleted], size[deleted], number = [], 0, number + 1
    for deleted, documents in held.items():
        if documents:
            yield _block(number, documents, deleted)
            number += 1


def _keys(words: bytes, place: bytes) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct words and pairs of a block, and the place of each token's."""
    distinct, at = from_bytes(words), from_bytes(place, np.uint32)
    tokens = distinct[at]
    # Every document ends with the end, so the token before its first is one too.
    pairs = np.roll(tokens, 1) * _PREDECESSOR + tokens
    return {WORDS: (distinct, at), PAIRS: np.unique(pairs, return_inverse=True)}


def _send(owners: int) -> Callable:
    """The distinct words and pairs of each block, by owner."""
    bounds = (np.arange(1, owners) * (2**64 // owners)).astype(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch.slice(row, 1).to_pylist()[0] for batch in batches for row in range(len(batch))):
            learned = np.repeat(np.array(block["fold"]) != 0, block["size"])
            for kind, (distinct, at) in _keys(block["words"], block["place"]).items():
                count = np.bincount(at, learned, minlength=len(distinct))
                cuts = [0, *np.searchsorted(distinct, bounds).tolist(), len(distinct)]
                rows = [
                    {
                        "block": block["block"], "deleted": block["deleted"], "kind": kind, "owner": owner,
                        "keys": to_bytes(np.diff(distinct[a:b], prepend=np.uint64(0))), "learned": to_bytes(count[a:b], np.uint32),
                    }
                    for owner, (a, b) in enumerate(zip(cuts, cuts[1:]))
                    if a < b
                ]
                yield pa.RecordBatch.from_pylist(rows, _SENT)

    return run


def _count(sent: pa.Table) -> pa.Table:
    """Answer the blocks that sent words or pairs to one owner: how often each was
    learned, and how often in deleted documents (only to blocks of those)."""
    keys = [np.cumsum(from_bytes(k.as_py()), dtype=np.uint64) for k in sent["keys"]]
    learned = np.concatenate([from_bytes(n.as_py(), np.uint32) for n in sent["learned"]])
    deleted = sent["deleted"].to_pylist()
    size = [len(k) for k in keys]
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(which, learned, minlength=len(distinct))
    removed = np.bincount(which, learned * np.repeat(deleted, size), minlength=len(distinct))
    parts = np.split(which, np.cumsum(size)[:-1])
    return pa.table({
        "block": sent["block"], "kind": sent["kind"], "owner": sent["owner"],
        "total": pa.array([to_bytes(total[p]) for p in parts], pa.binary()),
        "removed": pa.array([to_bytes(removed[p]) if d else None for p, d in zip(parts, deleted)], pa.binary()),
        "new": pa.array([int((total > 0).sum())] + [0] * (len(parts) - 1), pa.int64()),
    })


def _per_token(block: dict, counted: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the word and of the pair at each token of a block."""
    counted = counted.sort_by("owner")
    found = []
    for kind, (_, at) in _keys(block["words"], block["place"]).items():
        parts = counted.filter(pc.equal(counted["kind"], kind))[column]
        found.append(np.concatenate([from_bytes(p.as_py()) for p in parts]).astype(np.int64)[at])
    return tuple(found)


def estimates(words: np.ndarray, pairs: np.ndarray, tokens: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each token by no context, by its frequency and by its
    predecessor, and the bucket of the predecessor's frequency.

    ``words`` and ``pairs`` are counts along a text that ends with the end.  One more
    word than the ``distinct`` ones is possible: any that was never seen.  Where an
    order has seen nothing, the next lower one stands in.
    """
    before = np.roll(words, 1)
    none = np.full(len(words), 1 / (distinct + 1))
    own = words / tokens if tokens else none
    after = np.where(before > 0, pairs / np.maximum(before, 1), own)
    return np.stack([none, own, after]), np.ceil(np.log2(before + 1)).astype(np.int64)


def learn_weights(bucket: np.ndarray, part: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights of the estimates for each bucket, by expectation-maximisation on
    ``n`` tokens for each column of estimates in ``part``.  Each bucket starts from,
    and is drawn by one token towards, the weights of all buckets together."""

    def fit(group: np.ndarray, prior: np.ndarray) -> np.ndarray:
        weights = np.tile(prior, (_BUCKETS, 1))
        for _ in range(ITERATIONS):
            share = weights[group].T * part
            share *= n / share.sum(axis=0)
            total = np.stack([np.bincount(group, s, minlength=_BUCKETS) for s in share], axis=1) + prior
            weights = total / total.sum(axis=1, keepdims=True)
        return weights

    overall = fit(np.zeros_like(bucket), np.full(len(part), 1 / len(part)))[0]
    return fit(bucket, overall)


def _tally(tokens: int, distinct: int) -> Callable:
    """Tokens of deleted documents by bucket and size of the estimates (in steps of
    a factor of the square root of two), which bounds what the weights are learned on."""

    def run(blocks: pa.Table, counted: pa.Table) -> pa.Table:
        total, removed = (_per_token(blocks.to_pylist()[0], counted, c) for c in ("total", "removed"))
        part, bucket = estimates(total[0] - removed[0], total[1] - removed[1], tokens, distinct)
        own, after = (np.round(2 * np.log2(np.maximum(p, 2.0**-100))).astype(np.int64) + 200 for p in part[1:])
        cell, which = np.unique((bucket * 256 + own) * 256 + after, return_inverse=True)
        sums = [np.bincount(which, p, minlength=len(cell)) for p in part[1:]]
        return pa.table({"cell": cell, "n": np.bincount(which), "own": sums[0], "after": sums[1]})

    return run


def _score(weights: np.ndarray, tokens: int, distinct: int) -> Callable:
    def run(blocks: pa.Table, counted: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        words, pairs = _per_token(block, counted, "total")
        part, bucket = estimates(words, pairs, tokens, distinct)
        size = np.array(block["size"])
        start = np.cumsum(size) - size
        base = np.log10((words + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1)))
        return pa.table({
            "doc_id": pa.array(block["doc_id"], pa.int64()),
            "held_out": np.array(block["fold"]) == 0,
            "n_tokens": size,
            "n_known": np.add.reduceat((words > 0).astype(np.int64), start),
            "train_tokens": np.full(len(size), tokens, np.int64),
            "base_score": np.add.reduceat(base, start),
            "score": np.add.reduceat(np.log10((weights[bucket].T * part).sum(axis=0)), start),
        })

    return run


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def score_texts(docs: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Score every document by what the others teach.

    One in ``folds`` documents, by id, is never learned from (``held_out``), nor is
    one without an id.  Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (words
    by their smoothed frequency) and ``score``, both log10 probabilities of the text
    with A-Z lower-cased.  A null text is empty and has only its end.  Repeated rows
    are scored, and learned from, each by itself.  Other columns are ignored.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))
    given = docs.select(
        F.col("doc_id").cast("bigint"), fold.cast("bigint").alias("fold"), F.col("text").cast("binary").alias("text")
    )
    owners = max(16, (given.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // OWNER_BYTES)
    blocks = _stored(given.mapInArrow(_pack, _PACKED_DDL), "packed-texts")
    sent = blocks.mapInArrow(_send(owners), _SENT_DDL)
    counted = _stored(sent.groupBy("kind", "owner").applyInArrow(_count, _COUNTED_DDL), "word-counts")

    size = blocks.agg(F.sum("learned"), F.sum(F.expr("if(deleted, learned, 0)"))).first()
    tokens, deleted = size[0] or 0, size[1] or 0
    distinct = counted.where(F.col("kind") == WORDS).agg(F.sum("new")).first()[0] or 0

    def by_block(rows: DataFrame, answers: DataFrame, function: Callable, schema: str) -> DataFrame:
        return rows.groupBy("block").cogroup(answers.drop("new").groupBy("block")).applyInArrow(function, schema)

    cells = by_block(
        blocks.where("deleted"), counted.where("removed is not null"),
        _tally(tokens - deleted, distinct), "cell bigint, n bigint, own double, after double",
    )
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n"), F.sum("own").alias("own"), F.sum("after").alias("after")).toArrow()
    n = cells["n"].to_numpy()
    part = np.stack([np.full(len(n), 1 / (distinct + 1)), cells["own"].to_numpy() / n, cells["after"].to_numpy() / n])
    weights = learn_weights(cells["cell"].to_numpy() >> 16, part, n)
    return by_block(blocks, counted.drop("removed"), _score(weights, tokens, distinct), _SCORED_DDL)


def score_texts_job(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the ``documents`` table."""
    return score_texts(read_table(spark, base, "documents"))
