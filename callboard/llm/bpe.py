"""Byte-level BPE encoding and decoding with a local rank file.

Tasks read the rank file (one base64 token and its rank per line) from a path
that every executor has.  Long texts are cut where no match of the split
pattern can span the cut, so the tokens are those of the whole text.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from callboard.sources.tables import read_table

# How the rank files' vocabularies split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer texts are encoded in pieces of about this many characters.
PIECE_CHARS = 1 << 16
# A match always ends between an ASCII letter or digit and a following space.
_SAFE_CUT = re.compile(r"(?<=[A-Za-z0-9])(?= )")
# Unicode white space.  The split pattern's look-ahead overflows the matcher's
# stack on very long runs of it.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


@functools.lru_cache(maxsize=2)
def _encodings(rank_path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding, and one with the same ranks that never splits its text."""
    with open(rank_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return (
        tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}),
        tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}),
    )


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PIECE_CHARS and (cut := _SAFE_CUT.search(text, start + PIECE_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, rank_path: str) -> list[int]:
    """Token ids of one whole text, without special tokens."""
    split, whole = _encodings(rank_path)
    ids: list[int] = []
    start = 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= 4096 else ():
        # The last character of the run goes with what follows it, if anything.
        end = run.end() - (run.end() < len(text))
        for piece in _pieces(text[start : run.start()]):
            ids += split.encode_ordinary(piece)
        ids += whole.encode_ordinary(text[run.start() : end])
        start = end
    for piece in _pieces(text[start:]):
        ids += split.encode_ordinary(piece)
    return ids


def encode_texts(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens`` and ``token_ids`` (the ids
    as little-endian unsigned 32-bit integers).

    A null text counts as empty and has no tokens; null and repeated ids pass
    through, and other columns of the input are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids = [np.array(encode(text.as_py() or "", rank_path), dtype="<u4") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(i) for i in ids], pa.int64()),
                        pa.array([i.tobytes() for i in ids], pa.binary()),
                    ],
                    names=["doc_id", "n_tokens", "token_ids"],
                )

    return docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string")).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, token_ids binary"
    )


def decode_tokens(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Adds ``decoded``, the raw bytes that each row's ``token_ids`` stand for, null
    for null.  Ids cut from the middle of a text may give bytes that are no UTF-8."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, whole = _encodings(rank_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                decoded = [
                    whole.decode_bytes(np.frombuffer(ids.as_buffer(), "<u4").tolist()) if ids.is_valid else None
                    for ids in part.column("token_ids")
                ]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(decoded, pa.binary())], names=[*part.schema.names, "decoded"]
                )

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``n_tokens``, and the SHA-256
    of the ids (``ids_sha256``) and of the decoded bytes (``decoded_sha256``)."""
    return decode_tokens(encode_texts(docs, rank_path), rank_path).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_rank_path() -> str:
    """The 50,000-token rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests_job(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of the ``documents`` table and proof that they decode."""
    return token_digests(read_table(spark, base, "documents"), default_rank_path())
