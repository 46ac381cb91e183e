"""Language identification for texts that may mix languages.

Each language is a distribution over hashed byte trigrams.  A document is a
mixture of languages: expectation-maximisation estimates the proportions from
the trigram likelihoods, and another language joins the mixture only if it
raises the log-likelihood by more than a penalty that grows with the log of
the text's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.batches import record_batches
from callboard.sources.tables import read_table

BUCKETS = 1 << 16
# Bytes whose trigrams are counted at once.
BLOCK_BYTES = 1 << 20
UNDETERMINED = "und"

# At most this many labelled documents of each language are learned from.
SAMPLE_DOCUMENTS = 2000
# Trigrams overlap, so they count for less evidence than independent draws.
PENALTY = 3.0
ITERATIONS = 12

_COUNT_SCHEMA = pa.schema([("lang", pa.string()), ("bucket", pa.int64()), ("n", pa.int64())])
_PREDICTION_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("lang_pred", pa.string()), ("score", pa.float64())]
)


def trigram_counts(text: str) -> np.ndarray:
    """Number of byte trigrams of the lower-cased text, padded by spaces, in each bucket."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace") + b" ", dtype=np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data) - 2, BLOCK_BYTES):
        part = data[at : at + BLOCK_BYTES + 2].astype(np.uint32)
        code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(16), minlength=BUCKETS)
    return counts


def held_out(folds: int, id_column: str = "doc_id"):
    """Whether the document is never learned from: one in ``folds``, by id."""
    return F.crc32(F.col(id_column).cast("string")) % folds == 0


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            total += trigram_counts(text.as_py())
    rows = ((lang, int(b), int(total[b])) for lang, total in counts.items() for b in total.nonzero()[0])
    return record_batches(rows, _COUNT_SCHEMA)


class LanguageModel:
    """Trigram distributions of the learned languages."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + 0.1
        self._probabilities = (smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)

    def mixture(self, text: str) -> dict[str, float]:
        """Proportion of each language found in the text, none for no letters.

        All sums run over the different trigram buckets of the text, so a long text
        takes no more memory than its bytes and BUCKETS columns.
        """
        if not self.languages or not has_letter(text):
            return {}
        counts = trigram_counts(text)
        buckets = counts.nonzero()[0]
        times = counts[buckets].astype(np.float64)
        n = int(times.sum())
        likelihoods = self._probabilities[:, buckets]
        fits = np.log(likelihoods) @ times
        chosen, shares, fit = [int(fits.argmax())], np.ones(1), float(fits.max())
        while len(chosen) < len(self.languages):
            # How much each language would gain from a first small share.
            gains = likelihoods @ (times / (shares @ likelihoods[chosen]))
            gains[chosen] = 0
            best = int(gains.argmax())
            if gains[best] <= n:
                break
            trial = [*chosen, best]
            part = likelihoods[trial]
            weights = np.append(shares * 0.8, 0.2)
            for _ in range(ITERATIONS):
                weights = weights * (part @ (times / (weights @ part))) / n
            raised = float(np.log(weights @ part) @ times)
            if raised - fit <= PENALTY * math.log(n):
                break
            chosen, shares, fit = trial, weights, raised
        total = float(shares.sum())
        return {self.languages[i]: float(s) / total for i, s in zip(chosen, shares)}


def learn_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Learn from a sample of the labelled documents, about SAMPLE_DOCUMENTS to twice as
    many different texts of each language, or all if there are fewer; rows without text
    or label are ignored, and so are languages whose texts are all empty.  The driver
    receives one count per language and bucket."""
    labelled = docs.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where(
        "lang is not null and text is not null"
    )
    texts = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    steps = {r.lang: max(1, r.texts // SAMPLE_DOCUMENTS) for r in texts.collect()}
    languages = sorted(steps)
    counts = np.zeros((len(languages), BUCKETS))
    if languages:
        step = F.create_map(*[F.lit(v) for pair in steps.items() for v in pair])[F.col("lang")]
        sample = labelled.where(F.pmod(F.xxhash64("text"), step) == 0).distinct()
        found = sample.mapInArrow(_count_trigrams, "lang string, bucket bigint, n bigint")
        table = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
        rows = np.searchsorted(languages, table.column("lang").to_numpy().astype(str))
        counts[rows, table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    learned = counts.any(axis=1)
    return LanguageModel([lang for lang, some in zip(languages, learned) if some], counts[learned])


def predict_languages(docs: DataFrame, model: LanguageModel, folds: int = 5) -> DataFrame:
    """The main language of every document: ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score``, the language's share of the text.

    The prediction reads nothing but the text.  It is ``und`` with score 0 for
    a text that is null or has no letter, or if no language was learned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, apart, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                    shares = model.mixture(text.as_py() or "")
                    lang = max(shares, key=shares.get, default=UNDETERMINED)
                    yield doc_id, apart, lang, shares.get(lang, 0.0)

        return record_batches(rows(), _PREDICTION_SCHEMA)

    apart = F.coalesce(held_out(folds), F.lit(False))
    return docs.select(F.col("doc_id").cast("bigint"), apart, F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, held_out boolean, lang_pred string, score double"
    )


def with_known_language(docs: DataFrame, folds: int = 5) -> DataFrame:
    """The documents whose language can be told, with all their columns: those
    without text or without any letter go.  If no language could be learned, all
    others stay."""
    model = learn_languages(docs.where(~held_out(folds)))

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        tell = model.mixture if model.languages else has_letter
        return texts.map(lambda text: bool(tell(text or ""))).astype(bool)

    return docs.where(known("text"))


def identify_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """Learn from the documents outside the held-out fold and predict all."""
    return predict_languages(docs, learn_languages(docs.where(~held_out(folds))), folds)


def identify_languages_job(spark: SparkSession, base: str) -> DataFrame:
    """Languages of the ``documents`` table."""
    return identify_languages(read_table(spark, base, "documents"))
