"""Inputs that once gave wrong results.  All texts are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callboard.llm.language_id import learn_languages
from callboard.llm.language_model import score_texts
from callboard.llm.substring_dedup import without_repeated_words


@pytest.fixture(scope="module")
def doubled_words():
    """Two different words of 1,024 bytes, built by appending each to the other."""
    a, b = "a", "b"
    while len(a) < 1024:
        a, b = a + b, b + a
    return a, b


def test_repetitive_long_words_differ(spark, doubled_words):
    rows = [(i, " ".join([word] * 20)) for i, word in enumerate(doubled_words)]
    found = without_repeated_words(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [(r.n_words, r.n_removed) for r in found.collect()] == [(20, 0)] * 2


def test_repetitive_long_words_are_counted_apart(spark, doubled_words):
    a, b = doubled_words
    ids = spark.range(100).where(F.crc32(F.col("id").cast("string")) % 10 != 0).limit(3)
    learned, other, known = (r.id for r in ids.collect())
    held_out = spark.range(100).where(F.crc32(F.col("id").cast("string")) % 10 == 0).first().id
    rows = [(learned, a), (other, "x"), (known, a), (held_out, f"{a} {b}")]
    scores = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert scores.where(F.col("doc_id") == held_out).first().n_known == 2  # a and the end


def test_languages_of_few_or_empty_texts(spark):
    rows = [("rare words", "one")] * 9000 + [("", "none")] + [(f"other text {i}", "many") for i in range(5000)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["many", "one"]
    assert model.mixture("rare words") == {"one": 1.0}


CLASHES = ["times", "row", "size", "slot", "number", "taken", "component", "keep_id", "fingerprint", "known", "n", "id"]


def test_stages_keep_columns_of_any_name(spark):
    texts = [f"The {w} letter says that {w} and {w} went home early today." for w in "abcdefgh"]
    rows = [(i, text, "en", f"s{i % 2}", len(text), *["mine"] * len(CLASHES)) for i, text in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    docs = spark.createDataFrame(rows, schema + ", ".join(f"`{c}` string" for c in CLASHES))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        assert kept.count() > 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == len(rows)
