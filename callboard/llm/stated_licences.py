"""The licences of files in source trees, against the full list of licences in use.

A file states a licence by its notice, its text or an SPDX line.  Passages that may be a
notice or text are found by the template's rarest word, compared with the template by the
cosine of their TF-IDF vectors, and those that come near it are checked word by word.
Files that state nothing inherit from the nearest folder with licence files, by joins on
folder paths.  Everything is DataFrame operations.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.session import reliable_checkpoint
from callboard.sources.tables import read_table

MIN_COSINE = 0.8
LICENCE_FILE = r"(?i)^(LICENSE|LICENCE|COPYING)(-[A-Z]+)?(\.txt|\.md)?\z"
SPDX_LINE = r"(?i)SPDX-License-Identifier:([^\r\n]*)"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class _Template(NamedTuple):
    """A notice or a text, with the word that fewest files hold."""

    number: int
    licence: str
    words: list[str]
    rarest: str

    def places_in(self, other: _Template) -> list[int]:
        n = len(self.words)
        return [i for i in range(len(other.words) - n + 1) if other.words[i : i + n] == self.words]


def _words(text: str) -> Column:
    """Runs of ASCII letters and digits, in lower case."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), "[^a-z0-9]+"), "")


def _passages(words: Column, templates: list[_Template]) -> Column:
    """Where a template may stand: its number, the passage's start and its words."""
    known = F.array(*[
        F.struct(
            F.lit(t.number).alias("template"),
            F.lit(t.rarest).alias("rarest"),
            F.lit(t.words.index(t.rarest)).alias("before"),
            F.lit(len(t.words)).alias("length"),
            F.lit(t.words[0]).alias("first"),
        )
        for t in templates
    ])
    at = lambda place: F.get(words, place)

    def begun(place: Column) -> Column:
        start = lambda t: place - t["before"]
        fits = lambda t: (t["rarest"] == at(place)) & (start(t) >= 0) & (start(t) + t["length"] <= F.size(words)) & (at(start(t)) == t["first"])
        passage = lambda t: F.struct(t["template"], start(t).alias("start"), F.slice(words, start(t) + 1, t["length"]).alias("words"))
        return F.transform(F.filter(known, fits), passage)

    rare = sorted({t.rarest for t in templates})
    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda place: at(place).isin(rare))
    return F.flatten(F.transform(places, begun))


def _near(passages: DataFrame, templates: DataFrame, held: DataFrame, files: int) -> DataFrame:
    """The passages (``template`` and ``passage``) whose cosine with their template is at least
    MIN_COSINE, by the words' numbers and how many files hold them."""
    weight = F.log((F.lit(files) + 1) / (F.coalesce("files", F.lit(0)) + 1)) + 1

    def vectors(texts: DataFrame, *keys: str) -> DataFrame:
        counted = texts.select(*keys, F.explode("words").alias("word")).groupBy(*keys, "word").agg(F.count("*").alias("n"))
        return counted.join(held, "word", "left").select(*keys, "word", (F.col("n") * weight).alias("value"))

    square = F.col("value") * F.col("value")
    theirs = vectors(templates, "template")
    lengths = theirs.groupBy("template").agg(F.sqrt(F.sum(square)).alias("length"))
    own = vectors(passages, "template", "passage")
    both = own.join(theirs.withColumnRenamed("value", "other"), ["template", "word"], "left")
    product = F.sum(F.col("value") * F.coalesce("other", F.lit(0.0))) / F.sqrt(F.sum(square))
    cosines = both.groupBy("template", "passage").agg(product.alias("product")).join(lengths, "template")
    return cosines.where(F.col("product") / F.col("length") >= MIN_COSINE).select("template", "passage")


def stated_licences(files: DataFrame, licences: DataFrame) -> DataFrame:
    """``file_id`` and ``licence`` of each licence that a file itself states.

    It does so if all words of the licence's notice or text stand in ``content`` in a row,
    though not within a longer notice or text of another licence, or if an SPDX line names
    it.  Case and everything but ASCII letters and digits only separate words.  Null
    contents state nothing.  ``licences`` is a short list, which the driver reads.
    """
    words = reliable_checkpoint(files.select("file_id", _words("content").alias("words")).where("size(words) > 0"))
    listed = licences.select("licence", F.explode(F.array("notice", "text")).alias("text")).select("licence", _words("text").alias("words"))
    rows = [r for r in listed.where("size(words) > 0").distinct().collect()]
    spark = files.sparkSession
    if not rows:
        return spark.createDataFrame([], "file_id bigint, licence string")
    held = reliable_checkpoint(
        words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("files"))
    )
    terms = spark.createDataFrame([(w,) for w in sorted({w for r in rows for w in r.words})], "word string")
    common = {r.word: r.files for r in held.join(F.broadcast(terms), "word").collect()}
    templates = [
        _Template(i, r.licence, r.words, min(r.words, key=lambda w: (common.get(w, 0), w))) for i, r in enumerate(rows)
    ]

    found = reliable_checkpoint(
        words.select("file_id", F.explode(_passages(F.col("words"), templates)).alias("at"))
        .select("file_id", "at.*")
        .withColumn("passage", F.sha2(F.array_join("words", " "), 256))
    )
    texts = spark.createDataFrame([(t.number, t.licence, t.words) for t in templates], "template int, licence string, words array<string>")
    different = found.groupBy("template", "passage").agg(F.first("words").alias("words"))
    near = _near(different, texts, held, files.count())
    same = different.join(near, ["template", "passage"]).join(F.broadcast(texts), ["template", "words"]).select("template", "passage")
    standing = found.join(same, ["template", "passage"]).select("file_id", "template", "start")

    # Where a template stands, so do those that it holds; these don't count.
    within = [
        (t.number, inner.number, place)
        for t in templates
        for inner in templates
        if t.licence != inner.licence and len(t.words) > len(inner.words)
        for place in inner.places_in(t)
    ]
    parts = spark.createDataFrame(within, "template int, inner int, place int")
    covered = standing.join(F.broadcast(parts), "template").select(
        "file_id", F.col("inner").alias("template"), (F.col("start") + F.col("place")).alias("start")
    )
    by_words = (
        standing.join(covered, ["file_id", "template", "start"], "left_anti")
        .join(F.broadcast(texts), "template")
        .select("file_id", "licence")
    )

    lines = F.explode(F.regexp_extract_all("content", F.lit(SPDX_LINE), F.lit(1)))
    named = files.select("file_id", lines.alias("line")).select(
        "file_id", F.explode(F.split("line", r"[\s()]+")).alias("name")
    )
    names = F.broadcast(licences.select("licence"))
    by_name = named.join(names, F.lower("name") == F.lower("licence")).select("file_id", "licence")
    return by_words.union(by_name).distinct()


def licences_of_files(files: DataFrame, licences: DataFrame) -> DataFrame:
    """Every file's licences: those it states, or else those that the licence files of the
    nearest folder with any state.

    Takes ``file_id``, ``repo_id``, ``path`` and ``content``, and ``licence``, ``notice`` and
    ``text``; other columns are ignored.  One row per file and licence, with
    ``inherited_from``, the folder ('' at the top), null for a file's own licences.  A file
    without a licence has one row with nulls.  Folders are compared with their case.
    """
    own = reliable_checkpoint(stated_licences(files, licences))
    places = files.select(
        "file_id",
        "repo_id",
        "path",
        F.regexp_replace("path", r"/?[^/]*\z", "").alias("folder"),
        F.regexp_extract("path", r"([^/]*)\z", 1).rlike(LICENCE_FILE).alias("licenses"),
    )
    stated = places.join(own, "file_id", "left")
    held = reliable_checkpoint(
        stated.where("licenses").groupBy("repo_id", F.col("folder").alias("above")).agg(F.collect_set("licence").alias("held"))
    )
    parts = F.split("folder", "/")
    upwards = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        places.select("repo_id", "folder")
        .distinct()
        .withColumn("above", F.explode(F.array_distinct(upwards)))
        .join(held, ["repo_id", "above"])
        .groupBy("repo_id", "folder")
        .agg(F.max_by(F.struct("above", "held"), F.length("above")).alias("nearest"))
        .select("repo_id", "folder", "nearest.above", F.explode("nearest.held").alias("inherited"))
    )
    silent = stated.where("licence is null").drop("licence").join(nearest, ["repo_id", "folder"], "left")
    columns = ["file_id", "repo_id", "path"]
    return (
        stated.where("licence is not null")
        .select(*columns, "licence", F.lit(None).cast("string").alias("inherited_from"))
        .union(silent.select(*columns, "inherited", "above"))
    )


def license_scan_job(spark: SparkSession, base: str) -> DataFrame:
    """The licences of all files of the ``source_files`` table."""
    return licences_of_files(read_table(spark, base, "source_files"), read_table(spark, base, "licences"))
