"""Licence detection in source trees.

Each file is compared with licence templates by the cosine of their TF-IDF vectors:
its lines with short notices, its passages with standard headers and short licences,
and the whole file with full licence texts.  The best template above a threshold is the
file's own licence.  A file without one inherits from the licence file in the nearest
directory above it.  Everything is DataFrame operations: only passages
that may match are shuffled, to look up how common their words are, and directories
look up their ancestors by equi-joins on paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from functools import reduce
from operator import or_
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.session import reliable_checkpoint

# Notices by which files refer to common licences, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
MIN_COSINE = 0.8

# Full licence texts, and in ``headers`` those that files open with, by SPDX identifier.
LICENCE_TEXTS = Path(__file__).parent / "licence_texts"
# Texts of up to so many words are also looked for inside of files.
HEADER_WORDS = 400

# Names of files that license their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)[^/]*$"

_WORD = r"[^a-z0-9]+"


def _terms(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _words(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), _WORD), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _document_frequencies(files: DataFrame, terms: list[str]) -> DataFrame:
    """How many files hold each word: ``word`` and ``files``.  Words of one file are
    left out, as any word looked up has at least one; ``terms`` are always kept."""
    words = files.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    held = words.groupBy("word").agg(F.count("*").alias("files"))
    return reliable_checkpoint(held.where((F.col("files") > 1) | F.col("word").isin(terms)))


class _Template:
    """A licence text as a vector of length one."""

    def __init__(self, name: str, text: str, weight: dict[str, float], held: dict[str, int]):
        self.name = name
        counts = Counter(_terms(text))
        self.words = counts.total()
        length = math.sqrt(sum((n * weight[t]) ** 2 for t, n in counts.items()))
        self.unit = {t: n * weight[t] / length for t, n in counts.items()}
        # Words without any of these can't come near.
        self.needed, share = [], 0.0
        for t in sorted(counts, key=lambda t: (held.get(t, 0), t)):
            if share <= 1 - MIN_COSINE**2 + 1e-9:
                self.needed.append(t)
                share += self.unit[t] ** 2

    def may_match(self, words: Column) -> Column:
        """False only if the cosine is below MIN_COSINE whatever else the words are:
        it can't exceed the length of the template's part that they hold."""
        squares = F.create_map(*[F.lit(x) for t, v in self.unit.items() for x in (t, v * v)])
        held = F.array_intersect(words, F.array(*map(F.lit, self.unit)))
        return F.aggregate(held, F.lit(0.0), lambda total, w: total + squares[w]) >= MIN_COSINE**2 - 1e-9


def _passages(lines: Column, notices: list[_Template], texts: list[_Template]) -> Column:
    """What may match a template: lines, passages from the start of a line on that are as
    long as the template, and the whole file."""
    either = lambda words, templates: reduce(or_, [t.may_match(words) for t in templates])
    none = F.array().cast("array<array<string>>")

    def inside(words: Column, t: _Template) -> Column:
        # Each line has a word, so this many lines are enough.
        passage = lambda i: F.slice(F.flatten(F.slice(lines, i, t.words)), 1, t.words)
        starts = F.transform(F.sequence(F.lit(1), F.size(lines)), passage)
        return F.when(t.may_match(words), F.filter(starts, t.may_match)).otherwise(none)

    def longer(words: Column) -> Column:
        whole = F.when(either(words, texts), F.array(words)).otherwise(none)
        return F.concat(whole, *[inside(words, t) for t in texts if t.words <= HEADER_WORDS])

    return F.concat(F.filter(lines, lambda line: either(line, notices)), _let(F.flatten(lines), longer))


def own_licences(files: DataFrame, notices: dict[str, str] = TEMPLATES) -> DataFrame:
    """Adds ``own_licence`` and ``score``, the best template's cosine with any line or
    passage or the whole file, both null below MIN_COSINE; of equal scores the first name wins."""
    texts = sorted(notices.items())
    texts += [(path.stem, path.read_text()) for path in sorted(LICENCE_TEXTS.rglob("*.txt"))]
    terms = sorted({t for _, text in texts for t in _terms(text)})
    total = files.count()
    frequencies = _document_frequencies(files, terms)
    held = {r.word: r.files for r in frequencies.where(F.col("word").isin(terms)).collect()}
    weight = {t: math.log((total + 1) / (held.get(t, 0) + 1)) + 1 for t in terms}
    templates = [_Template(name, text, weight, held) for name, text in texts]

    needed = F.array(*[F.lit(t) for t in sorted({t for x in templates for t in x.needed})])
    lines = F.filter(F.transform(F.split("text", r"[\r\n]+"), _words), lambda line: F.size(line) > 0)
    found = _let(lines, lambda x: F.when(F.arrays_overlap(F.flatten(x), needed), _passages(x, templates[: len(notices)], templates[len(notices) :])))
    marked = reliable_checkpoint(
        files.withColumns({"row": F.monotonically_increasing_id(), "passages": found}).drop("text")
    )

    # Many files hold the same notice, which is compared once.
    passages = marked.select("row", F.explode("passages").alias("words")).withColumn(
        "passage", F.sha2(F.array_join("words", " "), 256)
    )
    units = pa.table({"word": terms, "units": [[x.unit.get(t, 0.0) for x in templates] for t in terms]})
    vectors = (
        passages.groupBy("passage")
        .agg(F.first("words").alias("words"))
        .select("passage", F.explode("words").alias("word"))
        .groupBy("passage", "word")
        .agg(F.count("*").alias("n"))
        .join(frequencies, "word", "left")
        .join(F.broadcast(files.sparkSession.createDataFrame(units)), "word", "left")
        .withColumn("value", F.col("n") * (F.log((total + 1) / (F.coalesce("files", F.lit(1)) + 1)) + 1))
    )
    names = sorted({x.name for x in templates})
    length = F.sqrt(F.sum(F.col("value") * F.col("value")))
    cosines = [
        F.struct((F.coalesce(F.sum(F.col("value") * F.col("units")[i]), F.lit(0.0)) / length).alias("score"),
                 F.lit(-names.index(x.name)).alias("place"), F.lit(x.name).alias("name"))
        for i, x in enumerate(templates)
    ]
    scores = vectors.groupBy("passage").agg(F.array_max(F.array(*cosines)).alias("best"))
    best = (
        passages.select("row", "passage")
        .join(scores.where(F.col("best.score") >= MIN_COSINE), "passage")
        .groupBy("row")
        .agg(F.max("best").alias("best"))
        .select("row", F.col("best.name").alias("own_licence"), F.col("best.score").alias("score"))
    )
    return marked.drop("passages").join(best, "row", "left").drop("row")


def license_scan(files: DataFrame, id_column: str = "doc_id", path_column: str = "path", text_column: str = "text") -> DataFrame:
    """The licence of every file.

    Columns: the id, ``path``, ``own_licence`` and ``score`` by the file's own
    text, ``licence`` (its own, or else that of the licence file in the nearest
    directory above) and ``licence_path`` (where it was found).  A null text has
    no licence of its own, a null path inherits none, repeated rows stay, and
    other columns are ignored.  Of several licence files in a directory, the
    first by path counts.
    """
    given = files.select(
        F.col(id_column).alias("id"), F.col(path_column).alias("path"), F.col(text_column).alias("text")
    )
    scored = own_licences(given).withColumn("directory", F.regexp_replace("path", r"(^|/)[^/]*$", ""))
    scored = reliable_checkpoint(scored)  # it is read three times, without the texts
    licensed = (
        scored.where(F.col("own_licence").isNotNull() & F.col("path").rlike(LICENCE_FILE))
        .groupBy("directory")
        .agg(F.min(F.struct("path", "own_licence")).alias("source"))
        .withColumnRenamed("directory", "ancestor")
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        scored.where("directory is not null")
        .select("directory")
        .distinct()
        .withColumn("ancestor", F.explode(F.array_distinct(above)))
        .join(licensed, "ancestor")
        .groupBy("directory")
        .agg(F.max_by("source", F.length("ancestor")).alias("source"))
    )
    own = F.col("own_licence").isNotNull()
    return scored.join(nearest, "directory", "left").select(
        F.col("id").alias(id_column),
        "path",
        "own_licence",
        "score",
        F.coalesce("own_licence", "source.own_licence").alias("licence"),
        F.when(own, F.col("path")).otherwise(F.col("source.path")).alias("licence_path"),
    )
