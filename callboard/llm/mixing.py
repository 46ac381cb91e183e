"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of equally long slots.  Slot ``i`` owns the ``i``-th van der
Corput point, the points are mapped through the cumulative target shares of the
sources, the slots of each source are ranked, and its shuffled words are dealt to
them in that order, in blocks.  So every stretch of the mix, however short, holds
the sources in nearly their target shares.

Everything is DataFrame operations.  Running totals are taken first within
cells of a source and then over the cells, so no task holds a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.llm.row_ids import ROW_ID, with_row_ids
from callboard.session import reliable_checkpoint
from callboard.sources.tables import read_table

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
# The mix holds this share of all words, and a source at most this often.
MIX_SHARE = 1.5
MAX_REPEATS = 2
SLOT_WORDS = 4096
MIN_SLOTS = 1024
SEED = 17
# Slots are ranked within ranges of this many, then over the ranges.
RANGE_SLOTS = 1 << 16

TIMES = "__times"


def word_count(text: str | Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source gives to the mix.

    The mix is shared out by weight; a source stops at MAX_REPEATS times its
    own words, and what it can't take is shared among the others by weight.
    Sources come in code point order, null last.  Columns: ``source``,
    ``number``, ``source_size``, ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("cap_per_weight", "number")
    filled = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.array(*map(F.lit, WEIGHTS))[F.col("number") % len(WEIGHTS)])
        .withColumn("cap", (F.col("source_size") * MAX_REPEATS).cast("double"))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * MIX_SHARE)
        # In this order each source either reaches its cap or, with all after
        # it, shares what the ones before it left.
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("cap").over(filled), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        .withColumn("full", F.col("level") >= F.col("cap_per_weight"))
        .withColumn("shared", F.min(F.when(~F.col("full"), F.struct("cap_per_weight", "number", "level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.col("shared.level") * F.col("weight")))
        .select("source", "number", "source_size", "target")
    )


def _slots(targets: DataFrame, n_slots: int) -> DataFrame:
    """The slots of each source: ``slot``, ``number``, ``block`` and the words
    ``[first_word, end_word)`` that the block takes from the source's line."""
    bits = n_slots.bit_length() - 1
    order = Window.orderBy("number")
    until = F.sum("target").over(order) / F.sum("target").over(Window.partitionBy())
    # Each source has one point for certain; the others follow the shares.
    end = F.col("number") + 1 + F.floor(until * (n_slots - F.count("*").over(Window.partitionBy())))
    ranges = targets.where("target > 0").withColumn("number_all", F.col("number"))
    ranges = ranges.withColumn("number", F.row_number().over(order) - 1).withColumn("end", end.cast("bigint"))
    ranges = ranges.withColumn("begin", F.coalesce(F.lag("end").over(order), F.lit(0)))
    ranges = ranges.withColumn("words", F.round("target").cast("bigint")).withColumn(
        "block_words", F.ceil(F.col("words") / (F.col("end") - F.col("begin")))
    )
    # Two steps, so that the points of a large source come from many tasks.
    parts = ranges.withColumn("part", F.explode(F.sequence("begin", F.col("end") - 1, F.lit(1 << 16)))).repartition("part")
    points = parts.withColumn(
        "point", F.explode(F.sequence("part", F.least(F.col("part") + (1 << 16), F.col("end")) - 1))
    )
    slots = points.select(
        F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("bigint").alias("slot"),
        F.col("number_all").alias("number"),
        (F.col("end") - F.col("begin")).alias("slots"),
        "words",
        "block_words",
    )
    # Blocks are whole words, so a source may have fewer blocks than slots; the
    # slots left empty lie evenly among the others.
    ranked = _ranked(slots).withColumn("blocks", F.ceil(F.col("words") / F.col("block_words")))
    return (
        ranked.withColumn("block", F.expr("rank * blocks div slots"))
        .where("blocks > 0 and (rank = 0 or (rank - 1) * blocks div slots < block)")
        .select(
            "slot",
            "number",
            "block",
            (F.col("block") * F.col("block_words")).alias("first_word"),
            F.least((F.col("block") + 1) * F.col("block_words"), F.col("words")).alias("end_word"),
        )
    )


def _ranked(slots: DataFrame) -> DataFrame:
    """The slots with their ``rank`` among those of their source, from 0."""
    ranges = slots.withColumn("range", F.floor(F.col("slot") / RANGE_SLOTS))
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("number", "range").count()
    before = before.select("number", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("number", "range").orderBy("slot")) - 1
    return ranges.withColumn("inside", inside).join(before, ["number", "range"]).withColumn("rank", F.col("before") + F.col("inside"))


def _lines(sizes: DataFrame, documents: int) -> DataFrame:
    """Each document's place ``start`` on its source's line of shuffled words."""
    cells = max(1, math.isqrt(documents))
    spread = sizes.withColumn("hash", F.xxhash64(F.lit(SEED), "doc_id")).withColumn("cell", F.pmod("hash", F.lit(cells)))
    inside = Window.partitionBy("number", "cell").orderBy("hash", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    over_cells = Window.partitionBy("number").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        spread.groupBy("number", "cell")
        .agg(F.sum("size").alias("cell_size"))
        .select("number", "cell", F.coalesce(F.sum("cell_size").over(over_cells), F.lit(0)).alias("offset"))
    )
    placed = spread.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return placed.join(offsets, ["number", "cell"]).withColumn("start", F.col("offset") + F.col("before"))


def mix_sources(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix, and what it takes of each document.

    The first table has a row for each document that a slot touches: ``slot``,
    ``doc_id``, ``source``, ``first_word`` and ``end_word`` of the document.  Read in
    the order of slots it is the training mix.  The second has one row per
    document: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` of its
    source and ``taken``, the words taken from it with repeats.

    A null text has size 0 and gives nothing; null sources are one source;
    repeated rows and null ids count each for themselves.  Other columns of the
    input are ignored, and the same input always gives the same mix.
    """
    sizes = reliable_checkpoint(
        docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), word_count("text").alias("size"))
    )
    targets = reliable_checkpoint(source_targets(sizes))
    documents, words = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    wanted = max(MIN_SLOTS, 4 * targets.count(), int(words * MIX_SHARE) // SLOT_WORDS)
    slots = _slots(targets, 1 << (wanted - 1).bit_length())

    numbered = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop(targets.source)
    lines = reliable_checkpoint(_lines(numbered, documents).withColumn("row", F.monotonically_increasing_id()))
    # A source's line is repeated until its target is reached.
    passes = F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1)
    block_words = slots.groupBy("number").agg(F.max(F.col("end_word") - F.col("first_word")).alias("block_words"))
    repeated = (
        lines.where("size > 0 and target > 0")
        .withColumn("pass", F.explode(passes))
        .withColumn("begin", F.col("start") + F.col("pass") * F.col("source_size"))
        .join(block_words, "number")
        .withColumn("block", F.explode(F.expr("sequence(begin div block_words, (begin + size - 1) div block_words)")))
    )
    mix = (
        repeated.join(slots, ["number", "block"])
        .withColumn("from", F.greatest("begin", "first_word") - F.col("begin"))
        .withColumn("until", F.least(F.col("begin") + F.col("size"), F.col("end_word")) - F.col("begin"))
        .where("from < until")
        .select("slot", "row", "doc_id", "source", F.col("from").alias("first_word"), F.col("until").alias("end_word"))
    )
    taken = mix.groupBy("row").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    per_document = lines.join(taken, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
    return mix.drop("row"), per_document


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, to the nearest whole
    number, with all their columns; repeats are further rows."""
    rows = with_row_ids(docs)
    _, taken = mix_sources(rows.select(F.col(ROW_ID).alias("doc_id"), "source", "text"))
    whole = F.round(F.col("taken") / F.col("size")).cast("int").alias(TIMES)
    times = taken.select(F.col("doc_id").alias(ROW_ID), whole).where(F.col(TIMES) > 0)
    repeated = rows.join(times.groupBy(ROW_ID).agg(F.max(TIMES).alias(TIMES)), ROW_ID)
    return repeated.withColumn(TIMES, F.explode(F.sequence(F.lit(1), TIMES))).select(docs.columns)


def mix_sources_job(spark: SparkSession, base: str) -> DataFrame:
    """What a mix of the ``documents`` table takes of each document."""
    _, taken = mix_sources(read_table(spark, base, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")
