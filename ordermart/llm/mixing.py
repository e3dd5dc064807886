"""Mixing sources to target weights along a low-discrepancy schedule.

Every source is a ring: its documents, shuffled by a hash, one after another,
counted in words.  A schedule of slots maps golden-ratio points through the
cumulated targets, so that any stretch of it holds the sources in proportion.
A source's slots, numbered in order, take equal blocks of words one after
another from its ring until the target is reached; a second time round repeats
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Words that a slot takes, slots numbered at once, and documents of a source
#: whose places are counted by one task.
SLOT_WORDS, SLOTS_AT_ONCE, CELL = 16384, 1 << 20, 1000
GOLDEN = (5 ** 0.5 - 1) / 2


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Words for each source: ``total`` by weight, none above ``most`` times
    its size, the excess going to the others by weight."""
    targets, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if total * weights[i] / weight >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = total * weights[i] / weight
            break
        for i in full:
            targets[i] = most * sizes[i]
            total -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def source_plan(sized: DataFrame, source: str, weights: tuple[float, ...], share: float) -> DataFrame:
    """One row per source, in code point order with NULL last: its size, its
    target and the whole words taken.  The driver sees one total per source."""
    totals = sized.groupBy(source).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r["size"] for r in totals]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes))
    rows = [(i, r[0], r["size"], t, round(t), r["n"]) for i, (r, t) in enumerate(zip(totals, targets))]
    return sized.sparkSession.createDataFrame(
        rows, "source_no int, name string, source_size long, target double, goal long, documents long")


def slot_schedule(plan: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """slot, source_no, turn (the slot's number within its source, from 0) and
    turns (all of the source).  Sources too small to be hit get one slot at
    the end."""
    spark = plan.sparkSession
    rows = plan.where("goal > 0").orderBy("source_no").collect()
    goals = np.array([r["goal"] for r in rows], float)
    numbers = np.array([r["source_no"] for r in rows], np.int32)
    slots = int(-(-goals.sum() // slot_words))
    edges = np.cumsum(goals) / max(goals.sum(), 1.0)

    def at(ids: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(edges, ids * GOLDEN % 1.0, side="right"), len(edges) - 1)

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in frame["id"]:
                ids = np.arange(start, min(start + SLOTS_AT_ONCE, slots))
                where = at(ids)
                turn = np.empty(len(ids), np.int64)
                for k in np.unique(where):
                    turn[where == k] = np.arange((where == k).sum())
                yield pd.DataFrame({"chunk": start, "slot": ids, "source_no": numbers[where], "turn": turn})

    starts = spark.range(0, max(slots, 0), SLOTS_AT_ONCE)
    drawn = starts.mapInPandas(draw, "chunk long, slot long, source_no int, turn long")
    held = drawn.groupBy("chunk", "source_no").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    turns = held.groupBy("source_no").agg(F.sum("n").alias("turns"))
    placed = (drawn.join(offsets.select("chunk", "source_no", "offset"), ["chunk", "source_no"])
              .join(turns, "source_no")
              .select("slot", "source_no", (F.col("turn") + F.col("offset")).alias("turn"), "turns"))
    missed = (plan.where("goal > 0").join(turns, "source_no", "left_anti")
              .select((F.lit(slots) + F.col("source_no")).cast("long").alias("slot"), "source_no",
                      F.lit(0).cast("long").alias("turn"), F.lit(1).cast("long").alias("turns")))
    return placed.unionByName(missed)


def place_documents(docs: DataFrame, plan: DataFrame, source: str, key: str) -> DataFrame:
    """Add each document's place in its source's ring (``place``: words before
    it) and the plan's columns.  Large sources are counted in cells of the
    shuffled order, so no task orders a whole source."""
    order = F.xxhash64(F.lit("shuffle"), F.col(key), F.col("size"))
    joined = (docs.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("name")))
              .withColumn("shuffled", order)
              .withColumn("cell", F.floor((F.shiftrightunsigned("shuffled", 1) / float(1 << 63))
                                          * F.ceil(F.col("documents") / CELL)).cast("long")))
    cells = joined.groupBy("source_no", "cell").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("source_no", "cell", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inner = (Window.partitionBy("source_no", "cell").orderBy("shuffled", F.col(key), "size")
             .rowsBetween(Window.unboundedPreceding, -1))
    return (joined.withColumn("inner", F.coalesce(F.sum("size").over(inner), F.lit(0)))
            .join(offsets, ["source_no", "cell"])
            .withColumn("place", F.col("offset") + F.col("inner"))
            .drop("cell", "inner", "offset", "shuffled", "documents", "name"))


def mix_pieces(placed: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per stretch of a document that a slot takes: the columns of
    ``placed``, slot, round (0, then 1 for repeats), first_word and n_words."""
    turns = schedule.groupBy("source_no").agg(F.max("turns").alias("turns"))
    start = F.col("place") + F.col("round") * F.col("source_size")
    rounds = (placed.where("size > 0").join(F.broadcast(turns), "source_no")
              .withColumn("block", F.ceil(F.col("goal") / F.col("turns")))
              .withColumn("round", F.explode(F.array(F.lit(0), F.lit(1))))
              .withColumn("start", start).withColumn("end", F.least(start + F.col("size"), F.col("goal")))
              .where("start < end")
              .withColumn("turn", F.explode(F.expr("sequence(start div block, (end - 1) div block)")))
              .drop("turns"))
    first = F.greatest("start", F.col("turn") * F.col("block"))
    last = F.least("end", (F.col("turn") + 1) * F.col("block"))
    return (rounds.join(schedule.select("source_no", "turn", "slot"), ["source_no", "turn"])
            .withColumn("first_word", first - F.col("start")).withColumn("n_words", last - first)
            .drop("start", "end", "turn", "block"))


def mix(docs: DataFrame, name: str, text: str = "text", source: str = "source", key: str = "doc_id",
        weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
        slot_words: int = SLOT_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix ``share`` times all words of ``docs``.  Returns the documents with
    their places, and the pieces that the slots take.

    Sources in code point order, NULL last, have the weights in turn; none
    gives more than twice its size.  Documents without words are placed but
    never taken.  Sizes are stored under ``name``, so that the texts are read
    once.
    """
    sized = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                               word_count(text).alias("size")), name)
    plan = source_plan(sized, "source", weights, share)
    placed = place_documents(sized, plan, "source", "key")
    return placed, mix_pieces(placed, slot_schedule(plan, slot_words))


def mixed_documents(docs: DataFrame, name: str, text: str = "text", source: str = "source",
                    key: str = "doc_id", **settings) -> DataFrame:
    """The columns of ``docs``, one row per document and round in which the
    mix takes words of it.  Only the last document of a source's last round
    is cut; it ends with the last word taken."""
    _, pieces = mix(docs, name, text, source, key, **settings)
    taken = (pieces.groupBy("key", "size", "place", "round").agg(F.sum("n_words").alias("n_words"))
             .groupBy("key", "size").agg(F.sort_array(F.collect_list(F.struct("place", "round", "n_words")))
                                         .alias("__takes"))
             .withColumnsRenamed({"key": "__of", "size": "__words"}))
    # Rows that repeat a key and a size share their takes, each its part.
    order = Window.partitionBy("__key", "__size").orderBy(F.xxhash64(text))
    numbered = (docs.withColumn("__key", F.col(key)).withColumn("__size", word_count(text))
                .withColumn("__nth", F.row_number().over(order)))
    places = F.array_sort(F.array_distinct(F.transform("__takes", lambda t: t["place"])))
    words = F.regexp_extract_all(text, F.lit(f"({WORD}[\\x20\\x09-\\x0D]*)"), F.lit(1))
    cut = F.rtrim(F.array_join(F.slice(words, F.lit(1), F.col("__take.n_words").cast("int")), ""))
    joined = numbered.join(taken, F.col("__key").eqNullSafe(F.col("__of")) & (F.col("__size") == F.col("__words")))
    return (joined.withColumn("__place", F.get(places, F.col("__nth") - 1))
            .withColumn("__take", F.explode(F.filter("__takes", lambda t: t["place"] == F.col("__place"))))
            .withColumn(text, F.when(F.col("__take.n_words") >= F.col("__size"), F.col(text)).otherwise(cut))
            .select(*docs.columns))
