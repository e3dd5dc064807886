"""Token sequences written in a shuffled training order.

Texts are encoded and cut into sequences of fixed length.  Sequences are
numbered through, and a keyed Feistel permutation gives each number a slot in
the global order: the network permutes a power of four, and numbers that fall
outside the range walk on along their cycle until they are inside.  Slots are
dealt by range to shards.  Every record has the same length, so a reader finds
any slot by its offset, reads on from there, and needs no index: the inverse
permutation tells which sequence a slot holds.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm import bpe
from ordermart.llm.arrays import row_blocks, text_bytes
from ordermart.llm.store import stored

#: Tokens of a sequence, and sequences of a shard.
SEQUENCE, SHARD = 512, 1 << 15
#: Waves in which shards are written at most, and shards that make one worthwhile.
WAVES, WAVE_SHARDS = 3, 4
#: Setting that frees a query's shuffle files as soon as it has ended.
FREE_SHUFFLE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROUNDS = 6
#: Runs that the tokenizer library is slow on.
LONG_RUN = re.compile(r"\S{2000}|\s{500}")


def round_value(half: np.ndarray, key: int, step: int) -> np.ndarray:
    x = half.astype(np.uint64) + np.uint64((key * 0x9E3779B97F4A7C15 + step * 0xD1B54A32D192ED03) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))).astype(np.int64)


def permute(numbers: np.ndarray, n: int, key: int, inverse: bool = False) -> np.ndarray:
    """A permutation of 0 .. n-1 chosen by ``key``, or its inverse."""
    half = max(1, -(-(max(n, 2) - 1).bit_length() // 2))
    mask, out = (1 << half) - 1, numbers.astype(np.int64).copy()
    left = np.arange(len(out))
    while len(left):
        a, b = out[left] >> half, out[left] & mask
        for step in (range(ROUNDS - 1, -1, -1) if inverse else range(ROUNDS)):
            if inverse:
                a, b = b ^ (round_value(a, key, step) & mask), a
            else:
                a, b = b, a ^ (round_value(b, key, step) & mask)
        out[left] = a << half | b
        left = left[out[left] >= n]
    return out


def slot_column(number: str | Column, n: int, key: int) -> Column:
    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(), n, key))

    return slot(number)


def encode_texts(texts: pa.Array, rank_file: bytes) -> list[np.ndarray]:
    """Ids of all texts.  The tokenizer library is fastest, but not on very
    long runs without or of nothing but white space; such texts go to the
    encoder that no run slows."""
    fast, found = library_encoder(rank_file), []
    for text in texts.to_pylist():
        if text and LONG_RUN.search(text):
            found.append(np.array(bpe.codec(rank_file).encode(text), np.uint16))
        else:
            found.append(np.array(fast.encode_ordinary(text or ""), np.uint16))
    return found


@functools.lru_cache(maxsize=2)
def library_encoder(rank_file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.codec(rank_file).ranks,
                             special_tokens={})


def encoded_once(docs: DataFrame, rank_file: bytes, name: str, text: str, key: str, length: int) -> DataFrame:
    """doc, ids (16-bit, as bytes), n_tokens and first_sequence of every row
    with tokens, stored.  Each task numbers its own sequences; the tasks'
    totals, one small row each, then give every task its offset."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in row_blocks(text_bytes(batch["text"])[1], 4 << 20):
                ids = encode_texts(batch["text"].slice(a, b - a), rank_file)
                size = np.array([len(i) for i in ids], np.int64)
                count = -(-size // length)
                first = number + np.cumsum(count) - count
                number += int(count.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(a, b - a), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(size),
                     pa.array(count), pa.array(first), pa.array(np.full(b - a, part), pa.int32())],
                    names=["doc", "ids", "n_tokens", "sequences", "first", "part"])

    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    doc_type = texts.schema["doc"].dataType.simpleString()
    encoded = stored(texts.mapInArrow(encode, f"doc {doc_type}, ids binary, n_tokens long, sequences long, "
                                              "first long, part int").where("n_tokens > 0"), name, "zstd")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(encoded.groupBy("part").agg(F.sum("sequences").alias("n"))
                     .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")), name)
    return encoded.join(offsets, "part").withColumn("first_sequence", F.col("first") + F.col("offset"))


def write_training_order(docs: DataFrame, rank_file: bytes, path: str, name: str, text: str = "text",
                         key: str = "doc_id", length: int = SEQUENCE, shard: int = SHARD,
                         seed: int = 1) -> DataFrame:
    """Write all sequences as shards into the new folder ``path``; return one
    row per sequence: doc_id, sequence (its place in the document), n_tokens,
    slot, shard and byte_offset.

    Ids are little-endian 16-bit numbers.  The end-of-text id (one above the
    vocabulary) fills up a document's last sequence and ends every record.
    Shards hold equal ranges of slots, in the order of their files' names; files
    without content are no shards.  Many shards are written in waves, so that only
    one wave's records are on the way at once.
    Texts without tokens have no sequence; rows that repeat an id and a text
    have one set of sequences each.  Sequences are numbered in the order in
    which the tasks read the table, so the same files read with the same
    settings give the same order.
    """
    end = bpe.codec(rank_file).size
    if end >= 1 << 16:
        raise ValueError("the vocabulary does not fit 16-bit ids")
    numbered = encoded_once(docs, rank_file, name, text, key, length)
    total = int(numbered.agg(F.sum("sequences")).head()[0] or 0)
    index = (numbered.withColumn("sequence", F.explode(F.sequence(F.lit(0), (F.col("sequences") - 1).cast("int"))))
             .withColumn("slot", slot_column(F.col("first_sequence") + F.col("sequence"), max(total, 1), seed))
             .select(F.col("doc").alias(key), "sequence",
                     F.least(F.lit(length), F.col("n_tokens") - F.col("sequence") * length).alias("n_tokens"), "slot",
                     F.expr(f"slot div {shard}").cast("int").alias("shard"),
                     (F.col("slot") % shard * (2 * (length + 1))).alias("byte_offset")))

    def cut(batches: Iterator[pa.RecordBatch], low: int, high: int) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(a, b - a) for batch in batches
                 for a, b in row_blocks(text_bytes(batch["ids"])[1], 8 << 20))
        for batch in parts:
            data, offsets = text_bytes(batch["ids"])
            ids, offsets = np.frombuffer(data.tobytes(), np.uint16), offsets // 2
            count = -(-np.diff(offsets) // length)
            first = np.cumsum(count) - count
            row = np.repeat(np.arange(len(count)), np.diff(offsets))
            filled = np.full(int(count.sum()) * length, end, np.uint16)
            filled[first[row] * length + np.arange(len(ids)) - offsets[row]] = ids
            owner = np.repeat(np.arange(len(count)), count)
            number = batch["first_sequence"].to_numpy()[owner] + np.arange(len(owner)) - first[owner]
            slot = permute(number, total, seed)
            now = (slot >= low) & (slot < high)
            filled = filled.reshape(-1, length)[now]
            records = pa.Array.from_buffers(pa.binary(), len(filled), [
                None, pa.py_buffer((np.arange(len(filled) + 1) * 2 * length).astype(np.int32)), pa.py_buffer(filled)])
            yield pa.RecordBatch.from_arrays([pa.array(slot[now]), records], names=["slot", "record"])

    spark, shards = docs.sparkSession, max(1, -(-total // shard))
    waves = max(1, min(WAVES, shards // WAVE_SHARDS))
    ends = [shards * k // waves * shard for k in range(waves + 1)]
    kept = spark.conf.get(FREE_SHUFFLE)
    spark.conf.set(FREE_SHUFFLE, "true")
    try:
        for low, high in zip(ends, ends[1:]):
            records = numbered.select("ids", "first_sequence").mapInArrow(
                functools.partial(cut, low=low, high=high), "slot long, record binary")
            # A shard's number is that of its partition, and so of its file, in every wave.
            (records.repartitionById(shards, F.expr(f"slot div {shard}").cast("int"))
             .sortWithinPartitions("slot").select(F.col("record").cast("string").alias("value"))
             .write.mode("append" if low else "error").option("lineSep", end.to_bytes(2, "little").decode("latin-1"))
             .option("encoding", "ISO-8859-1").text(path))
    finally:
        spark.conf.set(FREE_SHUFFLE, kept)
    return index


def read_sequences(spark: SparkSession, file: str, length: int = SEQUENCE) -> DataFrame:
    """position (within the shard) and ids of all records of one shard file,
    or of several files in the order of their names."""
    records = spark.sparkContext.binaryRecords(file, 2 * (length + 1))
    return (records.map(lambda r: np.frombuffer(r, "<u2")[:-1].tolist()).zipWithIndex()
            .map(lambda x: (x[1], x[0])).toDF("position long, ids array<int>"))
