"""The corpus operators applied to whole tables.

Every function takes a session and the folder holding the Parquet tables
``documents``, ``pages``, ``embeddings`` and ``labels``, and returns one row
per input row unless it says otherwise.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    bpe,
    chunk_dedup,
    compression_quality,
    fingerprint,
    infill,
    language,
    mixing,
    token_shards,
    topk,
    toxicity,
    warc,
)
from ordermart.llm.arrays import row_blocks, text_bytes
from ordermart.llm.sampling import held_out
from ordermart.sources.storage import new_run_dir

#: Rank file read from the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Bytes of text encoded at once where only digests are kept.
ENCODED_AT_ONCE = 2 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rank_file(folder: str | None = None) -> bytes:
    """Content of the rank file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents outside
    the held-out third."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out("doc_id"))
    net = language.fit_languages(docs.where(~F.col("held_out")))
    return (docs.withColumn("guess", language.language_column("text", net))
            .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"),
                    F.col("guess.score").alias("score")))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every
    document.  Texts are encoded, decoded and hashed block by block in one
    step, so no task holds more than a block's ids or bytes."""
    ranks = rank_file()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = bpe.codec(ranks)
        for batch in batches:
            for a, b in row_blocks(text_bytes(batch["text"])[1], ENCODED_AT_ONCE):
                ids, ends = codec.encode_all(batch["text"].slice(a, b - a))
                data, byte_ends = codec.decode_all(ids)
                text_of_ids = [",".join(map(str, ids[x:y].tolist())) for x, y in zip(ends, ends[1:])]
                view, cuts = memoryview(data), byte_ends[ends].tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(ends[1:] - ends[:-1]),
                     pa.array([sha256(t.encode()).hexdigest() for t in text_of_ids]),
                     pa.array([sha256(view[x:y]).hexdigest() for x, y in zip(cuts, cuts[1:])])],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(digest, f"doc_id {key}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out
    third."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = compression_quality.fit_quality(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"),
                         compression_quality.quality_column("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    records = warc.decide_records(read_table(spark, tables_dir, "pages"), "page-payloads")
    path = new_run_dir(spark, "page-archives")
    warc.write_archives(records, path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id")


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from every document."""
    placed, pieces = mixing.mix(read_table(spark, tables_dir, "documents"), "document-sizes")
    taken = pieces.groupBy("source_no", "place").agg(F.sum("n_words").alias("taken"))
    return (placed.join(taken, ["source_no", "place"], "left")
            .select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
                    .alias("taken")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return topk.top_k(vectors, F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of its edited text, and how alike it
    is to that and to the next document."""
    return fingerprint.compare_with_next(read_table(spark, tables_dir, "documents"), "fingerprints")


def repeated_chunks_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return chunk_dedup.remove_repeated_chunks(docs, "line-chunks")


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token sequence of all documents lies in the shards written."""
    path = new_run_dir(spark, "token-shards")
    return token_shards.write_training_order(read_table(spark, tables_dir, "documents"), rank_file(),
                                             path, "token-order")


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut and turned round for fill-in-the-middle
    training, with digests of the output and of the text restored from it."""
    docs = infill.fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    output, form = F.col("infill.output"), F.col("infill.form")
    return docs.select(
        "doc_id", "infill.n", "infill.form", "infill.prefix_chars", "infill.middle_chars",
        F.sha2(output.cast("binary"), 256).alias("output_sha256"),
        F.sha2(infill.restore_text(output, form).cast("binary"), 256).alias("restored_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out
    quarter."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held = held_out("doc_id", 4, 2)
    model = toxicity.fit_toxicity(docs, labels.where(~held), "toxicity-sample")
    scored = docs.select("doc_id", held.alias("held_out"), toxicity.toxicity_column("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
