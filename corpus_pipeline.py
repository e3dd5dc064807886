"""From raw documents to token ids, in five stages.

Every stage takes (spark, docs, tables_dir) and works on all that the one
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm import bpe, chunk_dedup, jaccard, language, mixing
from ordermart.llm.queries import rank_file, read_table
from ordermart.llm.store import stored


#: A text is in another language than its label says if the network is as sure.
#: On held-out rows with right labels it never contradicts one so surely.
SURE = 0.9


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no determinable language (no text, no letters), name
    the language of those that had none and correct clearly wrong labels.  If nothing is labelled, there
    is nothing to learn from and all documents with letters stay."""
    net = language.fit_languages(docs)
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    guessed = docs.withColumn("__guess", language.language_column("text", net))
    return (guessed.where(F.col("__guess.lang") != language.UNDETERMINED)
            .withColumn("lang", F.when(F.col("lang").isNull() | (F.col("__guess.score") >= SURE), F.col("__guess.lang"))
                        .otherwise(F.col("lang"))).select(*docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing
    but blank lines is left goes."""
    cleaned = chunk_dedup.remove_repeated_chunks(docs, "pipeline-chunks")
    return (cleaned.where((F.col("chunks_removed") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.when(F.col("chunks_removed") > 0, F.length("text").cast("long"))
                        .otherwise(F.col("n_chars"))).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near duplicates
    (Jaccard similarity of 0.8 or more over five-word shingles).  Rows that
    repeat an id with another text are documents of their own, with larger
    ids in this; of those that repeat the text too one stays.  Rows without an
    id are left alone."""
    version = F.xxhash64("text")
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id")
                      .agg(F.min(version).alias("__least"), F.max(version).alias("__most"))
                      .where("__least != __most").select("doc_id", "__least"), "pipeline-repeated-ids")
    rows = docs.where("doc_id is not null").withColumn("__row", F.col("doc_id"))
    if not repeated.isEmpty():
        own = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
        rows = (rows.join(repeated, "doc_id", "left")
                .withColumn("__row", F.when(F.col("__least") != version, own).otherwise(F.col("doc_id"))))
    groups = jaccard.near_duplicates(rows, "pipeline-near-duplicates", key="__row", n=5, percent=80)
    leading = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__row")).distinct()
    nth = F.row_number().over(Window.partitionBy("__row").orderBy(version))
    kept = (rows.join(leading, "__row", "left_semi")
            .withColumn("__nth", nth).where("__nth = 1").select(*docs.columns))
    return kept.unionByName(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and cut documents so that sources have their target weights."""
    mixed = mixing.mixed_documents(docs, "pipeline-sizes")
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs.select("doc_id", "source", "lang", "text"), rank_file())


STAGES = [
    ("language identification", identify_language),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
