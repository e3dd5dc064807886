"""Stages of the corpus pipeline, on texts made up for the tests."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from ordermart.llm import language

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], DOCS)


def prose(rng, *sizes):
    return "\n".join(" ".join(f"w{rng.randrange(3000)}" for _ in range(n)) for n in sizes)


def test_exact_copies_go_whole(spark):
    rng = random.Random(1)
    texts = [prose(rng, *(rng.randrange(1, 30) for _ in range(n))) for n in range(1, 25)]
    texts += [prose(rng, 90), prose(rng, 3, 4, 0, 5), "\n\n" + prose(rng, 30, 0, 0, 40, 0)]
    docs = documents(spark, enumerate(texts * 3))
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == list(enumerate(texts))


def test_unlike_texts_of_one_id_stay(spark):
    rng = random.Random(2)
    one, two, three = (prose(rng, 60) for _ in range(3))
    rows = [(1, one), (1, two), (1, two), (1, one + " more"), (2, three), (3, two), (4, three)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(spark, rows), "").collect()
    texts = sorted(r.text.removesuffix(" more") for r in kept)
    assert texts == sorted([one, two, three]) and {r.doc_id for r in kept if r.text == three} == {2}


def test_clearly_wrong_languages_are_corrected(spark):
    rng = random.Random(3)
    kinds = {"aa": "thowerndgi", "bb": "ßüzschäken"}
    rows = [(i, " ".join("".join(rng.choices(letters, k=6)) for _ in range(40)), lang, "a", 0)
            for i, (lang, letters) in enumerate(list(kinds.items()) * 60)]
    wrong = [(i, text, "bb" if i == 0 else None if i == 1 else lang, "a", 0) for i, text, lang, _, _ in rows]
    out = corpus_pipeline.identify_language(spark, spark.createDataFrame(wrong, DOCS), "").collect()
    assert {r.doc_id: r.lang for r in out} == {r[0]: r[2] for r in rows}


def test_a_filter_on_the_language_runs_the_network_once(spark):
    net = language.new_network(["de", "en"])
    docs = spark.range(4).select("id", F.concat(F.lit("text "), "id").alias("text"))
    known = docs.withColumn("guess", language.language_column("text", net)).where("guess.lang != 'und'").select("id", "guess.*")
    assert known._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert known.count() == 4
