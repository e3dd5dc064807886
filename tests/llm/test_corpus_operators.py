"""Corpus operators against brute force, round trips and held-out rows.  All
texts are made up for the tests."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ordermart.llm import (bpe, chunk_dedup, compression_quality, fingerprint, language,
                           mixing, queries, token_shards, topk, warc)
from ordermart.sources.storage import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, extra string"


@pytest.fixture(scope="module")
def ranks():
    return queries.rank_file()


def documents(spark, texts, sources=("a",)):
    return spark.createDataFrame([(i, t, None, sources[i % len(sources)], len(t or ""), "x")
                                  for i, t in enumerate(texts)], DOCS)


def words(rng, n, vocabulary=3000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_encoding_equals_the_tokenizer_library(ranks):
    rng, codec = random.Random(1), bpe.codec(ranks)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    parts = ["'s", "'re", "'", " '", " ", "  ", "\n", "\t ", "the", "aa", "é", "12", "!", "<|endoftext|>",
             "\x1c", "\x85", " ", "漢字", "😀", "\U0003daf8"]
    texts = [None, "", "a" * 50_000, " " * 999, "ab" * 5000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)]
    ids, ends = codec.encode_all(pa.array(texts))
    for text, a, b in zip(texts, ends, ends[1:]):
        assert ids[a:b].tolist() == known.encode_ordinary(text or "")
    data, _ = codec.decode_all(ids)
    assert data.tobytes() == "".join(t or "" for t in texts).encode()


def test_encoded_columns_round_trip(spark, ranks):
    texts = [None, "", "It's  a\ntest", "漢字 " * 2000]
    df = documents(spark, texts).withColumn("ids", bpe.encode_column("text", ranks))
    out = df.withColumn("back", bpe.decode_column("ids", ranks)).orderBy("doc_id").collect()
    assert [bytes(r.back).decode() for r in out] == [t or "" for t in texts]


def test_tables_are_encoded_in_blocks(spark, ranks):
    texts = [None, "", "It's  a\ntest", "漢字 " * 200_000, "a b", "x" * 3_000_000, "c"]
    docs = documents(spark, texts).withColumnRenamed("extra", "a.b")
    out = bpe.encode_texts(docs, ranks)
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "a.b", "ids"]
    codec = bpe.codec(ranks)
    for row in out.collect():
        text = texts[row.doc_id]
        assert row.n_chars == len(text or "") and row["a.b"] == "x"
        assert row.ids == codec.encode(text or "")
    assert bpe.encode_texts(docs.where("false"), ranks).collect() == []


def test_digests_of_encoded_documents(spark, ranks, scratch_dir):
    texts = [None, "", "It's  a\ntest", "漢字 " * 2000, "x" * 9000, "a b"]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.codec(ranks).ranks, special_tokens={})
    out = {r.doc_id: tuple(r)[1:] for r in queries.encoded_documents(spark, scratch_dir).collect()}
    for i, text in enumerate(texts):
        ids = known.encode_ordinary(text or "")
        assert out[i] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                          hashlib.sha256((text or "").encode()).hexdigest())


def test_languages_are_learnt_and_texts_without_letters_are_not(spark):
    rng = random.Random(2)
    kinds = {"aa": "thowerndgi", "bb": "ßüzschäken", "cc": "çéàquiloêt"}
    rows = [(i, " ".join("".join(rng.choices(letters, k=6)) for _ in range(40)), lang)
            for i, (lang, letters) in enumerate(list(kinds.items()) * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language.fit_languages(df.where("doc_id < 120"), rounds=60)
    assert net.labels == sorted(kinds)
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 !?", None)], df.schema)
    out = df.unionByName(odd).withColumn("g", language.language_column("text", net)).collect()
    held = [r for r in out if 120 <= r.doc_id < 900]
    assert np.mean([r.g.lang == r.lang for r in held]) > 0.95
    assert [tuple(r.g) for r in out if r.doc_id >= 900] == [("und", 0.0)] * 3
    assert language.fit_languages(df.limit(0)) is None


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    good = [" ".join(words(rng, 80)) for _ in range(120)]
    bad = [" ".join(w + rng.choice(["$$$", "%%%"]) for w in words(rng, 80)) for _ in range(120)]
    df = documents(spark, [t for pair in zip(good, bad) for t in pair] + [None, ""])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(160)], "doc_id long, quality int")
    model = compression_quality.fit_quality(df, labels)
    out = df.withColumn("s", compression_quality.quality_column("text", model)).orderBy("doc_id").collect()
    assert all(0 <= r.s <= 1 for r in out)
    assert np.mean([(r.s >= 0.5) == (r.doc_id % 2 == 0) for r in out[160:240]]) > 0.95
    empty = compression_quality.fit_quality(df, labels.limit(0))
    assert df.select(compression_quality.quality_column("text", empty)).first()[0] == 0.5


def test_repeated_chunks_stay_at_their_first_place(spark):
    rng = random.Random(5)
    lines = [" ".join(words(rng, 12)) for _ in range(200)]
    passage = " ".join(words(rng, 60))
    texts = ["\n".join([*lines[:5], passage, *lines[5:9]]), "\n".join([lines[20], passage, lines[21]]),
             "\n".join(lines[30:50]), "\n".join(lines[30:50]), None, "", "\n\n\n", lines[60]]
    out = chunk_dedup.remove_repeated_chunks(documents(spark, texts), "chunks").orderBy("doc_id").collect()
    assert [out[i].text for i in (0, 2, 4, 5, 6, 7)] == [texts[i] for i in (0, 2, 4, 5, 6, 7)]
    assert out[1].text == "\n".join([lines[20], lines[21]]) and out[1].lines_removed == 1
    assert len(out[3].text) < len(texts[3]) / 2 and out[0].extra == "x"
    chunks = documents(spark, texts).select(chunk_dedup.line_chunks("text").alias("c")).collect()
    assert ["\n".join(c.content for c in r.c) for r in chunks] == [t or "" for t in texts]


def test_repeated_runs_of_short_lines_go_whole(spark):
    rng = random.Random(10)

    def lines(n, size=18):
        return [" ".join(words(rng, size)) for _ in range(n)]

    def short_words(n):
        return " ".join(rng.choices("abcdefgh", k=n))

    passages = [lines(n) for n in range(3, 11)] + [[short_words(20), short_words(28), "", short_words(5)]]
    around = [[lines(2), lines(3)] for _ in range(2 * len(passages))]
    texts = ["\n".join([*a, *p, *b]) for p, (a, b) in zip(passages * 2, around)]
    repeating, short = lines(1, 20) * 9, lines(3, 4)
    texts += ["\n".join(repeating), "\n".join(short), "\n".join(short), texts[0] + "\n"]
    out = chunk_dedup.remove_repeated_chunks(documents(spark, texts), "runs").orderBy("doc_id").collect()
    n = len(passages)
    assert [r.text for r in out[:n]] == texts[:n]
    assert [r.text for r in out[n:2 * n]] == ["\n".join([*a, *b]) for a, b in around[n:]]
    assert [(r.chunks_removed, r.lines_removed) for r in out[n:2 * n]] == [(1, len(p)) for p in passages]
    assert set(out[2 * n].text.split("\n")) == set(repeating) and 3 <= len(out[2 * n].text.split("\n")) < 9
    assert out[2 * n + 1].text == texts[2 * n + 1] and [r.text.strip() for r in out[2 * n + 2:]] == ["", ""]


def test_passages_of_equal_hash_are_compared_before_they_go(spark, monkeypatch):
    rng = random.Random(11)
    a, b = ("\n".join(" ".join(words(rng, 20)) for _ in range(4)) for _ in range(2))
    monkeypatch.setattr(chunk_dedup.F, "sha2", lambda content, bits: F.lit("ab" * 32))
    out = chunk_dedup.remove_repeated_chunks(documents(spark, [a, b]), "hashes").orderBy("doc_id").collect()
    assert [(r.text, r.chunks_removed, r.lines_removed) for r in out] == [(a, 0, 0), (b, 0, 0)]


def test_archives_round_trip_with_long_payloads(spark):
    rows = [(3, "u", "a" * 1000), (1, None, "b"), (2, "u", "a" * 1000), (4, "u", None), (5, "x\r\ny", ""),
            (6, "u", "\r\n\r\n" + "é" * 700)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = new_run_dir(spark, "archives")
    warc.write_archives(warc.decide_records(pages, "payloads"), path, chunk=64)
    out = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in out.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 2), 4: ("response", None),
        5: ("revisit", 4), 6: ("response", None)}
    for page, _, html in rows:
        body = (html or "").encode()
        assert out[page].payload_bytes == len(body)
        assert out[page].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()


def test_mix_reaches_targets_and_repeats_nothing_more_than_twice(spark):
    rng = random.Random(6)
    texts = [" ".join(words(rng, rng.randrange(1, 200))) for _ in range(300)] + [None, " "]
    docs = documents(spark, texts, sources=("a", "b", "b", "b", None))
    placed, pieces = mixing.mix(docs, "sizes", slot_words=100)
    taken = {r.key: r.n for r in pieces.groupBy("key").agg(F.sum("n_words").alias("n")).collect()}
    by_source = {}
    for r in placed.collect():
        assert taken.get(r.key, 0) <= 2 * r["size"]
        goal, total = by_source.setdefault(r.source_no, [r.target, 0])
        by_source[r.source_no] = [goal, total + taken.get(r.key, 0)]
    assert all(abs(goal - total) <= 1 for goal, total in by_source.values())
    assert mixing.share_targets([100, 100], [3, 1], 300) == [200, 100]
    mixed = mixing.mixed_documents(docs, "sizes")
    count = mixed.select(mixing.word_count("text").alias("n")).agg(F.sum("n")).first()[0]
    assert mixed.columns == docs.columns and count == sum(taken.values())
    assert mixing.mixed_documents(docs.limit(0), "sizes").count() == 0


def test_fingerprints_follow_the_share_of_common_text(spark):
    rng = random.Random(7)
    texts = [" ".join(words(rng, n)) for n in (400, 400, 3000, 60)] + [None, "short", "short"]
    out = fingerprint.compare_with_next(documents(spark, texts), "prints").orderBy("doc_id").collect()
    assert len(out) == len(texts) and out[5].fingerprint == out[6].fingerprint and out[4].fingerprint == ""
    for i, r in enumerate(out):
        own, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        k = len(own) // 4
        assert r.edited_sha256 == hashlib.sha256((own[:len(own) - k] + after[:k]).encode()).hexdigest()
    assert all(r.near_edited > 0.5 > r.near_next for r in out[:4]) and out[5].near_next == 1


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    values = rng.normal(0, 0.2, (400, 24)).astype(np.float32)
    values[50] = values[51]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (901, [float("nan")] * 24), (902, [None] * 24), (None, [0.1] * 24), (950, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>")
    out = topk.top_k(df, F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)), strip=90, block=3)
    got = {}
    for r in out.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(256 * values.astype(np.float64)).astype(int)
    for q in range(0, 400, 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort([np.arange(400), -score]) if i != q][:5]
        assert got.pop(q) == [(i, score[i]) for i in best]
    assert not got


def test_permutation_and_shards_give_every_sequence_back(spark, ranks):
    for n in (1, 2, 5, 1000):
        slots = token_shards.permute(np.arange(n), n, key=9)
        assert sorted(slots) == list(range(n))
        assert (token_shards.permute(slots, n, key=9, inverse=True) == np.arange(n)).all()
    rng = random.Random(9)
    texts = [" ".join(words(rng, n)) for n in (3, 40, 90, 200)] + [None, "", "same", "same"]
    path = new_run_dir(spark, "shards")
    index = token_shards.write_training_order(documents(spark, texts), ranks, path, "order", length=16, shard=20)
    rows, codec = index.collect(), bpe.codec(ranks)
    files = sorted(f for f in os.listdir(path.removeprefix("file:")) if f.startswith("part-"))
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    for r in rows:
        ids = codec.encode(texts[r.doc_id])[16 * r.sequence:16 * (r.sequence + 1)]
        with open(os.path.join(path.removeprefix("file:"), files[r.shard]), "rb") as f:
            f.seek(r.byte_offset)
            held = np.frombuffer(f.read(34), "<u2").tolist()
        assert held == ids + [codec.size] * (17 - len(ids)) and r.n_tokens == len(ids)
    first = token_shards.read_sequences(spark, f"{path}/{files[0]}", length=16)
    assert first.count() == min(20, len(rows))


def shuffled_bytes(spark):
    """Bytes of shuffle files on disk."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files, total = disk.getAllFiles().iterator(), 0
    while files.hasNext():
        file = files.next()
        total += file.length() if file.getName().startswith("shuffle") else 0
    return total


def test_shards_written_in_waves_leave_no_records_in_the_shuffle(spark, ranks):
    rng = random.Random(10)
    texts = [" ".join(words(rng, n)) for n in (3000, 400, 900, 2000)]
    path, before = new_run_dir(spark, "shards"), shuffled_bytes(spark)
    index = token_shards.write_training_order(documents(spark, texts), ranks, path, "order", length=16, shard=50)
    left = shuffled_bytes(spark) - before
    rows, codec, folder = index.collect(), bpe.codec(ranks), path.removeprefix("file:")
    files = [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.startswith("part-")]
    files = [f for f in files if os.path.getsize(f)]
    assert len(files) == max(r.shard for r in rows) + 1 > 12
    ids = [codec.encode(t) for t in texts]
    for r in rows:
        own = ids[r.doc_id][16 * r.sequence:16 * (r.sequence + 1)]
        with open(files[r.shard], "rb") as f:
            f.seek(r.byte_offset)
            assert np.frombuffer(f.read(34), "<u2").tolist() == own + [codec.size] * (17 - len(own))
    assert left < sum(map(os.path.getsize, files)) / 4
