"""Fill-in-the-middle against a plain regular expression.  All texts are made
up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from ordermart.llm import infill, queries

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    """n, form, prefix, middle and suffix by counting units one by one."""
    text = text or ""
    units, digest = UNIT.findall(text), hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50
    form = "plain" if plain else "spm" if h[3] % 100 < 80 else "psm"
    return len(units), form, "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])


def texts():
    rng = random.Random(5)
    parts = ["a", "é", " ", "\n", "\t", "\x08", "\x0b", "\x0e", "\x1f", "漢", "😀", "bcd", "\x00", "\x7f", " ", " "]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(70))) for _ in range(1500)]
    return [None, "", " ", "\n ", "a", " a", "a ", "<P> marked text here", "x" * 300_000, "ab " * 100_000,
            " " * 70_000, *made]


def test_cuts_and_outputs_equal_the_plain_way(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts())], "doc_id long, text string, infill string")
    done = infill.fill_in_middle(docs)
    assert done.columns == docs.columns
    seen = set()
    for r in done.withColumn("back", infill.restore_text(F.col("infill.output"), F.col("infill.form"))).collect():
        n, form, prefix, middle, suffix = expected(r.doc_id, r.text)
        output = {"plain": r.text or "", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
                  "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        lengths = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert tuple(r.infill) == (n, form, *lengths, output) and r.back == (r.text or "")
        seen.add(form)
    assert seen == {"plain", "psm", "spm"}


def test_digests_of_the_whole_table(spark, scratch_dir):
    rows = [(i, t, "x") for i, t in enumerate(texts()[:40])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch_dir}/documents.parquet")
    out = {r.doc_id: r for r in queries.infilled_documents(spark, scratch_dir).collect()}
    assert len(out) == len(rows)
    for doc_id, text, _ in rows:
        r = out[doc_id]
        assert (r.n, r.form) == expected(doc_id, text)[:2]
        assert r.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert (r.output_sha256 == r.restored_sha256) == (r.form == "plain")


def test_no_rows_give_no_rows(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id string, text string")).collect() == []
