"""Passage removal and mixing accept text ids and any further column."""

from pyspark.sql import functions as F

from ordermart.llm.chunk_dedup import remove_repeated_chunks
from ordermart.llm.mixing import mixed_documents

NAMES = ["doc", "version", "gone", "key", "size", "takes", "start", "hash", "place", "round"]


def test_clashing_columns_and_text_ids(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([("b7", f"own\n{passage}", "web"), ("a1", passage, "web"), (None, None, None)],
                                 "doc_id string, text string, source string")
    wide = docs.withColumns({n: F.lit(n) for n in NAMES})
    left = remove_repeated_chunks(wide, "names")
    assert left.columns == [*wide.columns, "chunks_removed", "lines_removed"]
    assert {r.doc_id: r.text for r in left.collect()} == {"a1": passage, "b7": "own", None: None}
    mixed = mixed_documents(wide, "names")
    assert mixed.columns == wide.columns
    assert {(r.doc_id, r.takes) for r in mixed.collect()} == {("a1", "takes"), ("b7", "takes")}
