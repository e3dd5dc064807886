"""Removal of passages that repeat across documents, by content-defined chunks
of lines.

A chunk starts at every line and ends as soon as it is as long as a passage,
and another ends at every line and starts as late as that allows.  Together
they cover every line of every repeated run of lines that is as long, wherever
it stands and whatever is around it.  Blank lines do not count.

Shorter repeats of several lines are found by chunks that a rolling hash over
the hashes of the last two lines cuts alike in most places, and a short text
of several lines is a chunk as a whole.  Chunks that occur more than once are
found by their SHA-256, compared line by line with the text at their first
place and, where they are equal, removed everywhere else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.store import stored

#: On average, every so many lines end a chunk of the rolling hash.
LINES = 3
#: Lines of more words than this together, or of as many characters, are a passage.
WORDS, LONG_LINE = 50, 250


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_chunks(text: str, lines: int = LINES, long_line: int = LONG_LINE) -> Column:
    """array<struct(start, lines, content)>: a text cut by the rolling hash,
    in order.  Joined by newlines, the contents are the text again."""

    def cut(all_lines: Column) -> Column:
        n = F.size(all_lines)
        marks = F.transform(all_lines, lambda x: F.struct(F.xxhash64(x).alias("hash"),
                                                          (F.length(x) >= long_line).alias("long")))

        def starts(marks: Column) -> Column:
            def begins(i: Column) -> Column:
                last, this = F.get(marks, i - 1), F.get(marks, i)
                rolled = F.xxhash64(F.get(marks, i - 2)["hash"], last["hash"])
                return (i == 0) | last["long"] | this["long"] | (F.pmod(rolled, F.lit(lines)) == 0)
            return F.concat(F.filter(F.sequence(F.lit(0), n - 1), begins), F.array(n))

        def contents(at: Column) -> Column:
            def chunk(i: Column) -> Column:
                start, count = F.get(at, i), F.get(at, i + 1) - F.get(at, i)
                return F.struct(start.alias("start"), count.alias("lines"),
                                F.array_join(F.slice(all_lines, start + 1, count), "\n").alias("content"))
            return F.transform(F.sequence(F.lit(0), F.size(at) - 2), chunk)

        return bind(bind(marks, starts), contents)

    return bind(text_lines(text), cut)


def passage_chunks(text: str, long_line: int = LONG_LINE) -> Column:
    """array<struct(start, lines, content)>: from every line the fewest lines
    that are a passage, and the fewest up to every line.  A text of several
    lines that is shorter than a passage is one chunk.  Contents have no blank
    lines."""
    # Words, characters and lines are summed in one number; a passage has at
    # most WORDS + 1 lines that are not blank.
    word, most = 1 << 42, WORDS + 1

    def weight(line: Column) -> Column:
        size = F.length(line)
        count = (F.when(size < long_line, F.least(F.regexp_count(line, F.lit(r"\S+")), F.lit(most)))
                 .when(line.rlike(r"\S"), most).otherwise(0))
        return F.when(count > 0, count * F.lit(word) + F.least(size, F.lit(long_line)) * F.lit(256) + 1).otherwise(F.lit(0))

    def reached(total: Column) -> Column:
        return (total >= most * word) | (total % F.lit(word) >= long_line * 256)

    def needed(weights: Column) -> Column:
        """How many of the first lines are a passage, 0 if all are not."""
        return F.aggregate(weights, F.lit(0).cast("long"), lambda s, x: F.when(reached(s), s).otherwise(s + x),
                           lambda s: F.when(reached(s), s % 256).otherwise(F.lit(0)))

    def chunks(full: Column) -> Column:
        weights = full["weight"]

        def spans(weights: Column) -> Column:
            def after(_: Column, i: Column) -> Column:
                return bind(needed(F.slice(weights, i + 1, F.lit(most))),
                            lambda count: F.when(count > 0, i * F.lit(256).cast("long") + count))

            def before(_: Column, i: Column) -> Column:
                near = F.slice(weights, F.greatest(i - WORDS, F.lit(0)) + 1, F.least(i + 1, F.lit(most)))
                return bind(needed(F.reverse(near)),
                            lambda count: F.when(count > 0, (i + 1 - count) * F.lit(256) + count))

            return F.array_compact(F.array_union(F.transform(weights, after), F.transform(weights, before)))

        def chunk(first: Column, count: Column) -> Column:
            start = F.get(full, first)["no"]
            return F.struct(start.alias("start"), (F.get(full, first + count - 1)["no"] - start + 1).alias("lines"),
                            F.array_join(F.slice(full, first + 1, count)["line"], "\n").alias("content"))

        def contents(found: Column) -> Column:
            several = F.when(F.size(full) > 1, F.array(chunk(F.lit(0), F.size(full))))
            return F.when(F.size(found) > 0, F.transform(
                found, lambda x: chunk((x / 256).cast("int"), (x % 256).cast("int")))).otherwise(several)

        return bind(bind(weights, spans), contents)

    numbered = F.transform(text_lines(text), lambda x, i: F.struct(i.alias("no"), x.alias("line"), weight(x).alias("weight")))
    return F.coalesce(bind(F.filter(numbered, lambda x: x["weight"] > 0), chunks), F.array())


def same_lines(a: Column, b: Column) -> Column:
    """Whether two arrays of lines are equal but for blank lines."""
    def full(lines: Column) -> Column:
        return F.filter(lines, lambda x: x.rlike(r"\S"))
    return (a == b) | (full(a) == full(b))


def remove_repeated_chunks(docs: DataFrame, name: str, text: str = "text", key: str = "doc_id",
                           lines: int = LINES, long_line: int = LONG_LINE) -> DataFrame:
    """``docs`` without its repeated passages, plus chunks_removed (runs of
    lines) and lines_removed (columns of these names are replaced).

    The first place of a chunk is in the document of the smallest id; ids that
    are no whole numbers are compared as text and come before numbers.  Rows
    that repeat an id and a text count as one document and keep the same
    lines.  Every line removed stays at an earlier place.  A text may lose all
    its lines and be empty then; NULL stays NULL.  Documents that lose nothing
    keep their text unchanged.
    """
    docs = docs.drop("chunks_removed", "lines_removed")
    ident = [F.col(key).cast("string").alias("doc"), F.xxhash64(text).alias("version")]
    short = F.filter(line_chunks(text, lines, long_line), lambda c: (c["lines"] > 1) & c["content"].rlike(r"\S"))
    hashed = F.transform(F.concat(short, passage_chunks(text, long_line)), lambda c: F.struct(
        c["start"].alias("start"), c["lines"].alias("lines"),
        F.unhex(F.substring(F.sha2(c["content"], 256), 1, 32)).alias("hash")))
    chunks = docs.select(*ident, F.explode(hashed).alias("chunk")).select("doc", "version", "chunk.*")
    order = F.struct(F.col("doc").try_cast("decimal(38,0)").alias("number"), "doc", "version", "start", "lines")
    seen = stored(chunks.groupBy("hash").agg(F.min(order).alias("first"), F.count("*").alias("places"))
                  .where("places > 1").select("hash", "first"), name)
    # Where a passage goes on repeating itself, its first place stays whole.
    same = F.col("first.doc").eqNullSafe(F.col("doc")) & (F.col("first.version") == F.col("version"))
    begin = F.when(same, F.greatest("start", F.col("first.start") + F.col("first.lines"))).otherwise(F.col("start"))
    # Both sides of these joins grow with the corpus, so they are merged and
    # never broadcast.
    copies = (chunks.join(seen.hint("merge"), "hash")
              .select("doc", "version", "start", "lines", begin.alias("begin"), "first")
              .where("begin < start + lines"))
    pairs = (copies.groupBy("doc", "version", F.col("first.doc").alias("from_doc"), F.col("first.version").alias("from_version"))
             .agg(F.min("first.start").alias("low"), F.max(F.col("first.start") + F.col("first.lines")).alias("high"),
                  F.collect_set(F.struct("start", "lines", "begin", F.col("first.start").alias("from"),
                                         F.col("first.lines").alias("count"))).alias("places")))
    # A copy gets the lines of the first place, once for each document they are in.
    sources = docs.select(F.col(key).cast("string").alias("source"), F.xxhash64(text).alias("source_version"),
                          F.col(text).alias("source_text"))
    quoted = F.slice(text_lines("source_text"), F.col("low") + 1, F.col("high") - F.col("low"))
    gone = stored(sources.join(pairs.hint("merge"), F.col("source").eqNullSafe(F.col("from_doc"))
                               & (F.col("source_version") == F.col("from_version")))
                  .groupBy(F.col("doc").alias("__of"), F.col("version").alias("__at"))
                  .agg(F.collect_set(F.struct("low", "places", quoted.alias("quoted"))).alias("__gone")), name)
    joined = docs.withColumns({"__doc": F.col(key).cast("string"), "__version": F.xxhash64(text)}).join(
        gone.hint("merge"), F.col("__doc").eqNullSafe(F.col("__of")) & (F.col("__version") == F.col("__at")), "left")

    def repeated(all_lines: Column) -> Column:
        """Numbers of the lines that an earlier place has too."""
        def of_source(g: Column) -> Column:
            equal = F.filter(g["places"], lambda p: same_lines(
                F.slice(all_lines, p["start"] + 1, p["lines"]),
                F.slice(g["quoted"], p["from"] - g["low"] + 1, p["count"])))
            return F.flatten(F.transform(equal, lambda p: F.sequence(p["begin"], p["start"] + p["lines"] - 1)))
        return F.array_distinct(F.flatten(F.transform("__gone", of_source)))

    def rest(all_lines: Column) -> Column:
        def without(lost: Column) -> Column:
            left = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), lost)
            return F.struct(F.array_join(F.transform(left, lambda i: F.get(all_lines, i)), "\n").alias("text"),
                            F.size(F.array_except(lost, F.transform(lost, lambda i: i + 1))).alias("runs"),
                            F.size(lost).alias("lines"))
        return bind(repeated(all_lines), without)

    cleaned = joined.withColumn("__rest", F.when(F.col("__gone").isNotNull(), bind(text_lines(text), rest)))
    return cleaned.select(
        *[F.coalesce("__rest.text", text).alias(text) if c == text else F.col(c) for c in docs.columns],
        F.coalesce("__rest.runs", F.lit(0)).alias("chunks_removed"),
        F.coalesce("__rest.lines", F.lit(0)).alias("lines_removed"))
