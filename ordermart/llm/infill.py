"""Fill-in-the-middle transformation of texts.

A text is cut into units, words with the white space before them, and two unit
boundaries chosen by a hash of its key part it into prefix, middle and suffix.
The model then sees the middle last.

Boundaries are found eight bytes at a time: the UTF-8 bytes are viewed as
64-bit words, arithmetic on whole words marks the last byte of every unit, and
bit counts per word, summed up, lead straight to the word that holds a given
unit's end.  No text is scanned character by character and no list of units is
built, so a text of many megabytes costs no more per byte than a short one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import row_blocks, text_bytes

#: Bytes of text marked at once.
BLOCK = 8 << 20
_ONES = np.uint64(0x0101010101010101)
_HIGH, _LOW = _ONES * np.uint64(0x80), _ONES * np.uint64(0x7F)
_ONE, _BYTE = np.uint64(1), np.uint64(8)


def white_space_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space or one of 0x09 to 0x0D."""
    low = words & _LOW
    # Sums of seven-bit values stay within their byte.
    control = (low + _ONES * np.uint64(0x80 - 9)) & ~(low + _ONES * np.uint64(0x80 - 14)) & ~words
    other = words ^ (_ONES * np.uint64(32))
    space = ~(((other & _LOW) + _LOW) | other)
    return (control | space) & _HIGH


class Marks:
    """Marked bytes of a buffer, counted and found through sums per word."""

    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks
        self.total = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def before(self, place: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each place."""
        word = place >> 3
        inside = (_ONE << ((place & 7).astype(np.uint64) * _BYTE)) - _ONE
        return self.total[word] + np.bitwise_count(self.marks[word] & inside)

    def after_nth(self, nth: np.ndarray) -> np.ndarray:
        """The place behind the nth marked byte, counted from 1."""
        word = np.searchsorted(self.total, nth, side="left") - 1
        rest, left = nth - self.total[word] - 1, self.marks[word]
        for _ in range(7):
            left = np.where(rest > 0, left & (left - _ONE), left)
            rest = rest - 1
        lowest = left & (~left + _ONE)
        return word * 8 + (np.bitwise_count(lowest - _ONE) >> 3).astype(np.int64) + 1


def mark_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[Marks, Marks]:
    """Marks of the bytes that end a unit, and of those that begin a code
    point, for texts that lie one after another."""
    words = np.zeros(len(data) // 8 + 2, np.dtype("<u8"))
    words.view(np.uint8)[:len(data)] = data
    space = white_space_marks(words)
    follows = space >> _BYTE
    follows[:-1] |= space[1:] << np.uint64(56)
    ends = ~space & follows & _HIGH
    # Whatever it is, a text's last byte ends a unit.
    last = offsets[1:][np.diff(offsets) > 0] - 1
    np.bitwise_or.at(ends, last >> 3, np.uint64(0x80) << ((last & 7).astype(np.uint64) * _BYTE))
    return Marks(ends), Marks(~(words & ~(words << _ONE)) & _HIGH)


def cut_texts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Per text: its units, the code points of the prefix and of the middle.
    ``draws`` has two numbers per text; modulo one more than its units, they
    say after how many units the prefix and the middle end."""
    units, points = mark_texts(data, offsets)
    start = offsets[:-1]
    before = units.before(start)
    count = units.before(offsets[1:]) - before
    cuts = np.sort(draws % (count + 1)[:, None], axis=1)
    first = points.before(start)
    reached = []
    for cut in cuts.T:
        place = np.where(cut > 0, units.after_nth(np.maximum(before + cut, 1)), start)
        reached.append(points.before(place) - first)
    return np.stack([count, reached[0], reached[1] - reached[0]], 1)


def cut_column(text: Column, first: Column, second: Column) -> Column:
    """struct(n, prefix_chars, middle_chars) of a text and its two draws."""

    @F.arrow_udf("struct<n: long, prefix_chars: long, middle_chars: long>")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        draws = np.stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)], 1)
        found = [np.zeros((0, 3), np.int64)]
        for a, b in row_blocks(offsets, BLOCK):
            found.append(cut_texts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], draws[a:b]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T],
                                          names=["n", "prefix_chars", "middle_chars"])

    return cut(text, first, second)


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", into: str = "infill",
                   seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``docs`` with the struct column ``into``: n (units), form, prefix_chars,
    middle_chars and output.

    ``percent`` of the texts are transformed, and of these ``suffix_first``
    percent have the form ``spm`` (suffix, prefix, middle), the others ``psm``
    (prefix, suffix, middle), each part behind its mark ``<P>``, ``<S>`` or
    ``<M>``.  The rest is ``plain`` and unchanged, with NULL part lengths, as
    are empty texts and texts that contain a mark.  All draws come from the
    SHA-256 of seed and key, so reruns agree, and rows that repeat a key are
    cut by the same draws.  A NULL text counts as empty, a NULL key as an empty
    one.  A column named ``into`` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = F.contains(whole, F.lit("<P>")) | F.contains(whole, F.lit("<S>")) | F.contains(whole, F.lit("<M>"))
    form = (F.when((whole == "") | marked | (draw[2] % 100 >= percent), "plain")
            .when(draw[3] % 100 < suffix_first, "spm").otherwise("psm"))
    cut = docs.withColumn(into, F.struct(cut_column(F.col(text), draw[0], draw[1]).alias("cut"), form.alias("form")))
    form, ends = F.col(f"{into}.form"), F.col(f"{into}.cut.prefix_chars").cast("int")
    length = F.col(f"{into}.cut.middle_chars").cast("int")
    prefix = F.concat(F.lit("<P>"), F.substring(text, F.lit(1), ends))
    middle = F.concat(F.lit("<M>"), F.substring(text, ends + 1, length))
    suffix = F.concat(F.lit("<S>"), F.substring(text, ends + length + 1, F.length(text)))
    output = (F.when(form == "spm", F.concat(suffix, prefix, middle))
              .when(form == "psm", F.concat(prefix, suffix, middle)).otherwise(whole))
    parted = form != "plain"
    return cut.withColumn(into, F.struct(
        F.col(f"{into}.cut.n").alias("n"), form.alias("form"),
        F.when(parted, F.col(f"{into}.cut.prefix_chars")).alias("prefix_chars"),
        F.when(parted, F.col(f"{into}.cut.middle_chars")).alias("middle_chars"), output.alias("output")))


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from.  Its parts hold no marks, so
    cutting at the marks gives them back exactly."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
            .otherwise(output))
