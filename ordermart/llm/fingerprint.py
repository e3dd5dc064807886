"""Fingerprints of documents from improbable features.

Every stretch of 16 bytes is a feature.  Its rarity follows from its entropy:
a table counts how many features of the whole corpus share each entropy.  The
rarest feature of every 96 successive ones, in short texts of every 8, is
selected and inserted into a chain of Bloom filters of 2048 bits, 160 features
to a filter.  Two fingerprints are as alike as their filters share bits beyond
chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.arrays import row_blocks, text_bytes
from ordermart.llm.store import stored

FEATURE, RUN, SHORT_RUN = 16, 96, 8
#: Texts of fewer features count as short.
SHORT = 8 * RUN
BITS, HASHES, PER_FILTER = 2048, 5, 160
#: Text handled at once, in bytes.
BLOCK = 1 << 20
#: c log2 c in 64ths of a bit, and its steps; a window's sum gives its entropy.
_WEIGHT = np.array([0] + [round(64 * c * np.log2(c)) for c in range(1, FEATURE + 1)], np.int32)
_STEP = np.diff(_WEIGHT)
LEVELS = int(_WEIGHT[-1]) // 16 + 1
_LATE = np.int64(1) << 62


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level, 0 (highest) to LEVELS - 1, of the feature beginning at
    each byte that has FEATURE bytes from it on."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, min(FEATURE, len(data))):
        same = (data[k:] == data[:-k]).view(np.uint8)
        before[k:] += same
        after[:-k] += same
    change = _STEP[before]
    change[FEATURE:] -= _STEP[after[:-FEATURE]]
    return np.cumsum(change)[FEATURE - 1:] // 16


def feature_bounds(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First feature of every row, and how many it has."""
    return offsets[:-1], np.maximum(np.diff(offsets) - FEATURE + 1, 0)


def rarity_table(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of every entropy level over all texts, 0 for the one that occurs
    least.  The table has a few hundred entries whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch[0])
            for a, b in row_blocks(offsets, BLOCK):
                part, own = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                if len(part) < FEATURE:
                    continue
                edge = np.zeros(len(part) + 1, np.int32)
                start, n = feature_bounds(own)
                np.add.at(edge, start, n > 0)
                np.add.at(edge, start + n, -(n > 0).astype(np.int32))
                levels = entropy_levels(part)
                total += np.bincount(levels[np.cumsum(edge)[:len(levels)] > 0], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS), pa.int32()), pa.array(total)],
                                         names=["level", "n"])

    counts = docs.select(text).mapInArrow(count, "level int, n long").groupBy("level").agg(F.sum("n")).collect()
    total = np.zeros(LEVELS, np.int64)
    for level, n in counts:
        total[level] = n
    return np.argsort(np.argsort(total, kind="stable")).astype(np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def select_features(data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the selected features in order, and the row of each.  A row
    shorter than a feature has its whole text as the only one, an empty row
    none."""
    start, n = feature_bounds(offsets)
    chosen = np.zeros(0, np.int64)
    if len(data) >= FEATURE:
        order = (rarity[entropy_levels(data)] << 40) + np.arange(len(data) - FEATURE + 1)
        least, width, picked = order, 1, []
        for run, own in ((SHORT_RUN, n < SHORT), (RUN, n >= SHORT)):
            while width < run:
                step = min(width, run - width)
                least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
                width += step
            runs = np.where(own, np.maximum(n - run + 1, 0), 0)
            owner = np.repeat(np.arange(len(n)), runs)
            picked.append(least[start[owner] + np.arange(len(owner)) - (np.cumsum(runs) - runs)[owner]])
        few = np.flatnonzero((n > 0) & (n < SHORT_RUN))
        picked.append(np.array([order[start[i]:start[i] + n[i]].min() for i in few], np.int64))
        chosen = np.concatenate(picked)
        chosen = np.unique(chosen & ((1 << 40) - 1))
    short = np.flatnonzero((n == 0) & (np.diff(offsets) > 0))
    padded = np.concatenate([data, np.zeros(FEATURE, np.uint8)])
    place = np.concatenate([chosen, start[short]])
    content = padded[place[:, None] + np.arange(FEATURE)]
    if len(short):
        tail = content[len(chosen):]
        tail[np.arange(FEATURE) >= np.diff(offsets)[short][:, None]] = 0
    hashed = np.full(len(place), FEATURE, np.uint64)
    for word in np.ascontiguousarray(content).view(np.uint64).T:
        hashed = mix(hashed * np.uint64(0x9E3779B97F4A7C15) + word)
    row = np.searchsorted(offsets, place, side="right") - 1
    order = np.argsort(row, kind="stable")
    return mix(hashed[order]), row[order]


def digests(texts: pa.Array, rarity: np.ndarray) -> list[np.ndarray]:
    """The chain of filters of every text: filters x BITS/8 bytes."""
    data, offsets = text_bytes(texts)
    out: list[np.ndarray] = []
    for a, b in row_blocks(offsets, BLOCK):
        hashed, row = select_features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], rarity)
        count = np.bincount(row, minlength=b - a)
        filters = -(-count // PER_FILTER)
        nth = np.arange(len(row)) - (np.cumsum(count) - count)[row]
        chain = (np.cumsum(filters) - filters)[row] + nth // PER_FILTER
        bits = np.zeros((int(filters.sum()), BITS), np.uint8)
        for k in range(HASHES):
            bits[chain, (hashed >> np.uint64(12 * k)).astype(np.int64) % BITS] = 1
        out += np.split(np.packbits(bits, axis=1), np.cumsum(filters)[:-1])
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: how well each filter of the shorter chain is found in the
    other, as the share of its possible bits in common beyond chance.  Two
    empty chains are alike, an empty and another are not."""
    if len(a) == 0 or len(b) == 0:
        return float(len(a) == len(b))
    if len(a) == len(b) and (a == b).all():
        return 1.0
    x, y = np.unpackbits(a, axis=1).astype(np.float32), np.unpackbits(b, axis=1).astype(np.float32)
    n, m = x.sum(1)[:, None], y.sum(1)[None]
    chance = n * m / BITS
    score = np.clip((x @ y.T - chance) / np.maximum(np.minimum(n, m) - chance, 1e-6), 0, 1)
    sides = [(score.max(k), w.ravel()) for k, w, own, other in ((1, n, a, b), (0, m, b, a)) if len(own) <= len(other)]
    return float(np.mean([np.average(best, weights=w) for best, w in sides]))


SUMMARY = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.binary()),
                     ("fingerprint", pa.binary()), ("edited_fingerprint", pa.binary()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64()),
                     ("part", pa.int32()), ("place", pa.string()), ("text", pa.string())])


def compare_rows(ids: list, texts: list[str], rarity: np.ndarray) -> list[dict]:
    """Summaries of all rows but the last, each against its successor."""
    chains = digests(pa.array(texts, pa.string()), rarity)
    edited = []
    for own, after in zip(texts, texts[1:]):
        k = len(own) // 4
        edited.append(own[:len(own) - k] + after[:k])
    others = digests(pa.array(edited, pa.string()), rarity)
    return [{"doc_id": i, "n_chars": len(t), "edited_sha256": hashlib.sha256(e.encode()).digest(),
             "fingerprint": a.tobytes(), "edited_fingerprint": c.tobytes(),
             "near_edited": likeness(a, c), "near_next": likeness(a, b)}
            for i, t, e, a, b, c in zip(ids, texts, edited, chains, chains[1:], others)]


def compare_with_next(docs: DataFrame, name: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint every text and an edited one, whose last quarter is replaced
    by the beginning of the next document's text, and compare.

    The next document is the one that follows in ascending id (NULL first,
    rows that repeat an id in the order of a hash of their texts); after the
    last comes the first.  NULL texts are empty.  Documents are dealt by range
    of ids; the first and last of each range are paired in a second step.
    """
    rarity = rarity_table(docs, text)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, texts, begun = TaskContext.get().partitionId(), [], [], False
        for batch in batches:
            ids += batch["id"].to_pylist()
            texts += [t or "" for t in batch["text"].to_pylist()]
            if not ids:
                continue
            rows = [] if begun else [{"doc_id": ids[0], "part": part, "place": "head", "text": texts[0]}]
            begun = True
            for a in range(0, len(ids) - 1, 1000):
                rows += compare_rows(ids[a:a + 1001], texts[a:a + 1001], rarity)
                yield pa.RecordBatch.from_pylist(rows, schema=SUMMARY)
                rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=SUMMARY)
            ids, texts = ids[-1:], texts[-1:]
        if begun:
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": ids[0], "part": part, "place": "tail", "text": texts[0]}], schema=SUMMARY)

    def join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for r in batch.to_pylist()
                    for row in compare_rows([r["id"], None], [r["text"], r["after"]], rarity)]
            yield pa.RecordBatch.from_pylist(rows, schema=SUMMARY)

    types = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
             "near_edited double, near_next double, part int, place string, text string")
    ordered = (docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text")))
    walked = stored(ordered.mapInArrow(walk, types), name)
    parts = walked.where("place = 'head'").select("part")
    around = Window.orderBy("part")
    following = parts.select("part", F.coalesce(F.lead("part").over(around), F.first("part").over(around)).alias("next"))
    heads = walked.where("place = 'head'").select(F.col("part").alias("next"), F.col("text").alias("after"))
    ends = (walked.where("place = 'tail'").select("part", F.col("doc_id").alias("id"), "text")
            .join(following, "part").join(heads, "next").select("id", "text", "after"))
    compared = walked.where("place is null").unionByName(ends.mapInArrow(join_ends, types))
    return compared.select("doc_id", "n_chars", F.lower(F.hex("edited_sha256")).alias("edited_sha256"),
                           F.base64("fingerprint").alias("fingerprint"),
                           F.base64("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next")
