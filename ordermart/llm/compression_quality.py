"""Quality scores from compression with dictionaries of good and bad text.

Two zstandard dictionaries hold samples of text labelled good and bad.  Every
text is compressed with each, in short blocks so that its own history does not
drown the dictionary.  The difference of the compressed sizes, relative to the
text's length, is turned into a probability by a logistic curve fitted on
labelled rows; the curve also sees how well the text compresses at all, since
endless repetition is cheap with either dictionary.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import text_bytes
from ordermart.llm.sampling import sample_per_label

#: Bytes compressed at once, and of each dictionary; the compression level.
BLOCK, DICTIONARY, LEVEL = 2048, 448 * 1024, 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and the weights of the curve's features."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


@functools.lru_cache(maxsize=8)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=held, write_content_size=False)


def compressed_sizes(data: memoryview, good: bytes, bad: bytes) -> tuple[int, int]:
    """Bytes that a text takes with the good and with the bad dictionary."""
    with_good, with_bad = compressor(good).compress, compressor(bad).compress
    blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
    return sum(len(with_good(b)) for b in blocks), sum(len(with_bad(b)) for b in blocks)


def features(sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per text: 1, the normalised size difference alone and times the log
    length, the mean size over the length and its square, the log length."""
    length, scale = np.maximum(lengths, 1), np.log1p(np.minimum(lengths, 4096))
    difference = (sizes[:, 1] - sizes[:, 0]) / length
    ratio = sizes.sum(1) / 2 / length
    return np.stack([np.ones(len(length)), difference * 10, difference * scale, ratio,
                     ratio * ratio, scale], 1)


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Weighted logistic regression by damped Newton steps on standardised
    features (the first is constant), with a little shrinkage."""
    mean, spread = x.mean(0), x.std(0)
    mean[0], spread[spread < 1e-9] = 0, 1
    z, w, weight = (x - mean) / spread, np.zeros(x.shape[1]), weight / weight.sum()

    def loss(w: np.ndarray) -> float:
        return float(weight @ np.logaddexp(0, np.where(y == 1, -1, 1) * (z @ w)) + 5e-5 * w @ w)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (weight * (p - y)) + 1e-4 * w
        curve = (z * (weight * p * (1 - p))[:, None]).T @ z + 1e-4 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w -= step
    w /= spread
    w[0] -= mean[1:] @ w[1:]
    return tuple(float(v) for v in w)


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality",
                key: str = "doc_id", per_label: int = 1500) -> QualityModel:
    """Learn from about ``per_label`` labelled documents of each label, of
    which at most 8,000 characters each reach the driver.  Half of them, taken
    in turn, fill the dictionaries; the other half fit the curve, weighted so
    that the labels are as frequent as in the whole table.  With one label
    only, or none, every score is 0.5."""
    counts = {r[0]: r["count"] for r in labels.groupBy(label).count().collect()}
    chosen = (sample_per_label(labels.where(F.col(label).isin(0, 1)), label, key, per_label)
              .groupBy(key).agg(F.max(label).alias("__label")))
    at = F.pmod(F.xxhash64(F.lit("stretch"), F.col(key)), F.greatest(F.length(text) - 7999, F.lit(1)))
    rows = (docs.join(F.broadcast(chosen), key).where(F.length(text) > 0)
            .select(F.col("__label").alias("label"),
                    F.col(text).substr((at + 1).cast("int"), F.lit(8000)).alias("piece"),
                    F.xxhash64(text).alias("order")).distinct().toPandas())
    rows = rows.sort_values(["order", "piece"], ignore_index=True)
    pieces, y = [p.encode() for p in rows["piece"]], rows["label"].to_numpy(int)
    if len(np.unique(y)) < 2:
        return QualityModel(b"", b"", (0.0,) * 6)
    nth = np.where(y == 1, np.cumsum(y == 1), np.cumsum(y == 0))
    content = []
    for k in (1, 0):
        own = [pieces[i] for i in np.flatnonzero((y == k) & (nth % 2 == 1))]
        each = max(256, DICTIONARY // len(own))
        content.append(b"".join(p[:each] for p in own)[:DICTIONARY])
    rest = nth % 2 == 0 if (nth % 2 == 0).any() else np.ones(len(y), bool)
    test = [pieces[i] for i in np.flatnonzero(rest)]
    x = features(np.array([compressed_sizes(memoryview(p), *content) for p in test]),
                 np.array([len(p) for p in test]))
    y = y[rest]
    weight = np.where(y == 1, counts[1] / (y == 1).sum(), counts[0] / (y == 0).sum())
    return QualityModel(*content, fit_curve(x, y, weight))


def quality_column(text: str, model: QualityModel) -> Column:
    """Probability (double, 0 to 1) that a text is good, from the whole text.
    NULL and empty texts get what the curve gives for length 0."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        view = memoryview(np.ascontiguousarray(data))
        sizes = [compressed_sizes(view[a:b], model.good, model.bad) if model.good else (0, 0)
                 for a, b in zip(offsets[:-1], offsets[1:])]
        x = features(np.array(sizes).reshape(-1, 2), np.diff(offsets)) @ np.array(model.weights)
        return pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))), pa.float64())

    return score(text)
