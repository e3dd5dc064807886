"""Bounded samples of labelled rows, to train small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(key: str, parts: int = 3, part: int = 1) -> F.Column:
    """True for the rows kept for evaluation: those whose key, as text, has a
    CRC-32 with remainder ``part`` modulo ``parts``.  A NULL key is not held
    out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def sample_per_label(df: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each non-null label, or all if there are
    fewer.  A hash of ``key`` chooses them, so reruns take the same rows."""
    df = df.where(F.col(label).isNotNull())
    counts = df.groupBy(label).count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col(label) == F.lit(row[0]), min(1.0, per_label / row["count"])).otherwise(share)
    point = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return df.where(point < share)
