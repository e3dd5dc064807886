"""Keep the latest row per key.

The latest row is chosen with ``max`` over a struct whose leading fields are
the ordering columns.  As an aggregate it combines map-side before the
shuffle, so a hot key (for example the NULL id of every broken payload) is
reduced to one row per input partition instead of landing whole in one task,
as a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str],
                   carry: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``key`` (NULL keys form one group): the row with
    the greatest ``order_by`` values, compared left to right, so later fields
    break ties of earlier ones.  ``carry`` columns come along from that row.

    Output columns: ``key``, then ``order_by``, then ``carry``.
    """
    fields = [*order_by, *[c for c in carry if c not in order_by]]
    packed = F.struct(*[F.col(c) for c in fields])
    return (df.groupBy(key).agg(F.max(packed).alias("__latest"))
            .select(key, *[F.col(f"__latest.{c}").alias(c) for c in fields]))
