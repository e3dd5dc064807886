"""Hash keys for order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for a NULL part of a surrogate key, as the warehouse convention spells it.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 of the values joined by '-', a NULL part replaced by a sentinel, so
    (a, NULL) and (NULL, a) differ."""
    parts = [F.coalesce(_c(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def row_key(*cols: str | Column) -> Column:
    """MD5 of the non-NULL values joined by '|'; NULLs are skipped, so
    (a, NULL) and (NULL, a) collide."""
    return F.md5(F.concat_ws("|", *[_c(c) for c in cols]))
