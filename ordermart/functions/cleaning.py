"""Cleaning rules for identifiers, labels, dates, amounts and flags.

Each function maps a column to a cleaned column with built-in expressions, so
the work stays inside whole-stage code generation.  NULL in gives NULL out
unless stated.  Casts use ``try_`` forms: text that cannot be parsed becomes
NULL instead of failing the job, and the quality checks count such values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = str | Column

# Event time layout of the order feed.
EVENT_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
# Order dates: text shaped like a slash date uses the first layout, the rest the second.
SLASH_DATE_SHAPE = "__/__/____%"
SLASH_DATE_FORMAT = "dd/MM/yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"
# Tokens that mean "true" for availability in the models (compared untrimmed).
MODEL_TRUTHY = ("1", "yes", "true")
# Tokens the reusable boolean rule accepts (compared after trimming).
MACRO_TRUTHY = ("true", "1", "yes", "y")
# Tier given to customers whose tier is missing.
DEFAULT_TIER = "Standard"
# Discounts above this percentage are rejected (set to NULL, not capped).
MAX_DISCOUNT_PCT = 60
AMOUNT_TYPE = T.DecimalType(12, 2)


def _c(col: ColumnLike) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_id(col: ColumnLike) -> Column:
    """Ids arrive padded with spaces; only spaces are removed."""
    return F.trim(_c(col))


def lower_trim(col: ColumnLike) -> Column:
    return F.lower(F.trim(_c(col)))


def upper_trim(col: ColumnLike) -> Column:
    return F.upper(F.trim(_c(col)))


def title_case(col: ColumnLike) -> Column:
    """Title case with words split at spaces, untrimmed."""
    return F.initcap(F.lower(_c(col)))


def compact_code(col: ColumnLike) -> Column:
    """Lower case with every space deleted: 'Credit Card' -> 'creditcard'."""
    return F.lower(F.translate(_c(col), " ", ""))


def default_tier(col: ColumnLike) -> Column:
    """Title-cased tier; a missing tier becomes 'Standard', an empty one stays empty."""
    return F.coalesce(title_case(col), F.lit(DEFAULT_TIER))


def phone_digits(col: ColumnLike) -> Column:
    """The last ten digits of a phone number; shorter numbers are not padded."""
    return F.right(F.regexp_replace(_c(col), r"[^0-9]", ""), F.lit(10))


def masked_name(customer_id: ColumnLike) -> Column:
    """A stand-in name built from the customer id."""
    return F.concat(F.lit("Customer_"), F.trim(_c(customer_id)))


def masked_email(email: ColumnLike) -> Column:
    """MD5 of the normalised email.  Unsalted: this hides, it does not anonymise."""
    return F.md5(F.lower(F.trim(_c(email))))


def clear_name(name: ColumnLike) -> Column:
    return F.initcap(F.trim(_c(name)))


def clear_email(email: ColumnLike) -> Column:
    return F.lower(F.trim(_c(email)))


def parse_event_time(col: ColumnLike) -> Column:
    return F.try_to_timestamp(_c(col), F.lit(EVENT_TIME_FORMAT))


def parse_mixed_date(col: ColumnLike, slash_format: str = SLASH_DATE_FORMAT,
                     other_format: str = ISO_DATE_FORMAT) -> Column:
    """Pick the layout by the text's shape; there is no fallback to the other."""
    c = _c(col)
    return F.when(c.like(SLASH_DATE_SHAPE), F.try_to_date(c, slash_format)) \
        .otherwise(F.try_to_date(c, other_format))


def clean_amount(col: ColumnLike) -> Column:
    """Trim, delete '$' and ',', cast to DECIMAL(12,2) rounding half up.
    Other currency symbols and 'N/A' give NULL; the sign is kept."""
    return F.translate(F.trim(_c(col)), "$,", "").try_cast(AMOUNT_TYPE)


def clean_quantity(col: ColumnLike) -> Column:
    """Integer quantity; zero becomes NULL, negatives stay, '2.5' is NULL."""
    return F.nullif(_c(col).try_cast(T.IntegerType()), F.lit(0))


def capped_discount(col: ColumnLike, limit: float = MAX_DISCOUNT_PCT) -> Column:
    """Discount percentage as FLOAT; a value above ``limit`` is rejected as NULL."""
    d = _c(col).try_cast(T.FloatType())
    return F.when(d > F.lit(limit), F.lit(None).cast(T.FloatType())).otherwise(d)


def truthy(col: ColumnLike, tokens: tuple[str, ...] = MODEL_TRUTHY, trim: bool = False) -> Column:
    """True when the lower-cased text is one of ``tokens``; anything else,
    NULL included, is false."""
    c = _c(col).cast(T.StringType())
    c = F.lower(F.trim(c) if trim else c)
    return F.coalesce(c.isin(*tokens), F.lit(False))


def flatten_tags(col: ColumnLike) -> Column:
    """JSON array text to 'a,b,c' by deleting brackets and double quotes."""
    return F.translate(_c(col), '[]"', "")


def try_float(col: ColumnLike) -> Column:
    return _c(col).try_cast(T.FloatType())


def try_int(col: ColumnLike) -> Column:
    return _c(col).try_cast(T.IntegerType())


def false_if_null(cond: Column) -> Column:
    """A comparison that is false, not NULL, when an operand is NULL."""
    return F.coalesce(cond, F.lit(False))


def customer_segment(successful_orders: ColumnLike) -> Column:
    """Value segment from the count of successfully paid orders."""
    n = _c(successful_orders)
    return (F.when(n >= 10, "Platinum").when(n >= 5, "Gold").when(n >= 2, "Silver")
            .otherwise("Bronze"))
