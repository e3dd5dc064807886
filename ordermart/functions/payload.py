"""Parsing of JSON payload text into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.sources.schemas import CORRUPT_FIELD, ORDER_ITEMS


def with_parsed_payload(df: DataFrame, text_col: str, schema: T.StructType,
                        out: str = "payload") -> DataFrame:
    """Add ``out``: the payload parsed with ``schema``, or NULL when the text
    is not a complete, valid JSON object.

    A field of an unexpected shape (text where an object belongs, say) is NULL
    and leaves the others alone.
    """
    parsed = F.from_json(F.col(text_col), schema,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD})
    return df.withColumn(out, F.when(payload_is_valid(text_col), parsed))


def payload_is_valid(text_col: str | Column) -> Column:
    """True when the text is one complete JSON object with nothing after it."""
    col = F.col(text_col) if isinstance(text_col, str) else text_col
    # A list of the text and one more element has two, unless something
    # follows the object.
    alone = F.json_array_length(F.concat(F.lit("["), col, F.lit(",0]"))) == 2
    return F.coalesce(F.json_object_keys(col).isNotNull() & alone, F.lit(False))


def json_path(text_col: str, path: str) -> Column:
    """Text at a JSON path, NULL when missing or the document is invalid."""
    return F.get_json_object(F.col(text_col), path)


def whole_json_path(text_col: str, field: str) -> Column:
    """Text of a top-level field, NULL when it is missing or the text is not
    one complete object: as the only element of a list, text after the object
    makes the list invalid."""
    text = F.rtrim(F.col(text_col), F.lit(" \t\r\n"))
    listed = F.concat(F.lit("["), text, F.lit("]"))
    return F.when(F.endswith(text, F.lit("}")), F.get_json_object(listed, f"$[0].{field}"))


def parse_items(items_text: Column) -> Column:
    """The items list as an array of structs with string leaves.

    A lone object counts as a one-element list; missing or invalid text gives
    NULL.  Elements are parsed one by one, so one that is not an object has
    NULL fields and leaves the others alone.
    """
    lone = F.ltrim(items_text).startswith("{")
    listed = F.when(lone, F.concat(F.lit("["), items_text, F.lit("]"))).otherwise(items_text)
    return F.transform(F.from_json(listed, "array<string>"),
                       lambda item: F.from_json(item, ORDER_ITEMS.elementType))
