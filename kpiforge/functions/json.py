"""JSON payload leaves as typed Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^-?[0-9]+$"


def integer_text(text: Column) -> Column:
    """A BIGINT from text holding an integer; NULL for any other text or overflow."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def is_json(text: Column) -> Column:
    """Whether a text is one JSON value from its beginning to its end, null aside.

    Spark's readers stop at the end of a value and pass over what follows, so the text is read
    inside a list and inside an object; whatever could end one early breaks the other.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    held = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "struct<value:string>")["value"]
    return F.coalesce((F.size(listed) == 1) & held.isNotNull(), F.lit(False))


def json_integer(payload: Column, path: str) -> Column:
    """Integer at a JSON path.

    An integer number or a string holding one is read; a missing path, JSON null,
    an object, an array, a fraction or other text gives NULL.
    """
    return integer_text(F.get_json_object(payload, path))


def json_integer_list(payload: Column, path: str, field: str) -> Column:
    """``array<bigint>`` of ``field`` of every element of the JSON array at ``path``.

    A missing path or a value that is not an array gives an empty array; elements
    that are not objects, or whose field is not an integer, give NULL entries.
    """
    elements = F.from_json(F.get_json_object(payload, path), "array<string>")  # each by itself, so an odd one spoils no other
    as_ints = F.transform(elements, lambda e: json_integer(e, f"$.{field}"))
    return F.coalesce(as_ints, F.array().cast("array<bigint>"))
