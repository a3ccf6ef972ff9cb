"""Strict reading of JSON objects from text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_once(text: Column, schema: str) -> Column:
    """The object that ``text`` holds as a struct of ``schema``, null for anything else.

    The text is read as the first of two elements of an array, of which the second holds the text's
    hash. Anything after the object, a closing bracket included, ends the array early or adds
    elements, so that this one is not in its place.
    The result is generated (one row from one row): filters on its fields then stay above it and
    reuse the struct, where they would otherwise repeat the parse.
    """
    mark = F.xxhash64(text).cast("string")
    found = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_hash":"'), mark, F.lit('"}]')),
                        f"array<struct<{schema}, _hash string>>", _STRICT)

    def alone(found: Column) -> Column:
        return F.when((F.size(found) == 2) & F.get(found, F.lit(1))["_hash"].eqNullSafe(mark),
                      F.get(found, F.lit(0)))

    # As the argument of a function the parsed array is made once, not for each use of it.
    return F.explode(F.transform(F.array(F.when(text.rlike(r"^\s*\{"), found)), alone))
