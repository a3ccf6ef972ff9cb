"""The legacy packed mention text ``ENTITY---POLARITY---URL`` and its number format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "---"

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def split_packed(packed: Column) -> Column:
    """Fields of the packed text, split on the literal separator left to right."""
    return F.split(packed, SEPARATOR, -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of split parts, null when it does not exist."""
    return F.get(parts, index)


def polarity_of_field(text: Column) -> Column:
    """Polarity field to a double: every '--' becomes '-', then a decimal number or null."""
    repaired = F.regexp_replace(text, "--", "-")
    return F.when(repaired.rlike(_DECIMAL), repaired.try_cast("double"))


def shortest_decimal_text(x: Column) -> Column:
    """A double as the shortest text that reads back as it, positional, >= 1 fractional digit.

    0.0 -> '0.0', -0.5 -> '-0.5', 1e-05 -> '0.00001', 1e7 -> '10000000.0'.
    """
    s = x.cast("string")
    sci = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, sci, 1)
    lead = F.regexp_extract(s, sci, 2)
    frac = F.regexp_replace(F.regexp_extract(s, sci, 3), "0+$", "")
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    digits = F.concat(lead, frac)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exp - F.length(frac), F.lit(0))))
    int_len = exp + 1
    large = F.when(
        F.length(digits) <= int_len, F.concat(sign, whole, F.lit(".0"))
    ).otherwise(
        F.concat(sign, F.substring(digits, 1, int_len), F.lit("."),
                 F.substring(digits, int_len + 1, 400))
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(~s.contains("E"), s)
        .when(exp < 0, small)
        .otherwise(large)
    )


def pack(entity: Column, sentiment: Column, url: Column) -> Column:
    """The packed text of a typed mention; null when any part is null."""
    return F.concat(entity, F.lit(SEPARATOR), shortest_decimal_text(sentiment),
                    F.lit(SEPARATOR), url)
