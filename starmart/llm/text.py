"""Column expressions the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def whole(text: str | Column = "text") -> Column:
    """The text itself, the empty string for NULL."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and nothing else changed; pure ASCII texts take the quick built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def non_empty(parts: Column) -> Column:
    """`parts` without empty strings; only the first and last part of a split can be empty."""
    return F.array_remove(parts, "")


def digest(*columns: Column) -> Column:
    """128 bits of hash as two longs, so that trillions of keys stay apart."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(7), *columns).alias("b"))


def with_columns_of(df: DataFrame, **columns: Column) -> DataFrame:
    """`df` reduced to the given columns, so that any other column or name it carries is harmless."""
    return df.select(*[c.alias(name) for name, c in columns.items()])
