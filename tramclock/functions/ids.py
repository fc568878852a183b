"""Identifier parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

# An optional sign followed by decimal digits, nothing else (no spaces, no underscores, no line break).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def int32_from_text(text: Column) -> Column:
    """The text as a 32-bit signed integer, or null.

    Leading zeros are accepted ("0123" is 123). Empty text, letters, inner or outer spaces and values
    outside the 32-bit range give null, never an error, so one bad route id cannot fail a snapshot.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(IntegerType()))
