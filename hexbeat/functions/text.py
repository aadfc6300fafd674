"""Text normalization and strict numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexbeat.functions.numbers import is_finite

# Label characters and their replacements in field names. Other accented characters are preserved.
LABEL_CHARACTERS = " àé"
FIELD_CHARACTERS = "_ae"

_INTEGER_REGEX = r"\A[+-]?[0-9]+\z"
_DECIMAL_REGEX = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def field_name(label: Column) -> Column:
    """Normalize a label to a field name: ``Vol dans / sur véhicule`` becomes ``vol_dans_sur_vehicule``."""
    # Use the root collation so that lowercasing does not depend on the JVM locale.
    lowercased = F.collate(F.lower(F.collate(label, "UNICODE")), "UTF8_BINARY")
    without_slashes = F.replace(lowercased, F.lit("/"), F.lit(""))
    return F.translate(
        F.replace(without_slashes, F.lit("  "), F.lit(" ")),
        LABEL_CHARACTERS,
        FIELD_CHARACTERS,
    )


def parse_integer(text: Column) -> Column:
    """Parse a string as a ``bigint``, or return null if invalid. Unlike a cast, this rejects surrounding whitespace."""
    return F.when(text.rlike(_INTEGER_REGEX), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a string as a finite ``double`` with ``.`` as the decimal separator, or return null if invalid."""
    # The condition always evaluates ``number``, so subexpression elimination parses it once for all three uses.
    number = F.when(text.rlike(_DECIMAL_REGEX), text.try_cast("double"))
    return F.when(is_finite(number), number)
