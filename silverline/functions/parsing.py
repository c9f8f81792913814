"""Strict text-to-value parsing.

Every parser returns NULL for text it does not accept instead of raising, so
the same expressions behave identically with ANSI mode on or off, and a bad
value can only ever fail the rule that checks it.  Patterns are anchored with
``\\A`` and ``\\z``: Java's ``$`` also matches before a final line terminator,
which would let ``"2024-01-01\\r"`` through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone-less ISO date, optionally followed by 'T' or a space and a time of day
# with up to six fraction digits.
ISO_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?"
# Optionally signed digits, with an optional point followed by digits.
SIGNED_DECIMAL_PATTERN = r"[+-]?[0-9]+([.][0-9]+)?"
# Optionally signed digits.
SIGNED_WHOLE_PATTERN = r"[+-]?[0-9]+"


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole of ``c`` matches ``pattern``; NULL for NULL input."""
    return c.rlike(r"\A(?:" + pattern + r")\z")


def parse_timestamp(c: Column) -> Column:
    """Zone-less ISO text to TIMESTAMP_NTZ; NULL unless it names a real instant.

    A date alone means midnight.  Values with an offset, epoch numbers and
    loose forms such as ``2025`` are rejected rather than guessed at.
    """
    return F.when(full_match(c, ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_decimal(c: Column, precision: int = 12, scale: int = 2) -> Column:
    """Trimmed, optionally signed decimal text to DECIMAL(p, s), rounded half up.

    NULL for anything else, including exponents, thousands separators,
    currency signs and values that do not fit.
    """
    t = F.trim(c)
    return F.when(full_match(t, SIGNED_DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_whole(c: Column, type_name: str = "int") -> Column:
    """Trimmed, optionally signed whole-number text to ``type_name``; NULL otherwise."""
    t = F.trim(c)
    return F.when(full_match(t, SIGNED_WHOLE_PATTERN), t.try_cast(type_name))


def split_fields(c: Column, sep: str = ",") -> Column:
    """Split at every ``sep`` with no quoting or trimming, keeping trailing empties.

    An empty string gives one empty field.  ``sep`` is taken literally.
    """
    import re

    return F.split(c, re.escape(sep), -1)
