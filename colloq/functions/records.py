"""Column expressions for raw n-gram records: ``ngram TAB year TAB match_count ...``.

All checks are built-in expressions (regex match and ``try_cast``), so they run
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates the words of an n-gram: space, tab, LF, CR,
# form feed and vertical tab. A no-break space is not one of them.
NGRAM_SPACE = r" \t\n\r\f\x0B"

# An n-gram of exactly two words: no leading white space, trailing allowed.
TWO_WORDS = rf"^([^{NGRAM_SPACE}]+)[{NGRAM_SPACE}]+([^{NGRAM_SPACE}]+)[{NGRAM_SPACE}]*$"

# A base-10 integer with an optional sign, after spaces are trimmed.
# ``\z`` and not ``$``, which also matches before a final line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Reasons a raw record is diverted, in the order the tests run.
MISSING_FIELD = "missing_field"
BAD_YEAR = "bad_year"
BAD_COUNT = "bad_count"


def once_per_row(df, **columns: Column):
    """Add ``columns``, each computed once per row.

    The expressions go through a one-element generator: Catalyst then keeps
    them where they are instead of inlining them into every filter and
    projection that reads them (a filter does not share common
    subexpressions, so an inlined parse would run once per reference), and
    filters on them stay after a preceding repartition.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))


def record_fields(value: Column) -> Column:
    """The first three TAB-separated fields plus the unsplit rest."""
    return F.split(value, "\t", 4)


def checked_int(text: Column, type_name: str) -> Column:
    """``text`` trimmed of spaces as an integer of ``type_name``; NULL if it is
    not a base-10 integer or does not fit."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast(type_name))


def bucket_floor(value: Column, width: int) -> Column:
    """``floor(value / width) * width`` as an int, also for negative values.

    NULL where that is below the 32-bit range: such a year has no bucket.
    """
    wide = value.cast("long")
    return (wide - F.pmod(wide, F.lit(width))).try_cast("int")


def decade_of(year: Column) -> Column:
    return bucket_floor(year, 10)


def century_of(year: Column) -> Column:
    return bucket_floor(year, 100)


# A run of n-gram white space, the separator of ``ngram_words``.
SPACE_RUN = f"[{NGRAM_SPACE}]+"


def ngram_words(ngram: Column) -> Column:
    """The n-gram split on runs of white space, keeping empty ends: a leading
    separator gives an empty first element, a trailing one an empty last."""
    return F.split(ngram, SPACE_RUN, -1)


def is_two_words(words: Column) -> Column:
    """True for the split of an n-gram of exactly two words, with no leading
    white space and any trailing white space."""
    n = F.size(words)
    # Inner elements of the split are never empty; empty ends mark leading or
    # trailing white space.
    two = (F.get(words, 0) != "") & (
        ((n == 2) & (F.get(words, 1) != "")) | ((n == 3) & (F.get(words, 2) == ""))
    )
    return F.coalesce(two, F.lit(False))


def first_word(words: Column) -> Column:
    return F.get(words, 0)


def second_word(words: Column) -> Column:
    return F.get(words, 1)
