"""Column expressions for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than space, tab, LF, CR and form
# feed. Vertical tab and no-break space are word characters.
WORD = r"[^ \t\n\r\f]+"

# Stop-list lines: a leading byte-order mark, then white space at both ends
# (space, tab, CR, LF, form feed, vertical tab) are removed.
BOM = "\ufeff"
EDGE_SPACE = r"^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$"


def words(text: Column) -> Column:
    """The words of ``text`` as an array, in order; empty for blank text."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def neighbor_pairs(tokens: Column) -> Column:
    """``w1 w2`` strings for each two neighboring tokens of an array."""
    n = F.size(tokens)
    return F.when(
        n >= 2,
        F.zip_with(
            F.slice(tokens, 1, n - 1),
            F.slice(tokens, 2, n - 1),
            lambda a, b: F.concat_ws(" ", a, b),
        ),
    ).otherwise(F.array().cast("array<string>"))


def clean_stop_line(line: Column) -> Column:
    """A stop-list line without its byte-order mark and edge white space."""
    without_bom = F.regexp_replace(line, "^" + BOM, "")
    return F.regexp_replace(without_bom, EDGE_SPACE, "")
