"""Column expressions for association scores (Bouma 2009).

pmi  = ln c12 + ln n - ln c1 - ln c2
npmi = -pmi / ln(c12 / n)

Both are NULL where undefined (a zero count, or a bucket with one pair), never
NaN or infinite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joint_probability(c12: Column, n: Column) -> Column:
    return F.when(n != 0, c12.cast("double") / n.cast("double"))


def pmi(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    defined = (c12 > 0) & (c1 > 0) & (c2 > 0) & (n > 0)
    return F.when(defined, F.log(c12) + F.log(n) - F.log(c1) - F.log(c2))


def npmi(pmi_value: Column, p12: Column) -> Column:
    log_p = F.when(p12 > 0, F.log(p12))
    return F.when(pmi_value.isNotNull() & (log_p != 0), -pmi_value / log_p)


def ranking_score(score: Column) -> Column:
    """Scores compare for ranking after rounding to 9 decimals, so that
    mathematically equal scores computed along different paths tie."""
    return F.round(score, 9)
