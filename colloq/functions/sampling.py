"""Keyed record sampling.

A raw record is kept at rate ``r`` when the first 8 hex digits of
``md5('<seed>|<ngram field>|<year in decimal>')``, read as an unsigned 32-bit
integer, are below ``r * 2^32``. Records with equal n-gram and year are kept or
dropped together, whatever the partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_key(ngram: Column, year: Column, seed: int) -> Column:
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), ngram, year.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_sample(ngram: Column, year: Column, rate: float | Column, seed: int) -> Column:
    bound = (rate if isinstance(rate, Column) else F.lit(float(rate))) * F.lit(2.0**32)
    return sample_key(ngram, year, seed) < bound
