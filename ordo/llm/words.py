"""Splitting texts into words with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column, drop: str = "") -> Column:
    """Runs of characters other than ASCII white space, without the characters in ``drop``; none for null.

    Splits at single spaces, which needs no regular expression.
    """
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r" + drop, "     ")
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def window_hashes(hashes: str, size: int) -> Column:
    """A hash of every run of ``size`` items of the array column ``hashes``; none if it is shorter."""
    starts = F.when(F.size(hashes) >= size, F.sequence(F.lit(0), F.size(hashes) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.col(hashes)[i + k] for k in range(size))))
