"""Text normalisation and name similarity used by zone matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(c: Column) -> Column:
    """Upper-case, turn anything outside ``[A-Z0-9 ]`` into a space, collapse spaces, strip.

    NULL stays NULL. Accented letters become spaces after upper-casing, so ``'Fénwick'`` gives
    ``'F NWICK'``; the function is idempotent.
    """
    upper = F.upper(c)
    spaced = F.regexp_replace(upper, r"[^A-Z0-9 ]", " ")
    collapsed = F.regexp_replace(spaced, r" +", " ")
    return F.trim(collapsed)


def first_token(c: Column) -> Column:
    """Text before the first space; the whole value when it has none."""
    return F.substring_index(c, " ", 1)


def name_similarity(a: Column, b: Column) -> Column:
    """``round(1 - levenshtein(a, b) / max(len a, len b), 4)``; 0.0 for two empty names, NULL if a side is."""
    longest = F.greatest(F.length(a), F.length(b))
    ratio = F.lit(1.0) - F.levenshtein(a, b).cast("double") / longest.cast("double")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(longest == 0, F.lit(0.0))
        .otherwise(F.round(ratio, 4))
    )
