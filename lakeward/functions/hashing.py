"""Change-detection hashes and stable surrogate identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SEPARATOR = "||"


def hashdiff(*attrs: Column) -> Column:
    """Lower-case hex SHA-256 of the space-trimmed attributes joined by ``'||'``, NULL as ``''``."""
    parts = [F.coalesce(F.trim(a.cast("string")), F.lit("")) for a in attrs]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)


def stable_id(*parts: Column) -> Column:
    """A unique, partitioning-independent string id for a row, from the values that make it unique.

    NULL and the empty string hash differently, so ``(NULL, 'a')`` and ``('', 'a')`` never collide.
    """
    encoded = [F.coalesce(F.concat(F.lit("v:"), p.cast("string")), F.lit("null")) for p in parts]
    return F.sha2(F.concat_ws("\u001f", *encoded), 256)


def stable_id_expr(*parts: str) -> Column:
    """:func:`stable_id` over SQL expressions (column names or literals), built as one
    expression so the plan is constructed in a single call."""
    encoded = ", ".join(f"coalesce(concat('v:', CAST({p} AS STRING)), 'null')" for p in parts)
    return F.expr(f"sha2(concat_ws('\\u001f', {encoded}), 256)")
