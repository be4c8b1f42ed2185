"""Helper columns that can't clash with those of a user's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(df: DataFrame, *wanted: str) -> tuple[str, ...]:
    """The ``wanted`` names, each with underscores before it until no column of ``df`` has it."""
    taken = {name.lower() for name in df.columns}
    found = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return tuple(found)
