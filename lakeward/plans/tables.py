"""Locating and loading the input tables of the taxi preset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "yellow_trips",
    "green_trips",
    "zone_lookup",
    "zone_feed",
    "run_events",
    "steward_actions",
    "table_history",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with the schema its files carry."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_source(path: str) -> str:
    """A file-stream source path matching exactly ``path``, whether it is a file or a folder.

    File streams treat a plain path as the partition base folder, which fails for a single
    file; a glob matching only that name (its last character as a one-letter class) lists the
    file itself, or the files inside a folder of that name.
    """
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]"
