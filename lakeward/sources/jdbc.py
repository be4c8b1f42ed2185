"""Appending a conformed feed to a relational staging table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 10_000,
) -> None:
    """Append rows to ``table``; the driver class comes from ``properties`` (``driver``)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)
