"""Preparing raw trip facts: timestamp detection, schema conformance, validation and lineage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from lakeward.context import RunContext
from lakeward.functions.temporal import minutes_between, utc_date

PICKUP_CANDIDATES = ("tpep_pickup_datetime", "lpep_pickup_datetime", "pickup_datetime")
DROPOFF_CANDIDATES = ("tpep_dropoff_datetime", "lpep_dropoff_datetime", "dropoff_datetime")


def first_present(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """The first candidate column that exists in ``df`` (exact name), else ``None``."""
    present = set(df.columns)
    for name in candidates:
        if name in present:
            return name
    return None


def as_timestamp(df: DataFrame, name: str) -> Column:
    """A column as a timestamp; text that does not parse becomes NULL instead of failing."""
    if isinstance(df.schema[name].dataType, TimestampType):
        return F.col(name)
    return F.col(name).try_cast("timestamp")


def standardize_timestamps(
    df: DataFrame,
    start_candidates: Sequence[str] = PICKUP_CANDIDATES,
    end_candidates: Sequence[str] = DROPOFF_CANDIDATES,
) -> DataFrame:
    """Add ``pickup_ts``, ``dropoff_ts`` and ``pickup_date`` (UTC) from the first columns present.

    Fails when no pickup or no dropoff column exists.
    """
    start = first_present(df, start_candidates)
    end = first_present(df, end_candidates)
    if start is None or end is None:
        raise ValueError(
            f"no pickup/dropoff timestamp column among {list(start_candidates)} / {list(end_candidates)}; "
            f"columns are {df.columns}"
        )
    return df.withColumns(
        {
            "pickup_ts": as_timestamp(df, start),
            "dropoff_ts": as_timestamp(df, end),
        }
    ).withColumn("pickup_date", utc_date(F.col("pickup_ts")))


def conform_schema(
    df: DataFrame,
    mapping: Mapping[str, tuple[str, DataType | str]],
    case_insensitive: bool = True,
) -> DataFrame:
    """Require, rename and cast columns: ``mapping`` is ``output -> (input name, type)``.

    Input names match ignoring case by default; a missing one fails. Values that do not fit the
    type (text in a number, ``'1.5'`` as an integer) become NULL rather than failing the job.
    """
    lookup = {(c.lower() if case_insensitive else c): c for c in df.columns}
    missing = [src for src, _ in mapping.values() if (src.lower() if case_insensitive else src) not in lookup]
    if missing:
        raise ValueError(f"required columns missing: {missing}; columns are {df.columns}")
    cols = []
    for out, (src, dtype) in mapping.items():
        actual = lookup[src.lower() if case_insensitive else src]
        current = df.schema[actual].dataType
        target = dtype if isinstance(dtype, DataType) else None
        if target is not None and current == target:
            cols.append(F.col(actual).alias(out))
        elif isinstance(dtype, str) and current.simpleString() == dtype:
            cols.append(F.col(actual).alias(out))
        else:
            cols.append(F.col(actual).try_cast(dtype).alias(out))
    return df.select(*cols)


def validate_trips(df: DataFrame, fare_col: str = "fare_amount") -> DataFrame:
    """Keep trips with both timestamps, dropoff not before pickup and, if present, a fare above 0.

    Expects ``pickup_ts``/``dropoff_ts`` from :func:`standardize_timestamps`. Zero-length trips
    stay; NULL and zero fares go.
    """
    cond = F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull() & (
        F.col("dropoff_ts") >= F.col("pickup_ts")
    )
    if fare_col in df.columns:
        cond = cond & (F.col(fare_col) > 0)
    return df.where(cond)


def stamp_lineage(df: DataFrame, zone: str, ctx: RunContext, source_system: str | None = "NYC_TLC") -> DataFrame:
    """Lineage columns of a lake layer.

    The validated layer adds ``governance_zone``, ``ingested_at`` and ``source_system``; later
    layers (``source_system=None``) replace the zone in place and add ``<zone>_at``.
    """
    if source_system is not None:
        return df.withColumns(
            {
                "governance_zone": F.lit(zone),
                "ingested_at": ctx.now_col(),
                "source_system": F.lit(source_system),
            }
        )
    return df.withColumn("governance_zone", F.lit(zone)).withColumn(f"{zone}_at", ctx.now_col())


def trip_duration(df: DataFrame, start: str = "pickup_ts", end: str = "dropoff_ts") -> DataFrame:
    """``trip_duration_min``: whole-second epoch difference / 60.0."""
    return df.withColumn("trip_duration_min", minutes_between(F.col(start), F.col(end)))


def validated_layer(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Raw trips to the validated layer: detect timestamps, validate, stamp lineage."""
    return stamp_lineage(validate_trips(standardize_timestamps(raw)), "validated", ctx)
