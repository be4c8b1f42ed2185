"""Staging-feed operators: runs in delivery order, keyed latest state, snapshot diffs, late and
bad rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.hashing import hashdiff
from lakeward.functions.temporal import seconds_between
from lakeward.operators.scd2 import ATTRS, KEY

STATE_COLUMNS = (KEY, *ATTRS, "hashdiff", "last_run_id", "last_ingested_at")


def run_order(feed: DataFrame) -> DataFrame:
    """Runs in delivery order: ``run_seq`` by earliest ``ingested_at`` and the previous run.

    The window spans the runs table (one row per feed delivery), not the feed rows.
    """
    runs = feed.groupBy("run_id").agg(F.min("ingested_at").alias("first_ingested_at"))
    order = Window.orderBy("first_ingested_at", "run_id")
    return runs.withColumns(
        {"run_seq": F.row_number().over(order).cast("int"), "prev_run_id": F.lag("run_id").over(order)}
    )


def trimmed_and_hashed(rows: DataFrame) -> DataFrame:
    return rows.withColumns({a: F.trim(F.col(a)) for a in ATTRS}).withColumn(
        "hashdiff", hashdiff(*[F.col(a) for a in ATTRS])
    )


def latest_state(feed: DataFrame) -> DataFrame:
    """Type 1 upsert of every staged row into a table keyed by ``location_id``.

    Per key the row of the latest run (by the run's first delivery) wins, then the latest
    ``ingested_at`` in that run, then the smallest attributes in binary order with NULL first.
    The choice is a ``min`` over a struct sort key, combined map-side, so a key delivered many
    times never gathers in one task. NULL keys are skipped.
    """
    runs = feed.groupBy("run_id").agg(F.min("ingested_at").alias("__run_start"))
    rows = trimmed_and_hashed(feed.where(F.col(KEY).isNotNull())).join(runs, "run_id")
    return pick_latest(rows, F.col("__run_start"))


def upsert_latest_state(state: DataFrame, delivery: DataFrame, run_starts: DataFrame) -> DataFrame:
    """Merge one delivery into the keyed state table: update matched keys, insert new ones.

    ``run_starts`` has ``run_id, run_start`` for every run in either input, so a late row of
    an older run never overrides a newer run's row. Merging runs one at a time in order gives
    the same table as :func:`latest_state` over all of them.
    """
    current = state.select(
        KEY, *ATTRS, "hashdiff", F.col("last_run_id").alias("run_id"), F.col("last_ingested_at").alias("ingested_at")
    )
    incoming = trimmed_and_hashed(delivery.where(F.col(KEY).isNotNull())).select(
        KEY, *ATTRS, "hashdiff", "run_id", "ingested_at"
    )
    rows = current.unionByName(incoming).join(run_starts.select("run_id", F.col("run_start").alias("__run_start")), "run_id")
    return pick_latest(rows, F.col("__run_start"))


def pick_latest(rows: DataFrame, run_start: Column) -> DataFrame:
    """Per key, the preferred row of ``rows`` (trimmed and hashed, with their run's start)."""
    sort_key = [
        F.negative(F.unix_micros(run_start)).alias("k0"),
        F.col("run_id").alias("k1"),
        F.negative(F.unix_micros(F.col("ingested_at"))).alias("k2"),
    ]
    for i, a in enumerate(ATTRS):
        sort_key += [F.col(a).isNotNull().alias(f"n{i}"), F.col(a).alias(f"a{i}")]
    best = F.min(F.struct(*sort_key, *[F.col(c) for c in (*ATTRS, "hashdiff", "run_id", "ingested_at")]))
    chosen = rows.groupBy(KEY).agg(best.alias("__b"))
    return chosen.select(
        KEY,
        *[F.col(f"__b.{a}").alias(a) for a in ATTRS],
        F.col("__b.hashdiff").alias("hashdiff"),
        F.col("__b.run_id").alias("last_run_id"),
        F.col("__b.ingested_at").alias("last_ingested_at"),
    )


def snapshot_diff(feed: DataFrame) -> DataFrame:
    """Per run: keys, and keys new, missing, changed or unchanged against the previous run.

    A key's value in a run is its sorted set of hashdiffs; each run's key sets are full-outer
    joined with the previous run's on ``(run, key)``, so the work is one shuffle by key.
    """
    order = run_order(feed)
    sets = (
        trimmed_and_hashed(feed.where(F.col(KEY).isNotNull()))
        .groupBy("run_id", KEY)
        .agg(F.array_sort(F.collect_set("hashdiff")).alias("hs"))
    )
    nxt = order.select(F.col("prev_run_id").alias("__prev"), F.col("run_id").alias("__next")).where(
        F.col("__prev").isNotNull()
    )
    previous = sets.join(nxt, sets.run_id == nxt.__prev).select(
        F.col("__next").alias("run_id"), F.col(KEY), F.col("hs").alias("prev_hs")
    )
    both = sets.join(previous, ["run_id", KEY], "full")
    counts = both.groupBy("run_id").agg(
        F.count_if(F.col("hs").isNotNull()).alias("keys"),
        F.count_if(F.col("hs").isNotNull() & F.col("prev_hs").isNull()).alias("new_keys"),
        F.count_if(F.col("hs").isNull() & F.col("prev_hs").isNotNull()).alias("missing_keys"),
        F.count_if(F.col("hs").isNotNull() & F.col("prev_hs").isNotNull() & (F.col("hs") != F.col("prev_hs"))).alias(
            "changed_keys"
        ),
        F.count_if(F.col("hs").isNotNull() & (F.col("hs") == F.col("prev_hs"))).alias("unchanged_keys"),
    )
    return order.join(counts, "run_id", "left").select(
        "run_seq",
        "run_id",
        "prev_run_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("keys", "new_keys", "missing_keys", "changed_keys", "unchanged_keys")
        ],
    )


def late_rows(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Staged rows appended after their run's instant, with the instant and the delay."""
    timed = runs.where(F.col("instant").isNotNull()).select("run_id", F.col("instant").alias("run_instant"))
    return (
        feed.join(timed, "run_id")
        .where(F.col("ingested_at") > F.col("run_instant"))
        .select(
            KEY, *ATTRS, "ingested_at", "run_id", "run_instant",
            seconds_between(F.col("run_instant"), F.col("ingested_at")).alias("delay_s"),
        )
    )


def bad_rows(candidates: DataFrame) -> DataFrame:
    """One row per candidate and broken feed rule: NULL_KEY, DUPLICATE_KEY, NULL_ATTRIBUTE.

    Keys held more than once are found by a grouped count (combined map-side) joined back on
    ``(run, key)`` with NULL matching NULL, so even a key holding a third of a run's rows is
    counted without gathering its rows in one task.
    """
    held = (
        candidates.groupBy(F.col("run_id").alias("__run"), F.col(KEY).alias("__key"))
        .agg(F.count(F.lit(1)).alias("__holders"))
        .where(F.col("__holders") > 1)
    )
    marked = candidates.join(
        held, (F.col("run_id") == F.col("__run")) & F.col(KEY).eqNullSafe(F.col("__key")), "left"
    )
    attr_null = F.lit(False)
    for a in ATTRS:
        attr_null = attr_null | F.col(a).isNull()
    reasons = F.array_compact(
        F.array(
            F.when(F.col(KEY).isNull(), F.lit("NULL_KEY")),
            F.when(F.col("__holders").isNotNull(), F.lit("DUPLICATE_KEY")),
            F.when(attr_null, F.lit("NULL_ATTRIBUTE")),
        )
    )
    cols = [c for c in candidates.columns if c != "instant"]
    return marked.select(*cols, F.explode(reasons).alias("reason"))
