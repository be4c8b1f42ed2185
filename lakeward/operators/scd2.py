"""Type 2 slowly changing dimension with version governance, as DataFrame operators.

A dimension is a DataFrame with one row per key version valid over
``[effective_from, effective_to)`` (NULL end: open). Nothing is updated in place: every operator
returns the new dimension (and its change audit) computed from one classification of the
candidates against the rows current just before them.

Applying several runs at once is a single window pass per key: without a rollback in between,
each run compares with the previous run's hash for that key (or with the current row for the
first run), so the version chain follows from ``lag``/running counts over the key's events.
Rollbacks depend on which runs were rolled back before. A replay folds the events of the keys they
touch (see ``rollbacks``) and leaves all others to the window pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakeward.context import ts_lit
from lakeward.functions.hashing import hashdiff, stable_id_expr
from lakeward.operators.rollbacks import fold_history
from lakeward.workspace import checkpoint_root, materialize

KEY = "location_id"
ATTRS = ("borough", "zone_name", "service_zone")

DIM_SCHEMA = StructType(
    [
        StructField("zone_sk", StringType(), False),
        StructField(KEY, LongType(), False),
        StructField("borough", StringType(), True),
        StructField("zone_name", StringType(), True),
        StructField("service_zone", StringType(), True),
        StructField("hashdiff", StringType(), False),
        StructField("effective_from", TimestampType(), False),
        StructField("effective_to", TimestampType(), True),
        StructField("is_current", BooleanType(), False),
        StructField("version_number", IntegerType(), False),
        StructField("created_at", TimestampType(), False),
        StructField("created_by", StringType(), False),
        StructField("approved_at", TimestampType(), True),
        StructField("approved_by", StringType(), True),
        StructField("approval_status", StringType(), False),
        StructField("change_reason", StringType(), True),
        StructField("source_run_id", StringType(), True),
    ]
)
DIM_COLUMNS = tuple(f.name for f in DIM_SCHEMA.fields)
AUDIT_COLUMNS = (
    "audit_id", "run_id", "action_type", KEY, "old_zone_sk", "new_zone_sk", "changed_at", "changed_by", "details",
)
VERSION_CONTROL_COLUMNS = ("entity_name", "run_id", "proposed_at", "approved_at", "approved_by", "status", "reason")
CANDIDATE_COLUMNS = (KEY, *ATTRS, "hashdiff", "run_id", "ingested_at")

ENTITY = "ZONE"
REASON_NEW = "Initial load"
REASON_CHANGED = "Attribute change detected"
REASON_APPROVED = "Steward approved run"
REASON_ROLLED_BACK = "Rollback executed"


class DQAssertionFailed(RuntimeError):
    """A feed run failed its quality checks and must not touch the dimension."""


def empty_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DIM_SCHEMA)


#: Columns of the tables kept beside a dimension, for reading one that has no rows yet.
VERSION_CONTROL_SCHEMA = "entity_name string, run_id string, proposed_at timestamp, approved_at timestamp, approved_by string, status string, reason string"
AUDIT_SCHEMA = f"audit_id string, run_id string, action_type string, {KEY} long, old_zone_sk string, new_zone_sk string, changed_at timestamp, changed_by string, details string"
CHECKS_SCHEMA = "dq_id string, run_id string, rule_name string, passed boolean, fail_count long, sample string, checked_at timestamp"


# --------------------------------------------------------------------------------------------
# Runs, candidates and feed checks
# --------------------------------------------------------------------------------------------


def feed_runs(feed: DataFrame, run_events: DataFrame) -> DataFrame:
    """One row per staged run: ``first_ingested_at`` (its order) and ``instant`` (its last event).

    A run without events has a NULL instant and is never applied.
    """
    firsts = feed.groupBy("run_id").agg(F.min("ingested_at").alias("first_ingested_at"))
    instants = run_events.groupBy("run_id").agg(F.max("event_at").alias("instant"))
    return firsts.join(instants, "run_id", "left")


def run_candidates(feed: DataFrame, runs: DataFrame, run_id: str | None = None) -> DataFrame:
    """Staged rows of each run (or of ``run_id``) appended by the run's instant, trimmed and hashed.

    Trimming removes U+0020 only (tabs stay); NULL stays NULL. Rows appended after the instant
    are late and left out.
    """
    timed = runs.where(F.col("instant").isNotNull()).select("run_id", "instant")
    rows = feed if run_id is None else feed.where(F.col("run_id") == run_id)
    joined = rows.join(timed, "run_id").where(F.col("ingested_at") <= F.col("instant"))
    trimmed = joined.withColumns({a: F.trim(F.col(a)) for a in ATTRS})
    return trimmed.withColumn("hashdiff", hashdiff(*[F.col(a) for a in ATTRS])).select(*CANDIDATE_COLUMNS, "instant")


def _sample_json(c: Column) -> Column:
    return F.to_json(F.struct(c.alias("sample_location_id")), {"ignoreNullFields": "false"})


def feed_checks(candidates: DataFrame) -> DataFrame:
    """Three checks per run with candidates: key not null, key unique in run, attributes not null.

    Two-level aggregation: per (run, key) counts first, then per run, so every check is one
    pass and a key repeated many times is counted map-side.
    """
    attr_null = F.lit(False)
    for a in ATTRS:
        attr_null = attr_null | F.col(a).isNull()
    per_key = candidates.groupBy("run_id", KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(attr_null).alias("n_attr_null"),
        F.max("instant").alias("instant"),
    )
    per_run = per_key.groupBy("run_id").agg(
        F.max("instant").alias("checked_at"),
        F.sum(F.when(F.col(KEY).isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
        F.count_if(F.col("n") > 1).alias("dup_keys"),
        F.min(F.when(F.col("n") > 1, F.col(KEY))).alias("dup_sample"),
        F.sum("n_attr_null").alias("attr_rows"),
        F.min(F.when(F.col("n_attr_null") > 0, F.col(KEY))).alias("attr_sample"),
    )
    long = per_run.selectExpr(
        "run_id",
        "checked_at",
        "stack(3, 'ZONE_BK_NOT_NULL', null_keys, CAST(NULL AS BIGINT), "
        "'ZONE_BK_UNIQUE_IN_RUN', dup_keys, dup_sample, "
        "'ZONE_ATTRS_NOT_NULL', attr_rows, attr_sample) AS (rule_name, fail_count, sample_id)",
    )
    return long.select(
        stable_id_expr("'dq'", "run_id", "rule_name").alias("dq_id"),
        "run_id",
        "rule_name",
        (F.col("fail_count") == 0).alias("passed"),
        F.col("fail_count").cast("long").alias("fail_count"),
        _sample_json(F.col("sample_id")).alias("sample"),
        "checked_at",
    )


def assert_results(dq: DataFrame) -> DataFrame:
    """Per run: failed checks, ``ok`` and the assertion message of a failing run."""
    per_run = dq.groupBy("run_id").agg(F.count_if(~F.col("passed")).cast("long").alias("failed_rules"))
    return per_run.withColumn("ok", F.col("failed_rules") == 0).withColumn(
        "message",
        F.when(
            ~F.col("ok"),
            F.format_string("DQ_ASSERTION_FAILED: %d rules failed for run_id=%s", F.col("failed_rules"), F.col("run_id")),
        ),
    )


def assert_run(dq: DataFrame, run_id: str) -> None:
    """Raise :class:`DQAssertionFailed` when ``run_id`` failed a check (or has no results)."""
    rows = assert_results(dq.where(F.col("run_id") == run_id)).collect()
    if not rows:
        raise DQAssertionFailed(f"DQ_ASSERTION_FAILED: no quality results for run_id={run_id}")
    if not rows[0]["ok"]:
        raise DQAssertionFailed(rows[0]["message"])


# --------------------------------------------------------------------------------------------
# Applying runs
# --------------------------------------------------------------------------------------------


def classify(dim: DataFrame, candidates: DataFrame) -> DataFrame:
    """Events per key - its current row, then candidates in run order - with their classification.

    ``candidates`` carry ``instant``, the time each run is applied. Per candidate: ``action``
    (``INSERT``, ``EXPIRE+INSERT`` or ``NOCHANGE``), the surrogate key and version of the row it
    opens, the row it closes, and when the next version of the key opens.
    """
    current = dim.where(F.col("is_current")).select(
        *DIM_COLUMNS, F.col("effective_from").alias("__t"), F.lit(0).alias("__o"), F.lit(False).alias("__cand")
    )
    cand_rows = candidates.select(
        stable_id_expr("'zone'", "run_id", KEY).alias("zone_sk"),
        F.col(KEY),
        *[F.col(a) for a in ATTRS],
        "hashdiff",
        F.col("instant").alias("effective_from"),
        F.lit(None).cast("timestamp").alias("effective_to"),
        F.lit(True).alias("is_current"),
        F.lit(None).cast("int").alias("version_number"),
        F.col("instant").alias("created_at"),
        F.lit(None).cast("string").alias("created_by"),
        F.lit(None).cast("timestamp").alias("approved_at"),
        F.lit(None).cast("string").alias("approved_by"),
        F.lit("PROPOSED").alias("approval_status"),
        F.lit(None).cast("string").alias("change_reason"),
        F.col("run_id").alias("source_run_id"),
        F.col("instant").alias("__t"),
        F.lit(1).alias("__o"),
        F.lit(True).alias("__cand"),
    )
    events = current.unionByName(cand_rows)
    order = Window.partitionBy(KEY).orderBy("__t", "__o", "source_run_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    step1 = events.withColumns(
        {
            "__prev_hash": F.lag("hashdiff").over(order),
            "__base_version": F.max(F.when(~F.col("__cand"), F.col("version_number"))).over(Window.partitionBy(KEY)),
        }
    ).withColumn(
        "__creates",
        F.col("__cand") & (F.col("__prev_hash").isNull() | (F.col("__prev_hash") != F.col("hashdiff"))),
    )
    step2 = step1.withColumn(
        "__version",
        F.when(
            F.col("__cand"),
            F.coalesce(F.col("__base_version"), F.lit(0))
            + F.sum(F.when(F.col("__creates"), 1).otherwise(0)).over(upto),
        ).otherwise(F.col("version_number")),
    ).withColumn("__is_row", ~F.col("__cand") | F.col("__creates"))
    step3 = step2.withColumns(
        {
            "__prev_sk": F.last(F.when(F.col("__is_row"), F.col("zone_sk")), ignorenulls=True).over(before),
            "__prev_version": F.last(F.when(F.col("__is_row"), F.col("__version")), ignorenulls=True).over(before),
            "__next_t": F.first(F.when(F.col("__is_row"), F.col("__t")), ignorenulls=True).over(after),
        }
    )
    action = (
        F.when(~F.col("__cand"), F.lit(None))
        .when(F.col("__prev_hash").isNull(), F.lit("INSERT"))
        .when(F.col("__creates"), F.lit("EXPIRE+INSERT"))
        .otherwise(F.lit("NOCHANGE"))
    )
    return step3.withColumn("__action", action)


def dimension_after(dim: DataFrame, classified: DataFrame, actor: str) -> DataFrame:
    """The dimension after a classification: closed rows, opened rows, untouched history."""
    history = dim.where(~F.col("is_current")).select(*DIM_COLUMNS)
    closes = F.col("__next_t").isNotNull()
    base = classified.where(~F.col("__cand")).withColumns(
        {
            "effective_to": F.when(closes, F.col("__next_t")).otherwise(F.col("effective_to")),
            "is_current": F.when(closes, F.lit(False)).otherwise(F.col("is_current")),
        }
    )
    opened = classified.where(F.col("__creates")).withColumns(
        {
            "effective_to": F.col("__next_t"),
            "is_current": F.col("__next_t").isNull(),
            "version_number": F.col("__version").cast("int"),
            "created_by": F.lit(actor),
            "change_reason": F.when(F.col("__action") == "INSERT", F.lit(REASON_NEW)).otherwise(F.lit(REASON_CHANGED)),
        }
    )
    return history.unionByName(base.select(*DIM_COLUMNS)).unionByName(opened.select(*DIM_COLUMNS))


def change_audit(classified: DataFrame, actor: str) -> DataFrame:
    """One audit row per candidate: INSERT, EXPIRE+INSERT (old and new version) or NOCHANGE."""
    cand = classified.where(F.col("__cand"))
    action = F.col("__action")
    details = (
        F.when(action == "INSERT", F.to_json(F.struct(F.lit("new_bk").alias("type"))))
        .when(
            action == "EXPIRE+INSERT",
            F.to_json(
                F.struct(
                    F.col("__prev_version").cast("int").alias("old_version"),
                    F.col("__version").cast("int").alias("new_version"),
                )
            ),
        )
        .otherwise(F.to_json(F.struct(F.lit("same").alias("hashdiff"))))
    )
    keyed = action != "NOCHANGE"
    return cand.select(
        stable_id_expr("'audit'", "source_run_id", "__action", KEY).alias("audit_id"),
        F.col("source_run_id").alias("run_id"),
        action.alias("action_type"),
        F.when(keyed, F.col(KEY)).alias(KEY),
        F.when(action == "EXPIRE+INSERT", F.col("__prev_sk")).alias("old_zone_sk"),
        F.when(keyed, F.col("zone_sk")).alias("new_zone_sk"),
        F.col("__t").alias("changed_at"),
        F.lit(actor).alias("changed_by"),
        details.alias("details"),
    )


def apply_scd2(dim: DataFrame, candidates: DataFrame, actor: str) -> tuple[DataFrame, DataFrame]:
    """Apply candidate runs (keys unique per run, each with its ``instant``) in run order.

    Returns ``(dimension, change audit)``; both come from the same classification.
    """
    classified = classify(dim, candidates)
    return dimension_after(dim, classified, actor), change_audit(classified, actor)


def register_version(control: DataFrame, runs: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Add a PROPOSED version-control row for each ``(entity, run)`` not yet registered."""
    proposed = runs.select(
        F.lit(entity).alias("entity_name"),
        "run_id",
        F.col("instant").alias("proposed_at"),
        F.lit(None).cast("timestamp").alias("approved_at"),
        F.lit(None).cast("string").alias("approved_by"),
        F.lit("PROPOSED").alias("status"),
        F.lit(None).cast("string").alias("reason"),
    )
    new = proposed.join(control.select("entity_name", "run_id"), ["entity_name", "run_id"], "left_anti")
    return control.select(*VERSION_CONTROL_COLUMNS).unionByName(new)


# --------------------------------------------------------------------------------------------
# Steward actions
# --------------------------------------------------------------------------------------------


def approve_version(
    dim: DataFrame, control: DataFrame, run_id: str, at: datetime, actor: str, entity: str = ENTITY
) -> tuple[DataFrame, DataFrame]:
    """A steward approves ``run_id``: its PROPOSED rows and its control row become APPROVED.

    Intervals, versions and current flags do not move. A run that was never registered is left
    alone.
    """
    registered = control.where((F.col("entity_name") == entity) & (F.col("run_id") == run_id)).limit(1).count() > 0
    if not registered:
        return dim, control
    hit = (F.col("source_run_id") == run_id) & (F.col("approval_status") == "PROPOSED")
    new_dim = dim.withColumns(
        {
            "approval_status": F.when(hit, F.lit("APPROVED")).otherwise(F.col("approval_status")),
            "approved_at": F.when(hit, ts_lit(at)).otherwise(F.col("approved_at")),
            "approved_by": F.when(hit, F.lit(actor)).otherwise(F.col("approved_by")),
        }
    )
    row = (F.col("entity_name") == entity) & (F.col("run_id") == run_id)
    new_control = control.withColumns(
        {
            "status": F.when(row, F.lit("APPROVED")).otherwise(F.col("status")),
            "approved_at": F.when(row, ts_lit(at)).otherwise(F.col("approved_at")),
            "approved_by": F.when(row, F.lit(actor)).otherwise(F.col("approved_by")),
            "reason": F.when(row, F.lit(REASON_APPROVED)).otherwise(F.col("reason")),
        }
    )
    return new_dim, new_control


def rollback_rows(dim: DataFrame, run_id: str, rolled_back: Sequence[str], mark: str | None = None) -> DataFrame:
    """Undo ``run_id`` for every key whose current row came from it.

    That row closes at its own start (an empty interval); the key's latest row, by
    ``(effective_from, version_number)``, from a run that is neither ``run_id`` nor in
    ``rolled_back`` reopens; rolled-back rows skipped over close at their own start too. Keys
    changed later by another run are untouched; approval columns stay. ``mark`` names a further
    boolean column that is true for the current rows that were closed.
    """
    skipped_runs = sorted(set(rolled_back) | {run_id})
    key = Window.partitionBy(KEY)
    from_rolled = F.col("source_run_id").isin(skipped_runs)
    rank = F.struct(F.col("effective_from"), F.col("version_number"), F.col("zone_sk"))
    marked = dim.withColumns(
        {
            "__affected": F.max(F.col("is_current") & (F.col("source_run_id") == run_id)).over(key),
            "__pred": F.max(F.when(~from_rolled, rank)).over(key),
        }
    )
    affected = F.col("__affected")
    reopen = affected & (F.col("zone_sk") == F.col("__pred.zone_sk"))
    later = (F.col("__pred").isNull()) | (rank > F.col("__pred"))
    close = affected & from_rolled & later
    return marked.withColumns(
        {
            "is_current": F.when(reopen, F.lit(True)).when(close, F.lit(False)).otherwise(F.col("is_current")),
            "effective_to": F.when(reopen, F.lit(None).cast("timestamp"))
            .when(close, F.col("effective_from"))
            .otherwise(F.col("effective_to")),
            **({mark: close & F.col("is_current")} if mark else {}),
        }
    ).select(*DIM_COLUMNS, *([mark] if mark else []))


def rollback_version(
    dim: DataFrame,
    control: DataFrame,
    run_id: str,
    at: datetime,
    actor: str,
    rolled_back: Sequence[str] = (),
    entity: str = ENTITY,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Roll back ``run_id``: returns ``(dimension, version control, ROLLBACK audit row)``.

    ``rolled_back`` lists runs rolled back earlier, which are never reopened. A run that was
    never registered changes nothing and logs nothing.
    """
    spark = dim.sparkSession
    registered = control.where((F.col("entity_name") == entity) & (F.col("run_id") == run_id)).limit(1).count() > 0
    audit_schema = rollback_audit_rows(spark.createDataFrame([], "run_id string, acted_at timestamp, actor string")).schema
    if not registered:
        return dim, control, spark.createDataFrame([], audit_schema)
    row = (F.col("entity_name") == entity) & (F.col("run_id") == run_id)
    new_control = control.withColumns(
        {
            "status": F.when(row, F.lit("ROLLED_BACK")).otherwise(F.col("status")),
            "reason": F.when(row, F.lit(REASON_ROLLED_BACK)).otherwise(F.col("reason")),
        }
    )
    action = spark.range(1).select(
        F.lit(run_id).alias("run_id"), ts_lit(at).alias("acted_at"), F.lit(actor).alias("actor")
    )
    return rollback_rows(dim, run_id, rolled_back), new_control, rollback_audit_rows(action)


def rollback_audit_rows(actions: DataFrame) -> DataFrame:
    """One keyless ROLLBACK audit row per effective rollback action (run_id, acted_at, actor).

    Rollbacks of one run at one instant are numbered, so that their ids differ.
    """
    repeats = Window.partitionBy("run_id", "acted_at").orderBy("actor")
    return actions.withColumn("__repeat", F.row_number().over(repeats)).select(
        stable_id_expr("'audit'", "run_id", "'ROLLBACK'", "unix_micros(acted_at)", "__repeat").alias("audit_id"),
        "run_id",
        F.lit("ROLLBACK").alias("action_type"),
        F.lit(None).cast("long").alias(KEY),
        F.lit(None).cast("string").alias("old_zone_sk"),
        F.lit(None).cast("string").alias("new_zone_sk"),
        F.col("acted_at").alias("changed_at"),
        F.col("actor").alias("changed_by"),
        F.to_json(F.struct(F.lit("rolled_back").alias("status"))).alias("details"),
    )


# --------------------------------------------------------------------------------------------
# Replay of a full history
# --------------------------------------------------------------------------------------------


@dataclass
class DimensionState:
    """Outputs of a replay: the dimension, its version control, change audit and feed checks.

    ``closed_versions`` has a row (key, borough, ``closed_at``) for each current version that a
    rollback closed.
    The change audit is assembled on first use, so readers of the dimension alone never plan it.
    """

    dimension: DataFrame
    version_control: DataFrame
    dq_results: DataFrame
    applied_runs: DataFrame
    effective_actions: DataFrame
    closed_versions: DataFrame
    audit_builder: Callable[[], DataFrame]
    _audit: DataFrame | None = None

    @property
    def change_audit(self) -> DataFrame:
        if self._audit is None:
            self._audit = self.audit_builder()
        return self._audit


def effective_actions(actions: DataFrame, applied_runs: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Steward actions that take effect: right entity, a run applied at or before ``acted_at``."""
    return (
        actions.where(F.col("entity_name") == entity)
        .join(applied_runs.select("run_id", "instant"), "run_id")
        .where(F.col("acted_at") >= F.col("instant"))
    )


def folded_versions(folded: DataFrame, actor: str) -> DataFrame:
    """The dimension's rows of keys whose history was folded."""
    rows = folded.select(KEY, F.inline("history.versions"))
    began = F.timestamp_micros("at")
    values = {
        "effective_from": began, "effective_to": F.timestamp_micros("until"), "is_current": F.col("until").isNull(), "version_number": F.col("version"),
        "created_at": began, "created_by": F.lit(actor), "approved_at": F.lit(None).cast("timestamp"), "approved_by": F.lit(None).cast("string"),
        "approval_status": F.lit("PROPOSED"), "change_reason": F.when(F.col("is_first"), REASON_NEW).otherwise(REASON_CHANGED), "source_run_id": F.col("run"),
    }
    return rows.select(*(values.get(name, F.col(name)).alias(name) for name in DIM_COLUMNS))


def folded_changes(folded: DataFrame, actor: str) -> DataFrame:
    """The audit rows of keys whose history was folded."""
    rows = folded.select(F.col(KEY).alias("__key"), F.inline("history.changes"))
    renamed = {
        KEY: F.col("__key"), "source_run_id": F.col("run"), "zone_sk": F.col("new_sk"), "__action": F.col("action"), "__prev_sk": F.col("old_sk"),
        "__prev_version": F.col("old_version"), "__version": F.col("new_version"), "__t": F.timestamp_micros("at"), "__cand": F.lit(True),
    }
    return change_audit(rows.select(*(value.alias(name) for name, value in renamed.items())), actor)


def replay(
    feed: DataFrame,
    run_events: DataFrame,
    actions: DataFrame | None,
    actor: str,
    entity: str = ENTITY,
) -> DimensionState:
    """Replay feed runs passing their checks and steward actions in time order.

    At equal instants a run comes before actions. Approvals only set approval columns, so they
    are joined in at the end (a row takes its run's first approval). The number of Spark jobs
    doesn't depend on the number of rollbacks, whose list is all that Spark's driver sees.
    """
    spark = feed.sparkSession
    checkpoint_root(spark)
    runs = feed_runs(feed, run_events)
    candidates = run_candidates(feed, runs)
    dq = feed_checks(candidates)
    ok_runs = assert_results(dq).where(F.col("ok")).select("run_id")
    # Candidates of the runs that pass their checks: the only input every later step reads.
    applied_cands = materialize(candidates.join(ok_runs, "run_id"), "scd2_replay/candidates")
    applied = applied_cands.groupBy("run_id").agg(F.max("instant").alias("instant"))
    if actions is None:
        actions = spark.createDataFrame(
            [], "entity_name string, run_id string, action string, actor string, acted_at timestamp, note string"
        )
    effective = effective_actions(actions, applied, entity)
    rollbacks = (
        effective.where(F.col("action") == "ROLLBACK")
        .select("run_id", F.unix_micros("acted_at").alias("acted_us"))
        .orderBy("acted_us", "run_id")
        .collect()
    )

    # Without rollbacks one window pass gives all. A rollback matters only to keys for which a run that
    # was rolled back made a version; their events are folded one by one.
    classified = classify(empty_dimension(spark), applied_cands)
    folded = None
    closed = spark.createDataFrame([], f"{KEY} long, borough string, closed_at timestamp")
    if rollbacks:
        undone = sorted({row["run_id"] for row in rollbacks})
        touched = materialize(classified.where(F.col("__creates") & F.col("source_run_id").isin(undone)).select(KEY).distinct(), "scd2_replay/touched")
        folded = fold_history(applied_cands.join(touched, KEY, "left_semi"), [(row["acted_us"], row["run_id"]) for row in rollbacks], KEY)
        folded = materialize(folded, "scd2_replay/folded")
        classified = classified.join(touched, KEY, "left_anti")
        closed = folded.select(KEY, F.inline("history.closed")).select(KEY, "borough", F.timestamp_micros("at").alias("closed_at"))
    dim = dimension_after(empty_dimension(spark), classified, actor)
    if folded:
        dim = dim.unionByName(folded_versions(folded, actor))

    approvals = effective.where(F.col("action") == "APPROVE")
    first_approval = approvals.groupBy(F.col("run_id").alias("source_run_id")).agg(
        F.min(F.struct("acted_at", "actor")).alias("__first")
    )
    approved = dim.join(first_approval, "source_run_id", "left")
    hit = F.col("__first").isNotNull() & (F.col("approval_status") == "PROPOSED")
    dim = approved.withColumns(
        {
            "approval_status": F.when(hit, F.lit("APPROVED")).otherwise(F.col("approval_status")),
            "approved_at": F.when(hit, F.col("__first.acted_at")).otherwise(F.col("approved_at")),
            "approved_by": F.when(hit, F.col("__first.actor")).otherwise(F.col("approved_by")),
        }
    ).select(*DIM_COLUMNS)

    def assemble_audit() -> DataFrame:
        audit = change_audit(classified, actor)
        if folded:
            audit = audit.unionByName(folded_changes(folded, actor))
        return audit.unionByName(rollback_audit_rows(effective.where(F.col("action") == "ROLLBACK")))

    return DimensionState(
        dimension=dim,
        version_control=version_control(applied, effective, entity),
        dq_results=dq,
        applied_runs=applied,
        effective_actions=effective,
        closed_versions=closed,
        audit_builder=assemble_audit,
    )


def version_control(applied: DataFrame, effective: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Per applied run: PROPOSED, or the outcome of its latest action, and its latest approval."""
    latest_action = effective.groupBy("run_id").agg(F.max(F.struct("acted_at", "action")).alias("__last"))
    latest_approval = (
        effective.where(F.col("action") == "APPROVE")
        .groupBy("run_id")
        .agg(F.max(F.struct("acted_at", "actor")).alias("__appr"))
    )
    last = F.col("__last.action")
    return (
        applied.join(latest_action, "run_id", "left")
        .join(latest_approval, "run_id", "left")
        .select(
            F.lit(entity).alias("entity_name"),
            "run_id",
            F.col("instant").alias("proposed_at"),
            F.col("__appr.acted_at").alias("approved_at"),
            F.col("__appr.actor").alias("approved_by"),
            F.when(last == "APPROVE", F.lit("APPROVED"))
            .when(last == "ROLLBACK", F.lit("ROLLED_BACK"))
            .otherwise(F.lit("PROPOSED"))
            .alias("status"),
            F.when(last == "APPROVE", F.lit(REASON_APPROVED))
            .when(last == "ROLLBACK", F.lit(REASON_ROLLED_BACK))
            .alias("reason"),
        )
    )


# --------------------------------------------------------------------------------------------
# Reading a dimension
# --------------------------------------------------------------------------------------------


def valid_during(start: Column, end: Column) -> Column:
    """A version's interval is non-empty (rolled-back rows have ``effective_to = effective_from``)."""
    return end.isNull() | (end > start)


def as_of(dim: DataFrame, ts: datetime, key: int | None = None) -> DataFrame:
    """Versions valid at ``ts``: ``effective_from <= ts < effective_to`` (open when NULL)."""
    at = ts_lit(ts)
    rows = dim.where((F.col("effective_from") <= at) & (F.col("effective_to").isNull() | (F.col("effective_to") > at)))
    if key is not None:
        rows = rows.where(F.col(KEY) == F.lit(key))
    return rows


def check_dimension(dim: DataFrame) -> DataFrame:
    """Per key (NULL as a group): versions, current versions, overlapping pairs of non-empty
    intervals, and ``ok``. Overlaps are counted with a sweep over interval starts and ends
    (ends before starts at equal times, intervals being half-open), not by pairing rows."""
    key = F.col(KEY)
    nonempty = dim.where(valid_during(F.col("effective_from"), F.col("effective_to")))
    starts = nonempty.select(key, F.col("effective_from").alias("__t"), F.lit(1).alias("__d"), F.lit(1).alias("__o"))
    ends = nonempty.where(F.col("effective_to").isNotNull()).select(
        key, F.col("effective_to").alias("__t"), F.lit(-1).alias("__d"), F.lit(0).alias("__o")
    )
    sweep = Window.partitionBy(KEY).orderBy("__t", "__o").rowsBetween(Window.unboundedPreceding, -1)
    active = starts.unionByName(ends).withColumn("__active", F.coalesce(F.sum("__d").over(sweep), F.lit(0)))
    overlaps = (
        active.where(F.col("__d") == 1)
        .groupBy(F.col(KEY).alias("__okey"))
        .agg(F.sum("__active").cast("long").alias("overlaps"))
    )
    counts = dim.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.count_if(F.col("is_current")).cast("long").alias("current_versions"),
    )
    joined = counts.join(overlaps, F.col(KEY).eqNullSafe(F.col("__okey")), "left")
    return joined.select(
        KEY,
        "versions",
        "current_versions",
        F.coalesce(F.col("overlaps"), F.lit(0)).cast("long").alias("overlaps"),
    ).withColumn(
        "ok", F.col(KEY).isNotNull() & (F.col("current_versions") <= 1) & (F.col("overlaps") == 0)
    )
