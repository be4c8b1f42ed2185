"""Zone master dimension queries: candidates, checks, type 2 history, steward actions, views.

The views read the dimension given as ``stored`` (see ``zone_store``). Without one they replay the whole
history first.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.context import RunContext
from lakeward.functions.temporal import utc_date
from lakeward.functions.text import normalize_text
from lakeward.operators import scd2
from lakeward.operators.audit import compliance_report, run_ledger
from lakeward.plans.lake import validate_yellow_trips
from lakeward.plans.matching import golden_zone_master
from lakeward.plans.tables import load
from lakeward.plans.taxi import YELLOW_COLUMNS
from lakeward.sources.files import write_table
from lakeward.workspace import materialize, new_run_folder

DEFAULT_CTX = RunContext(job_name="zone_master_sql_workflow", actor="mdm_workflow")
# Instant of the default point-in-time view: mid-way through the feed history.
DEFAULT_AS_OF = datetime(2024, 2, 20, tzinfo=timezone.utc)
HISTORY_COLUMNS = (
    "location_id", "version_number", "borough", "zone_name", "service_zone", "effective_from", "effective_to",
    "is_current", "approval_status", "approved_by", "approved_at", "source_run_id",
)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, tables_dir, "zone_feed"), load(spark, tables_dir, "run_events")


def _latest_run(runs: DataFrame) -> str | None:
    """The most recent run by first delivery among ``runs`` (one row of metadata)."""
    row = runs.agg(F.max_by("run_id", F.struct("first_ingested_at", "run_id")).alias("r")).collect()[0]
    return row["r"]


def zone_run_candidates(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """One run's staged rows (default: the latest run) appended by its instant, trimmed, hashed."""
    feed, events = _inputs(spark, tables_dir)
    runs = scd2.feed_runs(feed, events)
    if run_id is None:
        run_id = _latest_run(runs.where(F.col("instant").isNotNull()))
    return scd2.run_candidates(feed, runs, run_id).drop("instant")


def zone_feed_dq_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three quality checks per feed run on its candidates."""
    feed, events = _inputs(spark, tables_dir)
    return scd2.feed_checks(scd2.run_candidates(feed, scd2.feed_runs(feed, events)))


def assert_zone_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: failed checks and whether the run may touch the dimension."""
    return scd2.assert_results(zone_feed_dq_results(spark, tables_dir))


def dimension_state(
    spark: SparkSession, tables_dir: str, with_actions: bool = True, ctx: RunContext = DEFAULT_CTX
) -> scd2.DimensionState:
    """Replay of every passing feed run (and, with ``with_actions``, every steward action)."""
    feed, events = _inputs(spark, tables_dir)
    actions = load(spark, tables_dir, "steward_actions") if with_actions else None
    return scd2.replay(feed, events, actions, ctx.actor)


def apply_zone_scd2_runs(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """The type 2 dimension after applying every passing run in order, without steward actions.

    Writes the dimension with its PROPOSED version-control rows and change audit, and returns
    the written dimension.
    """
    state = dimension_state(spark, tables_dir, with_actions=False, ctx=ctx)
    folder = new_run_folder(spark, "apply_zone_scd2_runs")
    write_dimension_state(state, folder)
    return spark.read.parquet(f"{folder}/zone_dim_scd2")


def _resolve_run(state: scd2.DimensionState, run_id: str | None) -> str | None:
    if run_id is not None:
        return run_id
    row = state.applied_runs.agg(F.max_by("run_id", F.struct("instant", "run_id")).alias("r")).collect()[0]
    return row["r"]


def _written_dimension(spark: SparkSession, job: str, dim: DataFrame, control: DataFrame, audit: DataFrame) -> DataFrame:
    folder = new_run_folder(spark, job)
    write_table(control, f"{folder}/mdm_version_control")
    write_table(audit, f"{folder}/zone_change_audit")
    write_table(dim, f"{folder}/zone_dim_scd2")
    return spark.read.parquet(f"{folder}/zone_dim_scd2")


def approve_zone_version(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, ctx: RunContext = DEFAULT_CTX
) -> DataFrame:
    """The dimension after a steward approves ``run_id`` (default: the latest applied run).

    Writes the dimension, its version control and the change audit, and returns the written
    dimension.
    """
    state = dimension_state(spark, tables_dir, with_actions=False, ctx=ctx)
    target = _resolve_run(state, run_id)
    dim, control = scd2.approve_version(state.dimension, state.version_control, target, ctx.now, ctx.actor)
    return _written_dimension(spark, "approve_zone_version", dim, control, state.change_audit)


def rollback_zone_version(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, ctx: RunContext = DEFAULT_CTX
) -> DataFrame:
    """The dimension after rolling back ``run_id`` (default: the latest applied run).

    Writes the dimension, its version control and the change audit with the rollback's row, and
    returns the written dimension.
    """
    state = dimension_state(spark, tables_dir, with_actions=False, ctx=ctx)
    target = _resolve_run(state, run_id)
    dim, control, logged = scd2.rollback_version(state.dimension, state.version_control, target, ctx.now, ctx.actor)
    return _written_dimension(spark, "rollback_zone_version", dim, control, state.change_audit.unionByName(logged))


def write_dimension_state(state: scd2.DimensionState, folder: str) -> None:
    """Persist the dimension, version control, change audit and feed checks of a replay."""
    write_table(state.dimension, f"{folder}/zone_dim_scd2")
    write_table(state.version_control, f"{folder}/mdm_version_control")
    write_table(state.change_audit, f"{folder}/zone_change_audit")
    write_table(state.dq_results, f"{folder}/dq_results")


def zone_scd2_replay(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """Full history replay; writes the governance tables and returns the written dimension."""
    state = dimension_state(spark, tables_dir, ctx=ctx)
    folder = new_run_folder(spark, "zone_scd2_replay")
    write_dimension_state(state, folder)
    return spark.read.parquet(f"{folder}/zone_dim_scd2")


def zone_change_audit(
    spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX, stored: scd2.DimensionState | None = None
) -> DataFrame:
    """Change audit of the replayed dimension, rollbacks included."""
    return (stored or dimension_state(spark, tables_dir, ctx=ctx)).change_audit


def zone_version_control(
    spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX, stored: scd2.DimensionState | None = None
) -> DataFrame:
    """Version-control state of each applied run after the replay."""
    return (stored or dimension_state(spark, tables_dir, ctx=ctx)).version_control


def zone_version_history(
    spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX, stored: scd2.DimensionState | None = None
) -> DataFrame:
    """Every version of every zone, by key and start."""
    dim = (stored or dimension_state(spark, tables_dir, ctx=ctx)).dimension
    return dim.select(*HISTORY_COLUMNS).orderBy("location_id", "effective_from")


def zone_dim_as_of(
    spark: SparkSession,
    tables_dir: str,
    ts: datetime = DEFAULT_AS_OF,
    location_id: int | None = None,
    ctx: RunContext = DEFAULT_CTX,
    stored: scd2.DimensionState | None = None,
) -> DataFrame:
    """The version of each zone valid at ``ts`` (optionally one zone)."""
    dim = (stored or dimension_state(spark, tables_dir, ctx=ctx)).dimension
    return scd2.as_of(dim, ts, location_id).select(
        "location_id", "version_number", "borough", "zone_name", "service_zone", "hashdiff",
        "effective_from", "effective_to", "source_run_id", "approval_status",
    )


def current_rows(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current")).select(
        "location_id", "borough", "zone_name", "service_zone", "version_number", "approval_status", "source_run_id"
    )


def zone_dim_current(
    spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX, stored: scd2.DimensionState | None = None
) -> DataFrame:
    """One row per zone that has a current version."""
    return current_rows((stored or dimension_state(spark, tables_dir, ctx=ctx)).dimension)


def run_zone_changes(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, ctx: RunContext = DEFAULT_CTX, stored: scd2.DimensionState | None = None
) -> DataFrame:
    """The change audit rows of one run (default: the latest applied run) in time order."""
    state = stored or dimension_state(spark, tables_dir, ctx=ctx)
    target = _resolve_run(state, run_id)
    return state.change_audit.where(F.col("run_id") == F.lit(target)).orderBy("changed_at")


def check_zone_dimension(
    spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX, stored: scd2.DimensionState | None = None
) -> DataFrame:
    """Per zone: a key, at most one current version, no overlapping validity."""
    return scd2.check_dimension((stored or dimension_state(spark, tables_dir, ctx=ctx)).dimension)


def governance_compliance_report(
    spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX, stored: scd2.DimensionState | None = None
) -> DataFrame:
    """Per pipeline run: outcome, checks, dimension version status and change counts."""
    state = stored or dimension_state(spark, tables_dir, ctx=ctx)
    ledger = run_ledger(load(spark, tables_dir, "run_events"))
    return compliance_report(ledger, state.dq_results, state.version_control, state.change_audit)


def trips_with_zone_version(
    spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX, stored: scd2.DimensionState | None = None
) -> DataFrame:
    """Validated trips with the pickup zone version valid at pickup time (NULL when none).

    An equi-join on the zone id with the validity interval as a residual condition: each trip
    meets only its own zone's few versions.
    """
    trips = validate_yellow_trips(spark, tables_dir, ctx)
    dim = (stored or dimension_state(spark, tables_dir, ctx=ctx)).dimension
    versions = dim.where(scd2.valid_during(F.col("effective_from"), F.col("effective_to"))).select(
        F.col("location_id").alias("__vid"),
        F.col("effective_from").alias("__from"),
        F.col("effective_to").alias("__to"),
        F.col("version_number").alias("pu_version_number"),
        F.col("borough").alias("pu_borough"),
        F.col("zone_name").alias("pu_zone_name"),
        F.col("service_zone").alias("pu_service_zone"),
        F.col("source_run_id").alias("pu_source_run_id"),
    )
    cond = (
        (trips.PULocationID == versions.__vid)
        & (versions.__from <= trips.pickup_ts)
        & (versions.__to.isNull() | (trips.pickup_ts < versions.__to))
    )
    return trips.join(versions, cond, "left").drop("__vid", "__from", "__to")


def trip_zone_version_drift(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """Validated trips whose pickup zone was in another borough at pickup time than it is today.

    Boundary changes are runs of their own, each applied when its last row arrived. Only versions
    whose borough differs from the current one meet the trips.
    """
    feed, events = _inputs(spark, tables_dir)
    changes = load(spark, tables_dir, "zone_boundary_changes")
    arrivals = changes.groupBy("run_id").agg(F.max("ingested_at").alias("event_at"))
    dim = scd2.replay(
        feed.unionByName(changes),
        events.select("run_id", "event_at").unionByName(arrivals),
        load(spark, tables_dir, "steward_actions"),
        ctx.actor,
    ).dimension
    now = dim.where("is_current").select("location_id", F.col("borough").alias("borough_now"))
    versions = dim.where(scd2.valid_during(F.col("effective_from"), F.col("effective_to"))).select(
        "location_id", F.col("borough").alias("borough_at_pickup"), "effective_from", "effective_to"
    )
    # written first, so that the planner sees how few they are and doesn't deal out the trips by zone
    moved = materialize(versions.join(now, "location_id").where("borough_at_pickup <> borough_now"), "trip_zone_version_drift")
    trips = validate_yellow_trips(spark, tables_dir, ctx)
    during = (F.col("effective_from") <= F.col("pickup_ts")) & (
        F.col("effective_to").isNull() | (F.col("pickup_ts") < F.col("effective_to"))
    )
    return trips.join(moved, (trips.PULocationID == moved.location_id) & during).select(
        *YELLOW_COLUMNS, "pickup_date", "borough_at_pickup", "borough_now"
    )


def zone_dim_daily_changes(
    spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX, stored: scd2.DimensionState | None = None
) -> DataFrame:
    """Per day and borough: zones inserted, changed and rolled back, to watch how the master churns.

    Every version row tells when and why it was opened, so the dimension itself has the counts of
    the first two; a zone that moves counts for its new borough.
    """
    state = stored or dimension_state(spark, tables_dir, ctx=ctx)
    opened = state.dimension.select(
        F.col("created_at").alias("at"), "borough", F.when(F.col("change_reason") == scd2.REASON_NEW, "i").otherwise("c").alias("kind")
    )
    closed = state.closed_versions.select(F.col("closed_at").alias("at"), "borough", F.lit("r").alias("kind"))
    return opened.unionByName(closed).groupBy(utc_date(F.col("at")).alias("change_date"), "borough").agg(
        F.count_if(F.col("kind") == "i").alias("inserted_zones"),
        F.count_if(F.col("kind") == "c").alias("changed_zones"),
        F.count_if(F.col("kind") == "r").alias("rolled_back_zones"),
    )


def daily_trips_by_historical_borough(
    spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX, stored: scd2.DimensionState | None = None
) -> DataFrame:
    """Daily validated trips per pickup borough as recorded at pickup time."""
    joined = trips_with_zone_version(spark, tables_dir, ctx, stored)
    return joined.groupBy("pickup_date", "pu_borough").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def master_dimension_reconciliation(
    spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX, stored: scd2.DimensionState | None = None
) -> DataFrame:
    """Golden master ids against the current dimension: one-sided ids and name differences."""
    master = (
        golden_zone_master(spark, tables_dir)
        .where(F.col("LocationID").isNotNull())
        .groupBy(F.col("LocationID").alias("__mid"))
        .agg(F.min(F.struct(F.col("Zone").isNull(), F.col("Zone"), F.col("zone_norm"))).alias("__m"))
    )
    current = current_rows((stored or dimension_state(spark, tables_dir, ctx=ctx)).dimension).select(
        F.col("location_id").alias("__did"), F.col("zone_name").alias("dimension_zone")
    )
    joined = master.join(current, master.__mid == current.__did, "full")
    in_master = F.col("__mid").isNotNull()
    in_dim = F.col("__did").isNotNull()
    same_name = F.col("__m.zone_norm").eqNullSafe(normalize_text(F.col("dimension_zone")))
    return joined.select(
        F.coalesce(F.col("__mid"), F.col("__did")).alias("location_id"),
        in_master.alias("in_master"),
        in_dim.alias("in_dimension"),
        F.col("__m.Zone").alias("master_zone"),
        "dimension_zone",
        F.when(~in_dim, F.lit("MASTER_ONLY"))
        .when(~in_master, F.lit("DIMENSION_ONLY"))
        .when(~same_name, F.lit("NAME_DIFFERS"))
        .otherwise(F.lit("MATCH"))
        .alias("status"),
    )


def ineffective_steward_actions(
    spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX, stored: scd2.DimensionState | None = None
) -> DataFrame:
    """Steward actions that could not take effect, with the reason."""
    feed, _ = _inputs(spark, tables_dir)
    actions = load(spark, tables_dir, "steward_actions")
    state = stored or dimension_state(spark, tables_dir, ctx=ctx)
    known = feed.select("run_id").distinct().select(F.col("run_id").alias("__known"))
    applied = state.applied_runs.select(F.col("run_id").alias("__applied"), F.col("instant").alias("__instant"))
    joined = actions.join(known, actions.run_id == known.__known, "left").join(
        applied, actions.run_id == applied.__applied, "left"
    )
    reason = (
        F.when(F.col("entity_name") != F.lit(scd2.ENTITY), F.lit("WRONG_ENTITY"))
        .when(F.col("__known").isNull(), F.lit("UNKNOWN_RUN"))
        .when(F.col("__applied").isNull() | (F.col("__instant") > F.col("acted_at")), F.lit("RUN_NOT_APPLIED"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "entity_name", "run_id", "action", "actor", "acted_at", "note", "reason"
    )




def steward_decision_latency(
    spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX, stored: scd2.DimensionState | None = None
) -> DataFrame:
    """Per applied run: when it was proposed, its first effective steward action, and the hours in
    between (NULL while it still awaits a decision), to track how long versions wait for review."""
    state = stored or dimension_state(spark, tables_dir, ctx=ctx)
    first = state.effective_actions.groupBy("run_id").agg(F.min(F.struct("acted_at", "action", "actor")).alias("__a"))
    joined = state.applied_runs.join(first, "run_id", "left")
    hours = (F.unix_micros(F.col("__a.acted_at")) - F.unix_micros(F.col("instant"))) / F.lit(3_600_000_000.0)
    return joined.select(
        "run_id",
        F.col("instant").alias("proposed_at"),
        F.col("__a.acted_at").alias("first_action_at"),
        F.col("__a.action").alias("first_action"),
        F.col("__a.actor").alias("first_actor"),
        hours.alias("hours_to_decision"),
    )
