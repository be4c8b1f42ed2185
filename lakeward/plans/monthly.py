"""Trips loaded month by month into tables that last, each run building on the one before.

The lake is a folder with the tables ``curated``, ``quarantine`` and ``orphans``, split by month, the run
events and the reports. A run works on one month. Its flagged trips are written once; the tables then
take over the files, the passing ones only after the quality gate.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.context import RunContext, ts_lit
from lakeward.functions.temporal import utc_date
from lakeward.operators.audit import table_history_audit
from lakeward.operators.integrity import find_orphans
from lakeward.operators.prepare import validated_layer
from lakeward.operators.quality import freshness_check, quality_scorecard, quality_summary
from lakeward.plans import taxi
from lakeward.plans.lake import curated_layer, zone_lookup
from lakeward.plans.matching import golden_zone_master
from lakeward.plans.tables import load
from lakeward.plans.workflows import record_event, recorded_run
from lakeward.sources.files import write_csv_report, write_partitioned, write_table
from lakeward.sources.versioned import Part, VersionedTable
from lakeward.workspace import materialize, new_run_folder

DEFAULT_CTX = RunContext(job_name="monthly_trip_load", actor="lake_scheduler")
MONTH = "__month"
REPORT_SCHEMA = "load_month date, total_rows long, passed_rows long, failed_rows long, pass_rate double, dq_ok boolean, curated_rows long"


@dataclass(frozen=True)
class Sources:
    """What every run reads: raw trips, zone lookup, ids of the zone master, its deliveries, and
    commit histories of other tables."""

    trips: DataFrame
    lookup: DataFrame
    master_ids: DataFrame
    deliveries: DataFrame
    histories: tuple[DataFrame, ...] = ()


class TripLake:
    """The tables under one folder, empty at first."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self.curated, self.quarantine, self.orphans = (VersionedTable(spark, f"{self.folder}/{name}") for name in ("curated", "quarantine", "orphans"))
        self.events_path = f"{self.folder}/run_events"

    def load_month(self, sources: Sources, month: date, ctx: RunContext = DEFAULT_CTX, min_rate: float = taxi.MIN_PASS_RATE) -> dict:
        """Load one month and return its report row.

        The month's passing trips replace those loaded before only if at least ``min_rate`` of all
        pass. If not, the run counts as failed and the curated table stays as it is. Failing
        trips go to quarantine either way. A run that dies on the way leaves the curated table
        as it was, and may be repeated.
        """
        ctx = ctx.with_(run_id=f"{ctx.run_id}_{month:%Y_%m}")
        with recorded_run(self.spark, ctx, self.events_path):
            report = self._load(sources, month, ctx, min_rate)
            failure = None if report["dq_ok"] else f"pass rate {report['pass_rate']} is below {min_rate}"
            record_event(self.spark, ctx, "FAILED" if failure else "SUCCEEDED", self.events_path, failure)
        return report

    def _load(self, sources: Sources, month: date, ctx: RunContext, min_rate: float) -> dict:
        start = datetime(month.year, month.month, 1, tzinfo=timezone.utc)
        end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=timezone.utc)
        pickup = F.col("tpep_pickup_datetime")
        raw = sources.trips.where((pickup >= ts_lit(start)) & (pickup < ts_lit(end)))
        enriched = curated_layer(validated_layer(raw, ctx), sources.lookup, ctx)
        flagged, rules = taxi.flag_trips(enriched)
        staged = f"{self.folder}/staged/{uuid.uuid4().hex}"
        flagged.write.partitionBy("dq_pass").parquet(staged)

        written = self.spark.read.schema(flagged.schema).parquet(staged)
        counted = quality_summary(written, rules, ctx)
        summary = self.spark.createDataFrame(counted.collect(), counted.schema)
        counts = summary.first()
        rate = counts["passed_rows"] / counts["total_rows"] if counts["total_rows"] else None
        ok = rate is not None and rate >= min_rate
        write_csv_report(quality_scorecard(self.spark, summary, taxi.TRIP_SCORECARD_CATALOG, ctx, taxi.SCORECARD_DOMAIN), f"{self.folder}/scorecard_csv", mode="append")

        name = f"{month:%Y-%m}"
        failing = Part(name, f"{staged}/dq_pass=false", counts["failed_rows"])
        self.quarantine.commit(flagged.drop("dq_pass").schema, [failing], ctx, [name])
        if freshness_check(sources.deliveries, "ingested_at", ctx).first()["status"] == "WARN":
            record_event(self.spark, ctx, "WARN", self.events_path, "zone master is stale")
        if ok:
            passing = Part(name, f"{staged}/dq_pass=true", counts["passed_rows"])
            published = self.curated.commit(enriched.schema, [passing], ctx, [name])
            trips = self.curated.rows_of(published, [name])
            orphans = find_orphans(trips, sources.master_ids, taxi.ORPHAN_ROLES, ctx)
            self.orphans.commit(orphans.schema, self.orphans.stage_one(orphans, name), ctx, [name])
            histories = [*sources.histories, self.curated.history(), self.quarantine.history(), self.orphans.history()]
            write_table(table_history_audit(histories, self.folder, ctx), f"{self.folder}/table_history_audit")
        else:
            published = self.curated.version()
        return {
            "load_month": month, "total_rows": counts["total_rows"], "passed_rows": counts["passed_rows"], "failed_rows": counts["failed_rows"],
            "pass_rate": rate, "dq_ok": ok, "curated_rows": published.rows if published else 0,
        }


def sources_of(spark: SparkSession, tables_dir: str) -> Sources:
    """The tables in ``tables_dir``; the zone master is built once and written."""
    master = materialize(golden_zone_master(spark, tables_dir).select("LocationID"), "monthly_trip_load")
    return Sources(
        load(spark, tables_dir, "yellow_trips"), zone_lookup(spark, tables_dir), master, load(spark, tables_dir, "zone_feed"), (load(spark, tables_dir, "table_history"),)
    )


def months_of(trips: DataFrame) -> list[date]:
    """The first days of the months that have valid trips, oldest first."""
    month = F.trunc(utc_date(F.col("tpep_pickup_datetime")), "month").alias("month")
    return [row["month"] for row in validated_layer(trips, DEFAULT_CTX).select(month).distinct().orderBy("month").collect()]


def load_all_months(spark: SparkSession, tables_dir: str, lake: TripLake, min_rate: float, ctx: RunContext) -> list[dict]:
    """Load every month, oldest first. Trips are dealt out by month once, so that no run scans those of other months."""
    sources = sources_of(spark, tables_dir)
    folder = new_run_folder(spark, "trips_by_month")
    pickup = F.col("tpep_pickup_datetime")
    write_partitioned(sources.trips.where(pickup.isNotNull()).withColumn(MONTH, F.date_format(utc_date(pickup), "yyyy-MM")), folder, [MONTH])
    trips_in = lambda month: spark.read.schema(sources.trips.schema).parquet(f"{folder}/{MONTH}={month:%Y-%m}")
    return [lake.load_month(replace(sources, trips=trips_in(month)), month, ctx, min_rate) for month in months_of(sources.trips)]


def monthly_lake_loads(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, min_rate: float = taxi.MIN_PASS_RATE, ctx: RunContext = DEFAULT_CTX
) -> DataFrame:
    """Load every month of the trips in turn and report each run: its trips, how many pass, whether
    it was published, and how many trips the curated table then has. ``lake_dir`` is where the tables
    are (default: a new folder)."""
    lake = TripLake(spark, lake_dir or new_run_folder(spark, "monthly_lake_loads"))
    reports = load_all_months(spark, tables_dir, lake, min_rate, ctx)
    return spark.createDataFrame([tuple(report.values()) for report in reports], REPORT_SCHEMA)


def restore_curated_table(
    spark: SparkSession,
    tables_dir: str,
    version: int | None = None,
    lake_dir: str | None = None,
    min_rate: float = taxi.MIN_PASS_RATE,
    ctx: RunContext = DEFAULT_CTX,
) -> DataFrame:
    """Undo a bad load: after all monthly loads, make an earlier ``version`` of the curated table
    (default: the last but one) current again. One row per version, read back from the table as it was:
    the month it brought, its trips and their fares."""
    lake = TripLake(spark, lake_dir or new_run_folder(spark, "restore_curated_table"))
    load_all_months(spark, tables_dir, lake, min_rate, ctx)
    newest = lake.curated.version()
    if newest and newest.number:
        lake.curated.restore(newest.number - 1 if version is None else version, ctx)
    commits = lake.curated.history().orderBy("version").collect()
    found, before = [], set()
    for commit in commits:
        state = lake.curated.version(commit["version"])
        new = {part.folder: part.part for part in state.parts if part.folder not in before}
        before |= set(new)
        month = date.fromisoformat(f"{min(new.values())}-01") if commit["operation"] == "WRITE" and new else None
        facts = lake.curated.rows_of(state).agg(F.count("*").alias("trips"), F.sum("fare_amount").alias("fare_total"))
        found.append(facts.select(F.lit(commit["version"]).alias("version"), F.lit(commit["operation"]).alias("operation"), F.lit(month).cast("date").alias("load_month"), "trips", "fare_total"))
    report = spark.createDataFrame([], "version long, operation string, load_month date, trips long, fare_total double")
    for row in found:
        report = report.unionByName(row)
    return report
