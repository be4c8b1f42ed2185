"""Row-level data quality: rules as named boolean columns, flags, quarantine, summaries and gates.

Every operator here is one projection or one aggregation, so a rule set of any size costs a
single pass over the data and the summaries aggregate map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lakeward.context import RunContext
from lakeward.operators.prepare import as_timestamp, first_present


@dataclass(frozen=True)
class Rule:
    """A named row predicate; the row passes when it is true (NULL counts as a failure)."""

    name: str
    condition: Column


def rule_not_null(name: str, value: Column) -> Rule:
    return Rule(name, value.isNotNull())


def rule_ordered(name: str, first: Column, second: Column) -> Rule:
    """``first <= second``; NULL on either side fails."""
    return Rule(name, first <= second)


def rule_non_negative(name: str, value: Column) -> Rule:
    """NULL or ``>= 0`` passes."""
    return Rule(name, value.isNull() | (value >= 0))


def rule_range(name: str, value: Column, lo: float, hi: float) -> Rule:
    """Inclusive range; NULL passes."""
    return Rule(name, value.isNull() | value.between(lo, hi))


def flag_rows(df: DataFrame, rules: Sequence[Rule], pass_col: str = "dq_pass") -> DataFrame:
    """One non-null boolean column per rule, and whether none of them is false."""
    flagged = df.withColumns({rule.name: F.coalesce(rule.condition, F.lit(False)) for rule in rules})
    outcomes = F.array(F.lit(True), *(F.col(rule.name) for rule in rules))
    return flagged.withColumn(pass_col, ~F.array_contains(outcomes, False))


def failed_rules(flagged: DataFrame, rule_names: Sequence[str], out_col: str = "failed_rules") -> DataFrame:
    """Names of the failed rules in rule order; an empty array for a clean row."""
    if not rule_names:
        return flagged.withColumn(out_col, F.array().cast("array<string>"))
    names = F.array(*[F.when(~F.col(n), F.lit(n)) for n in rule_names])
    return flagged.withColumn(out_col, F.array_compact(names))


def split_quarantine(
    flagged: DataFrame, input_columns: Sequence[str], pass_col: str = "dq_pass"
) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: clean keeps only the input columns, quarantine drops ``dq_pass``."""
    clean = flagged.where(F.col(pass_col)).select(*input_columns)
    quarantine = flagged.where(~F.col(pass_col)).drop(pass_col)
    return clean, quarantine


def quality_summary(
    flagged: DataFrame,
    rule_names: Sequence[str],
    ctx: RunContext,
    pass_col: str = "dq_pass",
) -> DataFrame:
    """One row of counts: total, passed, failed and ``<rule>_fail_count`` per rule.

    Empty input gives counts of 0, not NULL.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col(pass_col)).alias("passed_rows")]
    aggs += [F.count_if(~F.col(n)).alias(f"{n}_fail_count") for n in rule_names]
    summary = flagged.agg(*aggs)
    ordered = ["total_rows", "passed_rows", "failed_rows"] + [f"{n}_fail_count" for n in rule_names]
    return summary.withColumn("failed_rows", F.col("total_rows") - F.col("passed_rows")).select(
        *[F.col(c).cast("long").alias(c) for c in ordered],
        F.lit(ctx.job_name).alias("job_name"),
        ctx.now_col().alias("generated_at_utc"),
    )


SCORECARD_CATALOG_SCHEMA = StructType(
    [
        StructField("rule_name", StringType(), False),
        StructField("quality_dimension", StringType(), False),
        StructField("business_metric", StringType(), False),
        StructField("owner", StringType(), False),
        StructField("threshold", StringType(), False),
        StructField("action_on_failure", StringType(), False),
    ]
)


def quality_scorecard(
    spark: SparkSession,
    summary: DataFrame,
    catalog: Sequence[tuple[str, str, str, str, str, str]],
    ctx: RunContext,
    domain: str,
) -> DataFrame:
    """One row per catalogued rule: owner, dimension, threshold, observed failure rate, PASS/FAIL.

    ``observed_value`` is failed / total rounded half-to-even to 6 decimals (0.0 for no rows);
    PASS only with zero failures. The summary is unpivoted in Spark, never collected.
    """
    catalog_df = spark.createDataFrame(list(catalog), SCORECARD_CATALOG_SCHEMA)
    names = [row[0] for row in catalog]
    stack_args = ", ".join(f"'{n}', `{n}_fail_count`" for n in names)
    long = summary.selectExpr("total_rows", f"stack({len(names)}, {stack_args}) as (rule_name, failed_rows)")
    rate = F.when(F.col("total_rows") == 0, F.lit(0.0)).otherwise(
        F.bround(F.col("failed_rows").cast("double") / F.col("total_rows").cast("double"), 6)
    )
    generated = F.lit(ctx.now_text())
    return long.join(F.broadcast(catalog_df), "rule_name").select(
        F.lit(ctx.run_id).alias("run_id"),
        generated.alias("generated_at_utc"),
        F.lit(domain).alias("domain"),
        "quality_dimension",
        "business_metric",
        "owner",
        "threshold",
        "action_on_failure",
        rate.cast(DoubleType()).alias("observed_value"),
        F.when(F.col("failed_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("pass_fail"),
        F.col("failed_rows").cast("long").alias("failed_rows"),
        F.col("total_rows").cast("long").alias("total_rows"),
    )


def quality_by_domain(scorecard: DataFrame, ctx: RunContext) -> DataFrame:
    """Per run and domain: mean of the rounded failure rates, failed rules and rules checked."""
    return scorecard.groupBy("run_id", "domain").agg(
        F.avg("observed_value").alias("avg_rule_fail_rate"),
        F.count_if(F.col("pass_fail") == "FAIL").cast("long").alias("failed_rules"),
        F.count(F.lit(1)).cast("long").alias("total_rules"),
    ).withColumn("generated_at_utc", ctx.now_col())


def pass_rate_gate(summary: DataFrame, min_rate: float = 0.98) -> DataFrame:
    """``dq_ok`` when passed / total reaches ``min_rate``; an empty input never passes."""
    rate = F.try_divide(F.col("passed_rows").cast("double"), F.col("total_rows").cast("double"))
    return summary.select(
        "total_rows",
        "passed_rows",
        rate.alias("pass_rate"),
        F.lit(float(min_rate)).alias("min_rate"),
    ).withColumn("dq_ok", F.coalesce(F.col("pass_rate") >= F.col("min_rate"), F.lit(False)))


def rule_failures_by(flagged: DataFrame, group_cols: Sequence[Column | str], rule_names: Sequence[str]) -> DataFrame:
    """Per group and rule: rows in the group, rows failing the rule (0 included) and the rate.

    One aggregation computes every rule's count; the result is then unpivoted, so the shuffle
    carries one row per group rather than one per (row, rule).
    """
    groups = [F.col(g) if isinstance(g, str) else g for g in group_cols]
    aggs = [F.count(F.lit(1)).alias("trips")] + [F.count_if(~F.col(n)).alias(f"__f_{n}") for n in rule_names]
    wide = flagged.groupBy(*groups).agg(*aggs)
    group_names = [c for c in wide.columns if c != "trips" and not c.startswith("__f_")]
    stack_args = ", ".join(f"'{n}', `__f_{n}`" for n in rule_names)
    long = wide.selectExpr(
        *[f"`{g}`" for g in group_names],
        "trips",
        f"stack({len(rule_names)}, {stack_args}) as (rule_name, failed)",
    )
    return long.select(
        *group_names,
        "rule_name",
        F.col("trips").cast("long").alias("trips"),
        F.col("failed").cast("long").alias("failed"),
        (F.col("failed").cast("double") / F.col("trips").cast("double")).alias("fail_rate"),
    )


def freshness_check(df: DataFrame, ts_col: str, ctx: RunContext, max_age_days: int = 7) -> DataFrame:
    """Warn (never fail) when the newest ``ts_col`` is older than ``max_age_days`` at ``ctx.now``."""
    latest = df.agg(F.max(ts_col).alias("latest_ingested_at"))
    age = (F.unix_micros(ctx.now_col()) - F.unix_micros(F.col("latest_ingested_at"))) / F.lit(86_400_000_000.0)
    return latest.select(
        "latest_ingested_at",
        age.alias("age_days"),
        F.lit(int(max_age_days)).alias("max_age_days"),
    ).withColumn(
        "is_stale", F.coalesce(F.col("age_days") > F.col("max_age_days"), F.lit(True))
    ).withColumn("status", F.when(F.col("is_stale"), F.lit("WARN")).otherwise(F.lit("OK")))


def column_for(df: DataFrame, candidates: Sequence[str]) -> Column | None:
    """The first present candidate as a timestamp column, or ``None`` when none exists."""
    name = first_present(df, candidates)
    return None if name is None else as_timestamp(df, name)
