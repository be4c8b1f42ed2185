"""Zone matching queries: keys, scored pairs, review queue, rejects, golden master, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.context import RunContext
from lakeward.functions.text import first_token
from lakeward.operators.matching import (
    can_index,
    candidate_pairs,
    comparable_names,
    connected_components,
    golden_records,
    match_decision,
    max_length_gap,
    match_keys,
    rejected_pairs,
    score_pairs,
    steward_queue,
    within_length_gap,
)
from lakeward.operators.match_weights import agreement_patterns, learn_weights
from lakeward.plans import taxi
from lakeward.plans.lake import zone_lookup
from lakeward.workspace import materialize

DEFAULT_CTX = RunContext(job_name="mdm_matching_dedup")
SURVIVORSHIP_RULE = "min(location_id) per match_key"
PAIR_COLUMNS = (
    "id_a", "id_b", "zone_a", "zone_b", "borough", "name_similarity",
    "token_a", "token_b", "token_match", "match_confidence", "decision",
)
#: The start and end of a name's longest word, its length, and the kind of zone.
WEIGHED_FEATURES = ("word_start", "word_end", "name_length", "service_zone")
QUEUE_COLUMNS = ("id_a", "id_b", "zone_a", "zone_b", "borough", "name_similarity", "match_confidence", "decision")


def zone_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lookup row with normalised zone and borough names and the exact match key."""
    return match_keys(zone_lookup(spark, tables_dir))


def pairs_from_keys(
    keyed: DataFrame,
    high: float = taxi.HIGH_CONFIDENCE,
    med: float = taxi.MEDIUM_CONFIDENCE,
    min_confidence: float | None = None,
) -> DataFrame:
    """Scored and decided pairs of keyed zone rows in the same normalised borough.

    With ``min_confidence`` only pairs that can reach it are scored (see
    :func:`max_length_gap`); when it is above what a first-token mismatch can score, pairs are
    also blocked on the first token. Either way every pair at or above ``min_confidence`` is
    returned with its exact score.
    """
    block = "borough_norm"
    rows = keyed
    token_weight = 0.10
    if min_confidence is not None and min_confidence > (1.0 - token_weight) + 5e-5:
        rows = keyed.withColumn("__block2", F.concat_ws("\u0000", "borough_norm", first_token(F.col("zone_norm"))))
        rows = rows.withColumn("__block2", F.when(F.col("borough_norm").isNotNull() & F.col("zone_norm").isNotNull(), F.col("__block2")))
        block = "__block2"
    pairs = candidate_pairs(rows, "LocationID", block, ["zone_norm", "borough_norm"]).select(
        F.col("__id_a").alias("id_a"),
        F.col("__id_b").alias("id_b"),
        F.col("zone_norm_a").alias("zone_a"),
        F.col("zone_norm_b").alias("zone_b"),
        F.col("borough_norm_a").alias("borough"),
    )
    if min_confidence is not None:
        pairs = pairs.where(within_length_gap("zone_a", "zone_b", max_length_gap(min_confidence, token_weight)))
    decided = match_decision(score_pairs(pairs, "zone_a", "zone_b", token_weight), high, med).select(*PAIR_COLUMNS)
    if min_confidence is not None:
        decided = decided.where(F.col("match_confidence") >= F.lit(min_confidence))
    return decided


def different_name_pairs(keyed: DataFrame, min_confidence: float, high: float = taxi.HIGH_CONFIDENCE, med: float = taxi.MEDIUM_CONFIDENCE) -> DataFrame:
    """The pairs of :func:`pairs_from_keys` whose names differ and reach ``min_confidence``.

    Names are compared once however many zones bear them, and only if they share a rare bigram (see
    ``comparable_names``). A threshold too low for that compares all pairs.
    """
    if not can_index(max_length_gap(min_confidence)):
        return pairs_from_keys(keyed, high, med, min_confidence).where("zone_a <> zone_b")
    rows = keyed.where("LocationID is not null").select(F.col("borough_norm").alias("block"), F.col("zone_norm").alias("name"), F.col("LocationID").alias("id"))
    near = comparable_names(rows.select("block", "name").dropna().distinct(), min_confidence)
    scored = match_decision(score_pairs(near, "name_a", "name_b"), high, med).where(F.col("match_confidence") >= min_confidence)
    first, second = rows.toDF("block", "name_a", "id_1"), rows.toDF("block", "name_b", "id_2")
    pairs = scored.join(first, ["block", "name_a"]).join(second, ["block", "name_b"]).where("id_1 <> id_2")
    in_order = F.col("id_1") < F.col("id_2")
    swap = lambda left, right: F.when(in_order, F.col(left)).otherwise(F.col(right))
    columns = {
        "id_a": F.least("id_1", "id_2"), "id_b": F.greatest("id_1", "id_2"), "zone_a": swap("name_a", "name_b"), "zone_b": swap("name_b", "name_a"),
        "borough": F.col("block"), "token_a": swap("token_a", "token_b"), "token_b": swap("token_b", "token_a"),
    }
    return pairs.select(*(columns.get(name, F.col(name)).alias(name) for name in PAIR_COLUMNS))


def zone_match_pairs(
    spark: SparkSession, tables_dir: str, high: float = taxi.HIGH_CONFIDENCE, med: float = taxi.MEDIUM_CONFIDENCE
) -> DataFrame:
    """Every candidate duplicate pair within a borough, scored and decided."""
    return pairs_from_keys(zone_match_keys(spark, tables_dir), high, med)


def steward_review_queue(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """Pairs awaiting a steward, pending, highest confidence first."""
    keyed = zone_match_keys(spark, tables_dir)
    return steward_queue(different_name_pairs(keyed, taxi.MEDIUM_CONFIDENCE), ctx, QUEUE_COLUMNS)


def rejected_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rejected pairs with every scoring column."""
    return rejected_pairs(zone_match_pairs(spark, tables_dir))


def golden_from_keys(keyed: DataFrame, ctx: RunContext) -> DataFrame:
    master = golden_records(
        keyed, "match_key", ["LocationID", "Borough", "Zone", "service_zone"], ctx, SURVIVORSHIP_RULE
    )
    return master.select(
        "LocationID", "Borough", "Zone", "service_zone", "zone_norm", "borough_norm", "match_key",
        "mdm_state", "created_at_utc", "updated_at_utc", "survivorship_rule",
    )


def golden_zone_master(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """One surviving zone per exact match key: the lowest LocationID."""
    return golden_from_keys(zone_match_keys(spark, tables_dir), ctx)


def match_audit(
    keyed: DataFrame, pairs: DataFrame, ctx: RunContext, high: float = taxi.HIGH_CONFIDENCE, med: float = taxi.MEDIUM_CONFIDENCE
) -> DataFrame:
    """One audit row: records read, pairs compared, pairs per decision and the thresholds.

    Records and pairs are unioned and counted in a single aggregation.
    """
    both = keyed.select(F.lit(True).alias("is_record"), F.lit(None).cast("string").alias("decision")).unionByName(
        pairs.select(F.lit(False).alias("is_record"), "decision")
    )
    return both.agg(
        F.count_if(F.col("is_record")).cast("long").alias("total_zone_rows"),
        F.count_if(~F.col("is_record")).cast("long").alias("total_pairs_compared"),
        F.count_if(F.col("decision") == "AUTO_MERGE").cast("long").alias("auto_merge_pairs"),
        F.count_if(F.col("decision") == "STEWARD_REVIEW").cast("long").alias("steward_review_pairs"),
        F.count_if(F.col("decision") == "REJECT").cast("long").alias("reject_pairs"),
    ).withColumns(
        {
            "high_conf_threshold": F.lit(float(high)),
            "med_conf_threshold": F.lit(float(med)),
            "job_name": F.lit(ctx.job_name),
            "generated_at_utc": ctx.now_col(),
        }
    )


def pairs_per_block(keyed: DataFrame, *within: str) -> DataFrame:
    """Exact number of candidate pairs per block, and per value of the columns ``within`` it, without
    enumerating them.

    A group of ``n`` rows with a non-null id has ``n (n - 1) / 2`` row pairs, less the pairs of
    rows sharing an id (which never pair since ``id_a < id_b`` is strict): two grouped counts.
    """
    rows = keyed.where(F.col("borough_norm").isNotNull() & F.col("LocationID").isNotNull())
    per_id = rows.groupBy("borough_norm", *within, "LocationID").agg(F.count(F.lit(1)).alias("c"))
    return per_id.groupBy(F.col("borough_norm").alias("borough"), *within).agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * (F.col("c") - 1) / 2).alias("same_id")
    ).select("borough", *within, (F.col("n") * (F.col("n") - 1) / 2 - F.col("same_id")).cast("long").alias("pairs"))


def decision_counts(keyed: DataFrame, high: float = taxi.HIGH_CONFIDENCE, med: float = taxi.MEDIUM_CONFIDENCE) -> DataFrame:
    """Per block: pairs, auto-merge, steward-review and reject counts.

    Pairs of one and the same name have confidence 1 and are counted, not listed. Of the others, only pairs that
    can reach the lower threshold are scored; every other pair is a reject, so rejects are
    the block's pair count less the two decisions. Exact, and linear in the records
    apart from the pairs that come close.
    """
    differing = different_name_pairs(keyed, min(high, med), high, med).select("borough", "decision", F.lit(1).cast("long").alias("n"))
    equal = pairs_per_block(keyed.where("zone_norm <> ''"), "zone_norm").select("borough", F.lit(1.0).alias("match_confidence"), F.col("pairs").alias("n"))
    both = differing.unionByName(match_decision(equal, high, med).select("borough", "decision", "n"))
    strong = both.groupBy("borough").agg(
        F.sum(F.when(F.col("decision") == "AUTO_MERGE", F.col("n"))).alias("auto_merge"),
        F.sum(F.when(F.col("decision") == "STEWARD_REVIEW", F.col("n"))).alias("steward_review"),
    )
    joined = pairs_per_block(keyed).join(strong, "borough", "left")
    auto = F.coalesce(F.col("auto_merge"), F.lit(0)).cast("long")
    review = F.coalesce(F.col("steward_review"), F.lit(0)).cast("long")
    return joined.select(
        "borough", "pairs", auto.alias("auto_merge"), review.alias("steward_review"),
        (F.col("pairs") - auto - review).alias("reject"),
    )


def match_audit_from_counts(keyed: DataFrame, counts: DataFrame, ctx: RunContext, high: float, med: float) -> DataFrame:
    """The one-row matching audit from records and per-block decision counts."""
    records = keyed.select(F.lit(1).alias("r"), *[F.lit(0).alias(c) for c in ("p", "a", "s", "x")])
    blocks = counts.select(
        F.lit(0).alias("r"), F.col("pairs").alias("p"), F.col("auto_merge").alias("a"),
        F.col("steward_review").alias("s"), F.col("reject").alias("x"),
    )
    both = records.unionByName(blocks)
    return both.agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name)
            for c, name in (
                ("r", "total_zone_rows"), ("p", "total_pairs_compared"), ("a", "auto_merge_pairs"),
                ("s", "steward_review_pairs"), ("x", "reject_pairs"),
            )
        ]
    ).withColumns(
        {
            "high_conf_threshold": F.lit(float(high)),
            "med_conf_threshold": F.lit(float(med)),
            "job_name": F.lit(ctx.job_name),
            "generated_at_utc": ctx.now_col(),
        }
    )


def zone_match_audit(
    spark: SparkSession,
    tables_dir: str,
    ctx: RunContext = DEFAULT_CTX,
    high: float = taxi.HIGH_CONFIDENCE,
    med: float = taxi.MEDIUM_CONFIDENCE,
) -> DataFrame:
    """One-row audit of a matching run: records, pairs compared and pairs per decision."""
    keyed = zone_match_keys(spark, tables_dir)
    return match_audit_from_counts(keyed, decision_counts(keyed, high, med), ctx, high, med)


MDM_SCORECARD_LABELS = {
    "domain": "taxi_zones",
    "metric": "duplicate_candidates_rate",
    "business_impact": "Bad master data causes incorrect joins → wrong zone reporting and broken downstream analytics",
    "owner": "MDM Steward",
    "threshold": "<= 2%",
    "action_on_failure": "Trigger steward review workflow",
}


def scorecard_row(audit: DataFrame, ctx: RunContext) -> DataFrame:
    """The master-data scorecard row for a matching audit row."""
    rate = F.try_divide(
        (F.col("auto_merge_pairs") + F.col("steward_review_pairs")).cast("double"),
        F.col("total_pairs_compared").cast("double"),
    )
    return audit.select(
        F.lit(ctx.run_id).alias("run_id"),
        *[F.lit(v).alias(k) for k, v in MDM_SCORECARD_LABELS.items()],
        F.col("total_zone_rows").alias("total_records"),
        F.col("total_pairs_compared").alias("pairs_compared"),
        "auto_merge_pairs",
        "steward_review_pairs",
        "reject_pairs",
        rate.alias("duplicate_candidates_rate"),
        ctx.now_col().alias("generated_at_utc"),
    )


def mdm_scorecard(spark: SparkSession, tables_dir: str, ctx: RunContext = DEFAULT_CTX) -> DataFrame:
    """Master-data scorecard row: matching counts with fixed governance labels."""
    return scorecard_row(zone_match_audit(spark, tables_dir, ctx), ctx)


def match_decisions_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised borough (NULL included): records, pairs and pairs per decision."""
    keyed = zone_match_keys(spark, tables_dir)
    records = keyed.groupBy("borough_norm").agg(F.count(F.lit(1)).alias("records"))
    counts = decision_counts(keyed).withColumnRenamed("borough", "__pair_borough")
    joined = records.join(counts, F.col("borough_norm").eqNullSafe(F.col("__pair_borough")), "left")
    return joined.select(
        "borough_norm",
        F.col("records").cast("long").alias("records"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("pairs", "auto_merge", "steward_review", "reject")],
    )


def links_to_smallest(keyed: DataFrame, *group: str) -> DataFrame:
    """Links ``src``, ``dst`` that hold each group of zones together: from its smallest id to every other one."""
    zones = keyed.where("LocationID is not null")
    smallest = zones.groupBy(*group).agg(F.min("LocationID").alias("src"))
    return zones.join(smallest, list(group)).where("src < LocationID").select("src", F.col("LocationID").alias("dst"))


def auto_merge_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones linked by chains of auto-merge decisions, each cluster named by its smallest id."""
    keyed = zone_match_keys(spark, tables_dir)
    nodes = keyed.where(F.col("LocationID").isNotNull()).select(F.col("LocationID").alias("node"))
    differing = different_name_pairs(keyed, taxi.HIGH_CONFIDENCE).select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    # zones of one name hang together through the smallest of them
    equal = links_to_smallest(keyed.where("zone_norm <> '' and borough_norm is not null"), "borough_norm", "zone_norm")
    labels = materialize(connected_components(nodes, differing.unionByName(equal)), "auto_merge_clusters")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("location_id"),
        F.col("label").alias("cluster_id"),
        F.col("cluster_size").cast("long").alias("cluster_size"),
    )


def name_features(keyed: DataFrame) -> DataFrame:
    """Keyed zone rows with the features that learned weights compare; empty names have no name features."""
    words = F.split("zone_norm", " ")
    longest = F.array_max(F.transform(words, lambda word: F.struct(F.length(word).alias("size"), word.alias("word"))))["word"]
    named = F.col("zone_norm") != ""
    return keyed.withColumns({
        "word_start": F.when(named, F.left(longest, F.lit(3))),
        "word_end": F.when(named, F.right(longest, F.lit(3))),
        "name_length": F.when(named, F.length("zone_norm")),
    })


def learned_match_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What agreement and disagreement in each feature say about two zones of a borough being the same.

    Weights are bits of evidence, learned from all pairs of the lookup. ``match_rate`` and
    ``other_rate`` are how often matches and other pairs agree, ``match_share`` is the share of matches.
    """
    rows = name_features(zone_match_keys(spark, tables_dir))
    learned = learn_weights(agreement_patterns(rows, "borough_norm", WEIGHED_FEATURES), WEIGHED_FEATURES)
    return spark.createDataFrame(
        [(name, learned.m[at], learned.u[at], learned.agreeing(at), learned.differing(at), learned.matches) for at, name in enumerate(learned.features)],
        "feature string, match_rate double, other_rate double, agreement_weight double, difference_weight double, match_share double",
    )
