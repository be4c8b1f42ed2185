"""Stewards' match reviews applied to the zone master: one record for each real zone.

Zones are one and the same if they share a match key, if matching merges them by itself, or if a steward
says so, also through other zones. The smallest id of such a group survives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.context import RunContext
from lakeward.operators.matching import golden_records, connected_components
from lakeward.plans import taxi
from lakeward.plans.matching import different_name_pairs, links_to_smallest
from lakeward.sources.files import write_table
from lakeward.workspace import materialize

DEFAULT_CTX = RunContext(job_name="apply_match_reviews")
PAIR = ["id_a", "id_b"]
ATTRIBUTES = ["Borough", "Zone", "service_zone"]


@dataclass(frozen=True)
class ReviewedMaster:
    """``master``: the surviving zones; ``crosswalk``: the surviving id of each retired one; ``conflicts``: pairs that
    a steward wants apart and other links join; ``pending``: what is left of the review queue."""

    master: DataFrame
    crosswalk: DataFrame
    conflicts: DataFrame
    pending: DataFrame

    def write(self, folder: str) -> None:
        """Overwrite the four tables in ``folder``."""
        for name, table in vars(self).items():
            write_table(table, f"{folder}/{name}")


def apply_reviews(keyed: DataFrame, reviews: DataFrame, queue: DataFrame, ctx: RunContext = DEFAULT_CTX) -> ReviewedMaster:
    """Merge the zones of ``keyed`` (lookup rows with match keys) by their links and by ``reviews``.

    A review has ``id_a``, ``id_b`` and the ``review`` MERGE or KEEP_APART. It doesn't split zones that other
    links join, but is reported as a conflict. Reviews of ids that no zone has only leave the ``queue``.
    """
    zones = keyed.where("LocationID is not null")
    ids = zones.select(F.col("LocationID").alias("node")).distinct()
    judged = reviews.select(*PAIR, "review").distinct()
    known = judged.join(ids.toDF("id_a"), "id_a", "left_semi").join(ids.toDF("id_b"), "id_b", "left_semi").select(*PAIR, "review")
    merges = known.where("review = 'MERGE'").unionByName(different_name_pairs(zones, taxi.HIGH_CONFIDENCE), allowMissingColumns=True)
    links = links_to_smallest(zones, "match_key").unionByName(merges.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst")))
    groups = materialize(connected_components(ids, links), "apply_match_reviews")

    apart = known.where("review = 'KEEP_APART'")
    sides = apart.join(groups.toDF("id_a", "LocationID"), "id_a").join(groups.toDF("id_b", "other"), "id_b")
    conflicts = sides.where("LocationID = other").select(*PAIR, "LocationID")
    sizes = groups.groupBy(F.col("label").alias("LocationID")).agg(F.count("*").alias("merged_zones"))
    counts = conflicts.groupBy("LocationID").agg(F.count("*").alias("conflicts"))
    survivors = golden_records(zones.select("LocationID", *ATTRIBUTES), "LocationID", ATTRIBUTES, ctx, "min(location_id) per group")
    master = survivors.join(sizes, "LocationID").join(counts, "LocationID", "left")
    return ReviewedMaster(
        master.select("LocationID", *ATTRIBUTES, "merged_zones", F.coalesce("conflicts", F.lit(0).cast("long")).alias("conflicts")),
        groups.where("node <> label").select(F.col("node").alias("retired_id"), F.col("label").alias("surviving_id")),
        conflicts.withColumnRenamed("LocationID", "surviving_id"),
        queue.join(judged, PAIR, "left_anti").select(*queue.columns),
    )
