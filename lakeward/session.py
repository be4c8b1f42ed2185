"""Session settings the operators are designed for.

Joins to the zone dimension are left to the planner (broadcast below the size threshold, sort
merge beyond), so adaptive execution must be on to split a hot trip key across tasks and to
coalesce the small post-aggregation shuffles. Timestamps are interpreted in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20, floor: int = 200) -> int:
    """Initial shuffle partitions for a full-data shuffle of ``input_bytes``; adaptive execution
    coalesces the smaller shuffles that follow aggregations."""
    return max(floor, -(-input_bytes // target_bytes))


def configure(builder: SparkSession.Builder, input_bytes: int | None = None) -> SparkSession.Builder:
    """Apply :data:`CLUSTER_CONF` (and a shuffle width for ``input_bytes``) to a session builder."""
    for key, value in CLUSTER_CONF.items():
        builder = builder.config(key, value)
    if input_bytes:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    return builder
