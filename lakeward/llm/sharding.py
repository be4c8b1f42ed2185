"""Sharding in random order by a two-pass external shuffle.

The first pass scatters the records over buckets that fit in memory, by seeded hashes. The second
takes one bucket at a time, gives its records the places of a Fisher-Yates shuffle and numbers them
after those of the shard's earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.workspace import materialize

#: Bytes that every record counts besides those of its text.
RECORD_BYTES = 16
#: Copies of one row that a task writes out, and partitions in which the buckets' orders are drawn.
COPIES_AT_ONCE, ORDER_PARTITIONS = 10_000, 4096
#: Up to so many repeated rows, their hashes go to every task, and no other row is shuffled to find them.
REPEATS_TO_SEND = 1_000_000


def highest_draw(key: Column, shards: int) -> Column:
    """The shard in which ``key`` draws the highest number (rendezvous hashing). One more shard
    takes over exactly the keys that draw more there."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.struct(F.xxhash64(key, shard).alias("draw"), shard.alias("shard")))
    return F.array_max(draws)["shard"]


def record_bytes(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long")


def numbered_copies(records: DataFrame) -> DataFrame:
    """``records`` in which repeated rows draw numbers of their own, so that they spread over buckets.

    Equal rows are first counted and then written out again, ``COPIES_AT_ONCE`` by a task, so that
    no task holds all copies of one row.
    """
    again = materialize(records.groupBy("_draw").count().where("count > 1").select("_draw"), "sharding")
    repeats = again.count()
    if not repeats:
        return records
    if repeats <= REPEATS_TO_SEND:
        again = F.broadcast(again)
    counted = records.join(again, "_draw", "left_semi").groupBy("_shard", "_draw", "_bytes", "_record").agg(F.count("*").alias("n"))
    counted = materialize(counted, "sharding")
    parts = counted.withColumn("first", F.explode(F.sequence(F.lit(1).cast("long"), "n", F.lit(COPIES_AT_ONCE).cast("long")))).repartition("_draw", "first")
    last = F.least(F.col("first") + (COPIES_AT_ONCE - 1), F.col("n"))
    copies = parts.withColumn("copy", F.explode(F.sequence("first", last))).withColumn("_draw", F.xxhash64("_draw", "copy"))
    return records.join(again, "_draw", "left_anti").select(*records.columns).unionByName(copies.select(*records.columns))


def random_orders(counts: DataFrame, first_buckets: Column, buckets: int, seed: int) -> DataFrame:
    """``counts`` with ``_order``, the numbers from 0 to ``n`` - 1 after a Fisher-Yates shuffle.

    Shuffles draw from a generator for each partition, so the number of a bucket alone decides its
    partition and its place there. The order is then the same on every cluster.
    """
    number = (first_buckets + F.col("_bucket")).cast("int")
    partitions = min(buckets, ORDER_PARTITIONS)
    dealt = counts.withColumn("_number", number).repartitionById(partitions, F.col("_number") % partitions).sortWithinPartitions("_number")
    return dealt.withColumn("_order", F.shuffle(F.sequence(F.lit(0), (F.col("n") - 1).cast("int")), seed)).drop("_number")


def shard_records(
    docs: DataFrame,
    shards: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 16 * 2**20,
    seed: int = 11,
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the record's place in its shard
    (0 and up without gaps).

    The id and the number of shards alone decide the shard, so a document stays in its shard when
    others come or go. Records of one id, or with a NULL id, share a shard; it is then cut into
    more buckets. The rows and ``seed`` alone decide the slots, not the cluster or the order of the
    rows. Columns of ``docs`` with these two names are replaced. An empty table stays empty. A text
    is never split, so a task needs memory for its longest one besides ``bucket_bytes``.
    """
    row_id, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    names = [name for name in docs.columns if name.lower() not in ("shard", "slot")]
    # maps can't be hashed; rows that differ only there count as repeated
    hashed = [F.col(f"`{field.name}`") for field in docs.schema if field.name in names and "map<" not in field.dataType.simpleString()]
    records = docs.select(
        highest_draw(row_id, shards).alias("_shard"), F.xxhash64(F.lit(seed), *hashed).alias("_draw"), record_bytes(text).alias("_bytes"),
        F.struct(*(F.col(f"`{name}`") for name in names)).alias("_record"),
    )
    totals = {row["_shard"]: row["n"] for row in records.groupBy("_shard").agg(F.sum("_bytes").alias("n")).collect()}
    sizes = [-(-totals.get(shard, 0) // bucket_bytes) or 1 for shard in range(shards)]
    buckets, firsts = (F.element_at(F.array(*map(F.lit, numbers)), F.col("_shard") + 1) for numbers in (sizes, [sum(sizes[:shard]) for shard in range(shards)]))
    placed = numbered_copies(records).withColumn("_bucket", F.pmod("_draw", buckets))
    counts = placed.groupBy("_shard", "_bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("_shard").orderBy("_bucket")) - F.col("n")
    orders = random_orders(counts.withColumn("_before", before), firsts, sum(sizes), seed)
    orders = materialize(orders.select("_shard", "_bucket", "_before", "_order"), "sharding")

    scattered = placed.drop("_bytes").repartition("_shard", "_bucket").sortWithinPartitions("_shard", "_bucket", "_draw")
    gathered = scattered.groupBy("_shard", "_bucket").agg(F.collect_list("_record").alias("_records"))
    shuffled = gathered.join(orders, ["_shard", "_bucket"]).select("_shard", "_before", F.inline(F.arrays_zip("_order", "_records")))
    return shuffled.select("_records.*", F.col("_shard").alias("shard"), (F.col("_before") + F.col("_order")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard; files hold whole buckets in their random order."""
    sharded.write.partitionBy("shard").parquet(path)
