"""Mixing sources to target weights.

Every document draws a random key from its hash. Within a source the documents stand in the order
of their keys; prefix sums of their sizes tell where the source's budget ends, and everything
before that point is taken. The whole decision is one key for each source, so the documents
themselves are never sorted or moved. A budget beyond the source's own size takes it all as often
as it fits and cuts the last epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.columns import unused
from lakeward.workspace import materialize

WORD_GAP = "[ \\t-\\r]+"
#: The leading bits of a key name the range of keys it is in.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.size(F.array_remove(F.split(text, WORD_GAP), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Adds ``target`` to one row per source with ``source`` and ``source_size``.

    Sources in code point order, NULL last, get the ``weights`` in turn and share the total of all
    sizes. None gets more than ``max_epochs`` times its size; what is cut goes to the others by
    weight. That means each target is the source's weight times a common level, or its cap if that
    is lower. In the order of cap to weight the capped sources come first.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")))
    weighted = weighted.withColumn("cap", F.col("source_size") * float(max_epochs))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    leveled = weighted.withColumn("level", left / F.sum("weight").over(onward))
    free = F.col("cap") > F.col("level") * F.col("weight")
    common = F.max(F.when(free, F.col("level"))).over(everything)
    return leveled.select("source", "source_size", F.when(free, common * F.col("weight")).otherwise(F.col("cap")).alias("target"))


def plan_mix(drawn: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Per source: ``source_size``, ``target``, the number of whole ``epochs``, the key ``cut`` up
    to which documents are taken once more, and the key ``edge`` of the document in which the
    budget ends with the ``edge_share`` of it that still fits (NULL: none).

    ``drawn`` has ``source``, ``size`` and ``key``. Sums are first taken over ranges of keys; only
    the range in which a budget ends is looked at key by key.
    """
    ranges = materialize(drawn.groupBy("source", F.shiftright("key", 64 - RANGE_BITS).alias("range")).agg(F.sum("size").alias("size")), "mixing")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("epochs", whole.cast("long")).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    budgets = materialize(budgets, "mixing")

    def in_source(table: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        renamed = other.withColumnRenamed("source", "of_source")
        return table.join(renamed, table["source"].eqNullSafe(renamed["of_source"]), how).drop("of_source")

    up_to = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    ends = in_source(ranges.withColumn("through", up_to), budgets.select("source", "rest"))
    ends = ends.where((F.col("through") - F.col("size") < F.col("rest")) & (F.col("through") >= F.col("rest")))
    ends = materialize(ends.select("source", "range", "rest", (F.col("through") - F.col("size")).alias("before")), "mixing")
    keys = drawn.withColumn("range", F.shiftright("key", 64 - RANGE_BITS)).groupBy("source", "range", "key").agg(F.sum("size").alias("size"))
    last = ends.withColumnsRenamed({"source": "of_source", "range": "of_range"})
    keys = keys.join(last, keys["source"].eqNullSafe(last["of_source"]) & (keys["range"] == last["of_range"]))
    through = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    keys = keys.withColumn("through", through).withColumn("share", 1 - F.try_divide(F.col("through") - F.col("rest"), F.col("size")))  # NULL without words
    cuts = keys.groupBy("source", "range").agg(
        F.max(F.when(F.col("through") <= F.col("rest"), F.col("key"))).alias("cut"),
        F.max(F.when((F.col("share") > 0) & (F.col("share") < 1), F.struct("key", "share"))).alias("edge"),
    )
    lowest = F.when(F.col("range") > -(2 ** (RANGE_BITS - 1)), F.shiftleft(F.col("range"), 64 - RANGE_BITS) - 1)
    cuts = cuts.select("source", F.coalesce("cut", lowest).alias("cut"), F.col("edge.key").alias("edge"), F.col("edge.share").alias("edge_share"))
    return materialize(in_source(budgets, cuts, "left").drop("rest"), "mixing")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: float = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 7,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (words its source should give),
    ``taken`` (words the mix takes of the document, repeats counted) and ``epochs`` (how often it
    is taken if documents stay whole).

    Targets are those of ``source_targets``. ``taken`` ends each source at its exact budget, within
    a document if need be; ``epochs`` counts that document in full if at least half of it fits.
    The choice depends on ``seed``, ids and texts only; rows equal in both share one key and are
    taken alike. A NULL text has size 0, a NULL source is a source of its own. Columns of ``docs``
    with these names are replaced.
    """
    text, source = F.col(f"`{text_col}`"), F.col(f"`{source_col}`")
    key = F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), text)
    drawn = materialize(docs.select(source.alias("source"), word_count(text).alias("size"), key.alias("key")), "mixing")
    (planned,) = unused(docs, "plan")
    plan = F.col(planned)
    plans = plan_mix(drawn, weights, max_epochs).select(F.struct("source", "source_size", "target", "epochs", "cut", "edge", "edge_share").alias(planned))
    mixed = docs.join(plans, source.eqNullSafe(plan["source"]), "left")
    # the part of the last epoch that the document is in
    part = F.when(key <= plan["cut"], 1.0).when(key == plan["edge"], plan["edge_share"]).otherwise(0.0)
    return mixed.withColumns({
        "size": word_count(text),
        "source_size": plan["source_size"],
        "target": plan["target"],
        "epochs": plan["epochs"] + F.when(part >= 0.5, 1).otherwise(0),
        "taken": plan["epochs"] * word_count(text) + F.round(part * word_count(text)).cast("long"),
    }).drop(planned)


def take_mix(docs: DataFrame, **options: object) -> DataFrame:
    """The mix in whole documents: each row of ``docs`` as often as ``mix_sources`` says in
    ``epochs``."""
    (row,) = unused(docs, "row")
    copies = mix_sources(docs.withColumn(row, F.struct(*(docs[f"`{name}`"] for name in docs.columns))), **options)
    return copies.where("epochs > 0").select(row, F.explode(F.sequence(F.lit(1).cast("long"), F.col("epochs")))).select(f"{row}.*")
