"""The tree of conversation beginnings, with totals for each of its branches.

Conversations that start with the same turns share a path from the root. A node stands for one
sequence of first turns, and is named by the smallest conversation that begins with it and by its depth.

Totals over everything below a node come from a centroid decomposition. A component of the forest is
split at the node that leaves no part with more than half of it; the sum of what lies at and below
that node is added to every node on the way from it to the component's top; the parts are split in
the same way. Each pair of ancestor and descendant is parted once, so each value is added once, and
the number of rounds grows with the logarithm of the component, however deep it is.

Components are cut out before that, so that a task never holds more than ``max_turns`` nodes. The turns
that a node's conversations still have before them bound the size of its branch. Branches within the
limit are components. What is above them is a much smaller tree, which is treated in the same way once
its nodes hold the totals of the branches below.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.workspace import materialize

#: Turns of one conversation that are numbered or summed together.
CHUNK = 4096
PARTS = ("p0", "p1", "p2", "p3")
HALF = 0xFFFFFFFF


class PrefixTree(NamedTuple):
    """``nodes``: ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_chars``. ``ends``: for every conversation ``ended``, the node ``conv_id``, ``depth`` of its last turn."""

    nodes: DataFrame
    ends: DataFrame


def before_chunk(rows: DataFrame, chunk: Column, sums: dict[str, Column]) -> DataFrame:
    """Per conversation and chunk the ``sums`` over all earlier chunks, and ``last``, the number of its rows.

    With the running sums inside each chunk this gives running sums over a conversation without
    having all of it in one task.
    """
    totals = rows.groupBy(F.col("conv").alias("in_conv"), chunk.alias("in_chunk")).agg(F.count("*").alias("rows"), *(value.alias(name) for name, value in sums.items()))
    whole = Window.partitionBy("in_conv")
    earlier = whole.orderBy(F.col("in_chunk").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    found = [F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in sums]
    return totals.select("in_conv", "in_chunk", F.sum("rows").over(whole).alias("last"), *found)


def paths_of(turns: DataFrame) -> DataFrame:
    """Every conversation's way through the tree: ``conv``, ``depth`` from 1, ``last`` (its number of
    turns), ``chars``, and the names of the node (``a``, ``b``) and its parent (``up_a``, ``up_b``).

    A name is a sum of hashes of position and content of all turns so far, of 128 bits.
    """
    chunk = F.floor(F.col("turn") / CHUNK)
    offsets = before_chunk(turns, chunk, {"n": F.count("*")})
    inside = Window.partitionBy("conv", chunk).orderBy(F.col("turn").asc_nulls_first(), "c1", "c2")
    placed = turns.join(offsets, (F.col("conv") == F.col("in_conv")) & chunk.eqNullSafe(F.col("in_chunk")))
    placed = placed.select("conv", "chars", "c1", "c2", (F.col("n_before") + F.row_number().over(inside)).alias("depth"))
    first, second = F.xxhash64("depth", "c1"), F.xxhash64("depth", "c2")
    high = lambda value: F.shiftrightunsigned(value, 32)
    parts = dict(zip(PARTS, (high(first), first.bitwiseAND(HALF), high(second), second.bitwiseAND(HALF)), strict=True))
    placed = materialize(placed.select("conv", "depth", "chars", *(part.alias(name) for name, part in parts.items())), "prefixes")

    chunk = F.floor((F.col("depth") - 1) / CHUNK)
    offsets = before_chunk(placed, chunk, {name: F.sum(name) for name in PARTS})
    so_far = Window.partitionBy("conv", chunk).orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.join(offsets, (F.col("conv") == F.col("in_conv")) & (chunk == F.col("in_chunk")))
    through = summed.select("conv", "depth", "last", "chars", *PARTS, *((F.col(f"{name}_before") + F.sum(name).over(so_far)).alias(f"{name}_sum") for name in PARTS))

    def name(high_sum: Column, low_sum: Column) -> Column:
        return F.shiftleft(high_sum.bitwiseAND(HALF), 32).bitwiseOR(low_sum.bitwiseAND(HALF))

    own = [F.col(f"{part}_sum") for part in PARTS]
    up = [F.col(f"{part}_sum") - F.col(part) for part in PARTS]
    return through.select(
        "conv", "depth", "last", "chars",
        name(*own[:2]).alias("a"), name(*own[2:]).alias("b"), name(*up[:2]).alias("up_a"), name(*up[2:]).alias("up_b"),
    )


def add_below(parent: np.ndarray, depth: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (a row each) over every node and all below it, by centroid decomposition.

    ``parent`` is a node's position, or -1 at the top of a component.
    """
    total = np.zeros_like(values)
    parent = parent.copy()
    by_depth = np.argsort(depth, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1) if len(depth) else []
    component = np.arange(len(parent))
    while levels:
        for level in levels:
            component[level] = np.where(parent[level] >= 0, component[parent[level]], level)
        size = np.zeros(len(parent), np.int64)
        for level in reversed(levels):
            size[level] += 1
            inner = level[parent[level] >= 0]
            np.add.at(size, parent[inner], size[inner])
        # over half of a component lies below each node of one chain from its top; the last is the centroid
        alive = np.concatenate(levels)
        big = alive[2 * size[alive] > size[component[alive]]]
        centroid = np.full(len(parent), -1)
        centroid[component[big]] = big  # ascending depth: the deepest stays
        below = np.zeros(len(parent), bool)
        for level in levels:
            below[level] = (centroid[component[level]] == level) | ((parent[level] >= 0) & below[parent[level]])
        sums = np.zeros_like(values)
        inside = alive[below[alive]]
        np.add.at(sums, component[inside], values[inside])
        tops = np.unique(component[alive])
        at, gain = centroid[tops], sums[tops]
        while len(at):
            total[at] += gain
            inner = parent[at] >= 0
            at, gain = parent[at[inner]], gain[inner]
        cut = np.zeros(len(parent), bool)
        cut[centroid[tops]] = True
        parent[(parent >= 0) & cut[parent]] = -1
        levels = [rest for level in levels if len(rest := level[~cut[level]])]
    return total


def add_below_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``add_below`` for whole components; the rows come sorted by component."""
    held: list[pa.RecordBatch] = []

    def solve(table: pa.Table) -> pa.RecordBatch:
        conv, depth, up, component = (table[name].to_numpy() for name in ("conv_id", "depth", "parent_conv_id", "component"))
        order = np.lexsort((conv, depth))
        conv, depth, up, component = conv[order], depth[order], up[order], component[order]
        names = np.unique(conv)
        key = depth * len(names) + np.searchsorted(names, conv)
        at = np.minimum(np.searchsorted(names, up), len(names) - 1)
        parent = np.minimum(np.searchsorted(key, (depth - 1) * len(names) + at), len(key) - 1)
        known = (names[at] == up) & (conv[parent] == up) & (depth[parent] == depth - 1) & (component[parent] == component)
        values = np.stack([table[name].to_numpy()[order] for name in ("n_leaves", "saved_chars")], axis=1)
        sums = add_below(np.where(known, parent, -1), depth, values)
        columns = [conv, depth, up, sums[:, 0], sums[:, 1], ~known]
        return pa.record_batch([pa.array(column) for column in columns], ["conv_id", "depth", "parent_conv_id", "n_leaves", "saved_chars", "is_top"])

    for batch in batches:
        if not len(batch):
            continue
        component = batch["component"].to_numpy()
        whole = int(np.searchsorted(component, component[-1]))
        if whole or (held and held[-1]["component"][-1].as_py() != component[-1]):
            yield solve(pa.Table.from_batches([*held, batch.slice(0, whole)]))
            held = []
        held.append(batch.slice(whole))
    if held:
        yield solve(pa.Table.from_batches(held))


def roll_up(nodes: DataFrame, paths: DataFrame, max_turns: int) -> DataFrame:
    """``n_leaves`` and ``saved_chars`` of every node and all below it, by ``conv_id`` and ``depth``.

    Conversations longer than a quarter of ``max_turns`` are cut into bands of depth, which are treated
    from the deepest up. Usually there is one.
    """
    band = max(1, max_turns // 4)
    values = ("n_leaves", "saved_chars")
    schema = "conv_id long, depth long, parent_conv_id long, n_leaves long, saved_chars long, is_top boolean"
    done: list[DataFrame] = []
    for_above: list[DataFrame] = []
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    for top in range((deepest - 1) // band * band, -1, -band):
        inside = F.col("depth").between(top + 1, top + band)
        # ``named`` is the node's own name, ``via`` a conversation whose way leads through it
        way = paths.where(inside).select("conv", "depth", "a", "b", F.least("last", F.lit(top + band)).alias("last"), F.col("conv").alias("named"))
        rest = nodes.where(inside).select("conv_id", "depth", "parent_conv_id", *values, F.col("conv_id").alias("via"))
        arriving, for_above = for_above, []
        while True:
            ahead = way.groupBy("a", "b").agg(F.sum(F.col("last") - F.col("depth") + 1).alias("turns"), F.min("named").alias("h_conv"), F.min("depth").alias("h_depth"))
            heavy = materialize(ahead.where(F.col("turns") > max_turns), "prefixes")
            is_last = heavy.isEmpty()
            if arriving:
                summed = reduce(DataFrame.unionByName, arriving).groupBy("to_conv", "to_depth").agg(*(F.sum(name).alias(f"more_{name}") for name in values))
                rest = rest.join(summed, (F.col("conv_id") == F.col("to_conv")) & (F.col("depth") == F.col("to_depth")), "left")
                rest = rest.select("conv_id", "depth", "parent_conv_id", "via", *((F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name) for name in values))
            if is_last:
                firsts, light = way.where(F.col("depth") == top + 1), rest
            else:
                upper = materialize(way.join(heavy.select("a", "b"), ["a", "b"], "left_semi"), "prefixes")
                above = upper.groupBy(F.col("conv").alias("of")).agg(F.max("depth").alias("heavy_depth"))
                firsts = way.join(above, F.col("conv") == F.col("of"), "left").where(F.col("depth") == F.coalesce("heavy_depth", F.lit(top)) + 1)
                light = rest.join(heavy, (F.col("conv_id") == F.col("h_conv")) & (F.col("depth") == F.col("h_depth")), "left_anti")
            parts = light.join(firsts.select("conv", F.col("a").alias("component")), F.col("via") == F.col("conv"))
            dealt = parts.select("component", "conv_id", "depth", "parent_conv_id", *values).repartition("component").sortWithinPartitions("component")
            finished = materialize(dealt.mapInArrow(add_below_batches, schema), "prefixes")
            done.append(finished.select("conv_id", "depth", *values))
            tops = finished.where("is_top").select(F.col("parent_conv_id").alias("to_conv"), (F.col("depth") - 1).alias("to_depth"), *values)
            for_above.append(tops.where(F.col("to_depth") == top))
            if is_last:
                break
            arriving = [tops.where(F.col("to_depth") > top)]
            # one conversation for each lowest heavy node is enough to know the ways through the rest
            lowest = upper.join(above, F.col("conv") == F.col("of")).groupBy("a", "b").agg(F.min("conv").alias("of"), F.max("heavy_depth").alias("heavy_depth"), F.min("depth").alias("at"))
            lowest = lowest.where(F.col("heavy_depth") == F.col("at")).select("of", "heavy_depth")
            renamed = upper.join(heavy.select("a", "b", "h_conv"), ["a", "b"]).join(lowest, F.col("conv") == F.col("of"))
            way = materialize(renamed.select("conv", "depth", "a", "b", F.col("heavy_depth").alias("last"), F.col("h_conv").alias("named")), "prefixes")
            through = way.groupBy(F.col("named").alias("h_conv"), F.col("depth").alias("h_depth")).agg(F.min("conv").alias("via"))
            rest = rest.drop("via").join(through, (F.col("conv_id") == F.col("h_conv")) & (F.col("depth") == F.col("h_depth"))).drop("h_conv", "h_depth")
            rest = materialize(rest, "prefixes")
    return reduce(DataFrame.unionByName, done) if done else nodes.select("conv_id", "depth", *values)


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    max_turns: int = 200_000,
) -> PrefixTree:
    """Every distinct beginning of the conversations in ``turns``, which has one row per turn.

    ``n_convs`` counts the conversations that begin so, ``n_children`` the different next turns and
    ``n_leaves`` the beginnings in the branch that nothing follows. ``saved_chars`` says how much text
    a store that keeps each node once saves in the branch: for every node the characters of its last
    turn, once for each conversation but the first. The root has depth 0, no turn and no parent.

    Turns count by number, NULL first, and of equal numbers by a hash of role and text. A NULL role
    or text counts as empty. Repeated rows are turns of their own. Rows without an id are left out; ids
    are whole numbers. ``conversations`` may name further conversations, which have no turns and
    end at the root. Without any conversation there is no root. Other columns don't matter.
    Long texts are only hashed and counted.
    """
    role, text = (F.coalesce(F.col(f"`{name}`"), F.lit("")) for name in (role_col, text_col))
    conv = F.col(f"`{id_col}`").cast("long")
    known = turns.where(conv.isNotNull())
    contents = known.select(
        conv.alias("conv"), F.col(f"`{turn_col}`").alias("turn"), F.length(text).cast("long").alias("chars"),
        F.xxhash64(role, text).alias("c1"), F.xxhash64(F.lit(1), role, text).alias("c2"),
    )
    paths = materialize(paths_of(contents), "prefixes")
    ids = paths.where("depth = 1").select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(conv.alias("conv")).where("conv is not null")).distinct()
    first, number = ids.agg(F.min("conv"), F.count("*")).first()

    named = paths.groupBy("a", "b").agg(F.min("conv").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), *(F.min(name).alias(name) for name in ("chars", "up_a", "up_b")))
    named = materialize(named, "prefixes")
    parents = named.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    linked = named.join(parents, ["up_a", "up_b"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(first)))
    linked = materialize(linked.drop("up_a", "up_b"), "prefixes")
    children = linked.groupBy(F.col("parent_conv_id").alias("of_conv"), (F.col("depth") - 1).alias("of_depth")).agg(F.count("*").alias("n_children"))
    nodes = linked.join(children, (F.col("conv_id") == F.col("of_conv")) & (F.col("depth") == F.col("of_depth")), "left")
    nodes = nodes.select(
        "a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"),
    )
    nodes = materialize(nodes, "prefixes")
    totals = materialize(roll_up(nodes, paths, max_turns), "prefixes")
    below = nodes.drop("n_leaves", "saved_chars").join(totals, ["conv_id", "depth"])
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    highest = totals.where("depth = 1").agg(F.count("*").alias("n_children"), F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_chars"), F.lit(0)).alias("saved_chars"))
    root = highest.where(F.lit(number > 0)).select(
        F.lit(first).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), F.lit(number).cast("long").alias("n_convs"),
        "n_children", "n_leaves", "saved_chars",
    )
    ends = paths.where("depth = last").select("a", "b", F.col("conv").alias("ended")).join(nodes.select("a", "b", "conv_id", "depth"), ["a", "b"]).select("ended", "conv_id", "depth")
    if conversations is not None:
        turnless = ids.join(paths.where("depth = 1").select("conv"), "conv", "left_anti")
        ends = ends.unionByName(turnless.select(F.col("conv").alias("ended"), F.lit(first).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth")))
    return PrefixTree(below.select(*columns).unionByName(root), ends)
