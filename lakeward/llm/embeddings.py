"""Near-duplicate vectors: cells of spherical k-means, and blocked cosine products within them.

A vector's partners lie in its own cell or just behind the border of another one. Of two linked
vectors in different cells, at least one is closer to the border than half the distance that links
can span. So each vector is also copied to the cells whose border is that close; then linked vectors
meet in the cell of one of them, and no link is lost. Cells with many vectors are cut into square
tiles, each small enough for one matrix product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.language import spherical_kmeans
from lakeward.operators.components import connected_components
from lakeward.workspace import materialize

TILE_ROWS = 2048


def unit_rows(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors in double precision with length 1; short ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    width = int(sizes.max(initial=0)) if width is None else width
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_cells(vectors: DataFrame, cell_rows: int, sample_rows: int, max_cells: int) -> np.ndarray:
    """Centroids fitted to about ``sample_rows`` vectors, one for every ``cell_rows`` vectors of the
    most frequent label but no more than ``max_cells``; beyond that cells grow and have more tiles."""
    labels = vectors.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width"))
    count, largest, width = labels.agg(F.sum("n"), F.max("n"), F.max("width")).first()
    if not count:
        return np.zeros((0, 0))
    share = int(min(1.0, sample_rows / count) * 1_000_000) + 1
    sample = vectors.where(F.pmod("node", F.lit(1_000_000)) < share).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return np.eye(1, width)
    return spherical_kmeans(unit_rows(sample, width), max(1, min(max_cells, largest // cell_rows)))


def compare_tile(table: pa.Table, min_cosine: float) -> pa.Table:
    """Link counts, and links that join what is linked in the tile.

    Two vectors of different cells may meet in both. Only the cell with the lower number counts
    their link then, for both of them.
    """
    home, other = table["is_home"].to_numpy(), table["is_other"].to_numpy()
    vectors = unit_rows(table["embedding"].combine_chunks())
    nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    near = vectors[home] @ vectors[other].T >= min_cosine
    same = nodes[home][:, None] == nodes[other]
    cell, other_cells = table["cell"][0].as_py(), table["home_cell"].to_numpy()[other]
    visited = table["cells"].combine_chunks().filter(table["is_home"].combine_chunks())
    visits = np.zeros((int(home.sum()), int(max(other_cells.max(initial=0), np.max(visited.flatten(), initial=0))) + 1), bool)
    visits[np.repeat(np.arange(len(visits)), np.diff(visited.offsets)), visited.flatten()] = True
    visits[:, cell:] = False
    counted = near & ~same & ~visits[:, other_cells]
    guests = other_cells != cell
    ids = np.r_[nodes[home], nodes[other][guests]]
    counts = np.r_[counted @ copies[other], copies[home] @ counted[:, guests]]
    rows, columns = np.flatnonzero((near & ~same).any(axis=1)), np.flatnonzero((near & ~same).any(axis=0))
    near = (near | same)[np.ix_(rows, columns)]
    ours, theirs = nodes[home][rows], nodes[other][columns]
    left, right = ours.copy(), theirs.copy()
    while near.size:  # the smallest node spreads over all that are linked
        top = np.iinfo(np.int64).max
        new_left = np.minimum(left, np.where(near, right, top).min(axis=1))
        new_right = np.minimum(right, np.where(near, new_left[:, None], top).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    links = np.unique(np.vstack([np.r_[ours, theirs], np.r_[left, right]]), axis=1)
    links = links[:, links[0] != links[1]]
    linked = counts > 0
    return pa.table({
        "node": np.r_[ids[linked], links[0]],
        "n": pa.array([*counts[linked].tolist(), *[None] * links.shape[1]], pa.int64()),
        "other": pa.array([*[None] * int(linked.sum()), *links[1].tolist()], pa.int64()),
    })


def link_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cell_rows: int = 1000,
    sample_rows: int = 20_000,
    max_cells: int = 2048,
) -> DataFrame:
    """One row per row of ``embeddings``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with one label that is not NULL are linked if their cosine, in double precision, is at
    least ``min_cosine``. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id that links reach, the row's own included, and ``kept`` marks the rows that carry
    it. A vector that is NULL, zero or has NULL or non-finite components is linked with none, like
    one without a label. Shorter vectors are compared as if zeros followed. Equal vectors are
    compared once, whatever their number.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    usable = F.size(vector) > 0
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= finite & F.exists(vector, lambda x: x != 0) & F.col(f"`{label_col}`").isNotNull()
    rows = embeddings.select(
        F.col(f"`{id_col}`").alias("vec_id"), F.col(f"`{label_col}`").alias("label"), F.when(usable, F.col(f"`{vector_col}`")).alias("embedding")
    )
    rows = rows.withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("label", "embedding")))
    classes = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    classes = materialize(classes, "embeddings")
    centroids = fit_cells(classes, cell_rows, sample_rows, max_cells)
    apart = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)
    reach = np.sqrt(2 - 2 * min_cosine) / 2 + 1e-9

    @F.arrow_udf("struct<home_cell int, cells array<int>>")
    def place(vectors: pa.Array) -> pa.Array:
        homes, found = [], []
        for first in range(0, len(vectors), 1000):
            cosines = unit_rows(vectors[first : first + 1000], centroids.shape[1]) @ centroids.T
            own = cosines.argmax(axis=1)
            near = cosines.max(axis=1, keepdims=True) - cosines <= reach * apart[own]
            homes += own.tolist()
            found += [np.flatnonzero(row) for row in near]
        return pa.StructArray.from_arrays([pa.array(homes, pa.int32()), pa.array(found, pa.list_(pa.int32()))], ["home_cell", "cells"])

    placed = classes.withColumn("place", place("embedding")).select("node", "label", "copies", "embedding", "place.*")
    placed = placed.withColumn("cell", F.explode("cells")).withColumn("is_home", F.col("cell") == F.col("home_cell"))
    placed = materialize(placed.withColumn("cells", F.when(F.col("is_home"), F.col("cells"))), "embeddings")
    tiles = materialize(placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks")), "embeddings")
    block = F.pmod("node", F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    as_home = F.transform(every, lambda k: F.struct(F.col("block").alias("row"), k.alias("column"), F.lit(True).alias("is_home"), (k == F.col("block")).alias("is_other")))
    as_other = F.transform(every, lambda k: F.struct(k.alias("row"), F.col("block").alias("column"), F.lit(False).alias("is_home"), F.lit(True).alias("is_other")))
    as_other = F.filter(as_other, lambda t: ~F.col("is_home") | (t["row"] != F.col("block")))
    dealt = placed.join(tiles, ["label", "cell"]).withColumn("block", block)
    dealt = dealt.withColumn("t", F.explode(F.when(F.col("is_home"), F.concat(as_home, as_other)).otherwise(as_other)))
    dealt = dealt.select("label", "cell", "t.*", "node", "copies", "embedding", "home_cell", "cells")
    compared = dealt.groupBy("label", "cell", "row", "column").applyInArrow(lambda table: compare_tile(table, min_cosine), "node long, n long, other long")
    compared = materialize(compared, "embeddings")

    links = connected_components(compared.where("other is not null").select("node", "other").distinct())
    counts = compared.where("other is null").groupBy("node").agg(F.sum("n").alias("n"))
    named = classes.select("node", "first_id", "copies").join(counts, "node", "left").join(links, "node", "left")
    named = materialize(named.select("node", "first_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")), "embeddings")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = materialize(named.join(smallest, "component").select("node", "n_links", "component_id"), "embeddings")
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("label", "embedding").join(result, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
