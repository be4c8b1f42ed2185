"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed character trigrams, weighted by TF-IDF and normalised. Every
language is described by a few centroids, found by spherical k-means over some of its texts. A
text gets the language of the centroid with the highest cosine. One that is much farther from all
of them than known texts with as many different trigrams are is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.columns import unused

FEATURES = 4096
#: Texts whose trigrams are counted at once; a text beyond the bytes is handled alone.
BLOCK_ROWS, BLOCK_BYTES = 256, 1_000_000
SIZE_CLASSES = FEATURES.bit_length()
#: Texts with fewer than 64 different trigrams say too little to be held to the likeness of known
#: ones. They need only share what they would by chance with a text that has all features alike.
SURE_CLASS = 6
CHANCE = np.sqrt(2.0 ** np.arange(SIZE_CLASSES) / FEATURES)
UNDETERMINED = "und"
#: Letters in lower case, bytes of non-ASCII characters as they are, everything else a space.
FOLDED = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint32)


class LanguageModel(NamedTuple):
    """``centroids`` has a row for each entry of ``languages``; languages repeat. ``floors`` holds
    the least similarity that is accepted, by ``size_class``."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    floors: np.ndarray


def size_class(counts: np.ndarray) -> np.ndarray:
    """Binary logarithm of the number of different trigrams in each text."""
    return np.log2(np.maximum(1, (counts > 0).sum(axis=1))).astype(int)


def trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed trigrams, a row for each text, in blocks of bounded size. A trigram is
    three bytes of the folded text with a space before and behind it."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = min(first + BLOCK_ROWS, max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1))
        lengths = np.diff(offsets[first : last + 1])
        row = np.repeat(np.arange(last - first, dtype=np.int64), lengths)
        folded = np.full(int(lengths.sum()) + last - first + 1, 32, np.uint32)
        folded[np.arange(len(row)) + row + 1] = FOLDED[data[offsets[first] : offsets[last]]]
        codes = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
        middle = np.arange(len(row)) + row  # the trigram around each byte
        codes = codes[middle]
        hashed = (codes * np.uint32(2654435761)) >> 20
        hashed = np.where(codes & 0xFFFF00 == 0x202000, -1, hashed.astype(np.int64))
        keep = hashed >= 0
        yield np.bincount((row * FEATURES + hashed)[keep], minlength=(last - first) * FEATURES).reshape(-1, FEATURES)
        first = last


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; all zero where a text has no trigram of weight."""
    weighted = np.log1p(counts).astype(np.float32) * idf
    norms = np.linalg.norm(weighted, axis=1, keepdims=True)
    return np.divide(weighted, norms, out=np.zeros_like(weighted), where=norms > 0)


def spherical_kmeans(points: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of unit ``points``. Starts from points far from each other; clusters that
    lose all points are left out."""
    centroids = points[:1]
    while len(centroids) < min(clusters, len(points)):
        centroids = np.vstack([centroids, points[(points @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = np.array([points[nearest == k].sum(axis=0) for k in np.unique(nearest)])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = sums[norms[:, 0] > 0] / norms[norms[:, 0] > 0]
        if not len(centroids):
            return centroids
    return centroids


def train(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    centroids_per_language: int = 4,
    sample_per_language: int = 400,
    max_languages: int = 500,
    tolerance: float = 0.5,
) -> LanguageModel:
    """Fit a model to labelled rows; rows whose text or language is NULL are ignored.

    Document frequencies count all rows. The centroids come from about ``sample_per_language``
    texts of each language, chosen by hash. The lowest similarity among those of a size, times
    ``tolerance``, is the floor for texts of that size; for short texts it is at most ``CHANCE``
    times ``tolerance``. No labelled row gives a model that knows no language.
    """
    labelled = docs.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).dropna()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES, np.int64)
        rows: dict[str, int] = {}
        for batch in batches:
            for counts in trigram_counts(batch["text"]):
                seen += (counts > 0).sum(axis=0)
            for item in batch["lang"].value_counts().to_pylist():
                rows[item["values"]] = rows.get(item["values"], 0) + item["counts"]
        features = pa.array([*map(str, range(FEATURES)), *rows]), pa.array([*seen.tolist(), *rows.values()], pa.int64())
        yield pa.record_batch([pa.array([*[True] * FEATURES, *[False] * len(rows)]), *features], ["is_feature", "name", "n"])

    totals = labelled.mapInArrow(frequencies, "is_feature boolean, name string, n long").groupBy("is_feature", "name").agg(F.sum("n").alias("n"))
    rows = totals.limit(FEATURES + max_languages + 1).collect()
    languages = {row["name"]: row["n"] for row in rows if not row["is_feature"]}
    if len(languages) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    seen = np.zeros(FEATURES)
    for row in rows:
        if row["is_feature"]:
            seen[int(row["name"])] = row["n"]
    idf = np.log((1 + sum(languages.values())) / (1 + seen)).astype(np.float32) + 1
    if not languages:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), idf, np.zeros(SIZE_CLASSES))

    def cluster(key: tuple, group: pa.Table) -> pa.Table:
        texts = group["text"].combine_chunks()
        blocks = [(vectors(counts, idf), size_class(counts)) for counts in trigram_counts(texts)]
        points, sizes = np.vstack([block[0] for block in blocks]), np.concatenate([block[1] for block in blocks])
        points, sizes = points[points.any(axis=1)], sizes[points.any(axis=1)]
        found = spherical_kmeans(points, centroids_per_language) if len(points) else points
        floors = np.full(SIZE_CLASSES, np.inf)
        if len(found):
            np.minimum.at(floors, sizes, (points @ found.T).max(axis=1))
        columns = [pa.array([key[0].as_py()] * len(found), pa.string()), pa.array([c.tobytes() for c in found.astype(np.float32)], pa.binary()), pa.array([floors.tolist()] * len(found), pa.list_(pa.float64()))]
        return pa.table(columns, ["lang", "centroid", "floors"])

    draw = F.pmod(F.xxhash64("text"), F.lit(2**31)) / 2.0**31
    wanted = F.create_map(*(F.lit(x) for lang, n in languages.items() for x in (lang, sample_per_language / n)))
    sample = labelled.where(draw < wanted[F.col("lang")])
    found = sample.groupBy("lang").applyInArrow(cluster, "lang string, centroid binary, floors array<double>").orderBy("lang", "centroid").collect()
    centroids = np.array([np.frombuffer(row["centroid"], np.float32) for row in found]).reshape(-1, FEATURES)
    lowest = np.array([row["floors"] for row in found] or [[np.inf] * SIZE_CLASSES]).min(axis=0)
    floors = np.minimum.accumulate(lowest[::-1])[::-1]  # a larger text's floor bounds those of smaller ones
    floors[:SURE_CLASS] = np.minimum(floors, CHANCE)[:SURE_CLASS]
    return LanguageModel([row["lang"] for row in found], centroids, idf, tolerance * np.where(np.isfinite(floors), floors, np.max(floors[np.isfinite(floors)], initial=0)))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_rejected`` for each whole text.

    ``score`` is the cosine with the nearest centroid, 0 to 1. ``lang_pred`` is its language, or
    ``und`` with score 0 if the text is NULL or has no letter, or if the model knows no language.
    ``lang_rejected`` marks those and the texts whose score is below the model's floor for their
    size. Columns with these names are replaced.
    """
    languages, centroids, idf, floors = model

    @F.arrow_udf("lang string, score double, far boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        names, scores, far = [], [], []
        for counts in trigram_counts(texts):
            cosines = vectors(counts, idf) @ centroids.T
            best = cosines.argmax(axis=1)
            names += [languages[k] for k in best]
            scores += np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64).tolist()
            far += (np.array(scores[-len(best) :]) < floors[size_class(counts)]).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(far, pa.bool_())], ["lang", "score", "far"])

    text = F.col(f"`{text_col}`")
    known = text.rlike(r"\p{L}") & F.lit(bool(model.languages))
    found = nearest(F.coalesce(text, F.lit(""))) if model.languages else F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("far"))
    (column,) = unused(docs, "nearest")
    judged = docs.withColumn(column, found)
    return judged.withColumns({
        "lang_pred": F.when(known, F.col(column)["lang"]).otherwise(UNDETERMINED),
        "score": F.when(known, F.col(column)["score"]).otherwise(0.0),
        "lang_rejected": ~F.coalesce(known, F.lit(False)) | F.col(column)["far"],
    }).drop(column)
