"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over consecutive words that ignores some of them. Hashes of the words a
mask keeps are equal in a benchmark text and a copy of it even where an ignored word was replaced.
Shared hashes are hits; hits at the same offset between document and benchmark text belong to one
overlap. There the two are compared word by word, and how many agree in one dense stretch decides. For a
benchmark text shorter than the masks, a mask that keeps all its words finds exact copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.columns import unused
from lakeward.workspace import materialize

#: Positions that each mask keeps, of nine consecutive words.
MASKS = ((0, 1, 2, 4, 6, 8), (0, 1, 3, 6, 7, 8))
SPAN = 9
#: Benchmark seeds up to this number (24 bytes each) are sent to every executor.
MAX_BROADCAST_SEEDS = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words: runs of letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def seeds(texts: DataFrame, keys: list[str], masks: Sequence[Sequence[int]]) -> DataFrame:
    """``keys``, ``at``, ``span`` and ``seed`` for every mask at every word of ``hashes``. ``seed`` is
    NULL where the mask's span reaches beyond the text."""
    spans = [mask[-1] + 1 for mask in masks]
    places = F.size("hashes") - min(spans) + 1
    shifted = [F.slice("hashes", F.lit(k + 1), F.greatest(places, F.lit(0))).alias(f"w{k}") for k in range(max(spans))]
    zipped = texts.where(places > 0).select(*keys, F.posexplode(F.arrays_zip(*shifted)).alias("at", "w"))
    kept = [F.xxhash64(F.lit(m), *(F.col("w")[f"w{k}"] for k in mask)) for m, mask in enumerate(masks)]
    hashed = [F.struct(F.lit(span).alias("span"), F.when(F.col("w")[f"w{span - 1}"].isNotNull(), seed).alias("seed")) for span, seed in zip(spans, kept, strict=True)]
    return zipped.select(*keys, "at", F.explode(F.array(*hashed)).alias("s")).select(*keys, "at", "s.span", "s.seed")


def most_in_dense_stretch(places: Column, min_density: float) -> Column:
    """The most of the ascending ``places`` that lie in one stretch and make up ``min_density`` of it.

    Those from the i-th to the j-th do if the start value of i is at most the end value of j. In the
    order of these values, the lowest start so far gives the longest stretch for each end.
    """
    starts = F.transform(places, lambda at, i: F.struct((i - at * min_density).alias("value"), F.lit(0).alias("is_end"), i.alias("nth")))
    ends = F.transform(places, lambda at, i: F.struct((i + 1 - (at + 1) * min_density + 1e-6).alias("value"), F.lit(1).alias("is_end"), i.alias("nth")))

    def follow(so_far: Column, point: Column) -> Column:
        first = F.when(point["is_end"] == 0, F.least(so_far["first"], point["nth"])).otherwise(so_far["first"])
        most = F.when(point["is_end"] == 1, F.greatest(so_far["most"], point["nth"] - so_far["first"] + 1)).otherwise(so_far["most"])
        return F.struct(first.alias("first"), most.alias("most"))

    none = F.struct(F.size(places).alias("first"), F.lit(0).alias("most"))
    return F.aggregate(F.sort_array(F.concat(starts, ends)), none, follow, lambda so_far: so_far["most"])


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = 13,
    min_share: float = 0.8,
    min_density: float = 0.6,
) -> DataFrame:
    """The documents that repeat a benchmark text: ``doc_id``, ``text_hash``, ``n_items`` (different
    benchmark texts found), ``item_id`` (the one with the most agreeing words, then the smallest
    id) and ``n_words`` (how many agree).

    An overlap counts if in some stretch of it at least ``min_words`` words agree, or ``min_share``
    of a shorter benchmark text, and make up ``min_density`` of the stretch. Case and punctuation
    don't matter. Benchmark texts of fewer than nine words are found where they occur unchanged,
    even a single word; NULL and empty ones never match.
    Rows equal in id and text are judged together and give one row.
    """
    items = benchmark.select(F.col(f"`{item_col}`").alias("item_id"), word_hashes(F.col(f"`{item_text_col}`")).alias("item_hashes"))
    items = items.groupBy("item_hashes").agg(F.min("item_id").alias("item_id")).withColumn("item", F.xxhash64("item_hashes"))
    items = materialize(items.withColumn("length", F.size("item_hashes")), "leaks")
    short = items.where(F.col("length").between(1, SPAN - 1)).select("length").distinct().collect()
    masks = [*MASKS, *(range(length) for length in sorted(row["length"] for row in short))]
    wanted = seeds(items.withColumnRenamed("item_hashes", "hashes"), ["item", "length"], masks)
    wanted = wanted.where((F.col("span") == F.least("length", F.lit(SPAN))) & F.col("seed").isNotNull())
    wanted = materialize(wanted.withColumnRenamed("at", "item_at").drop("span"), "leaks")
    if wanted.count() <= MAX_BROADCAST_SEEDS:
        wanted, items = F.broadcast(wanted), F.broadcast(items)
    text = F.col(f"`{text_col}`")
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    hits = seeds(texts.select("doc_id", "text_hash", word_hashes(F.col("text")).alias("hashes")), ["doc_id", "text_hash"], masks).join(wanted, "seed")
    overlaps = hits.select("doc_id", "text_hash", "item", "length", (F.col("at") - F.col("item_at")).alias("offset")).distinct()
    overlaps = materialize(overlaps.withColumnsRenamed({"doc_id": "in_doc", "text_hash": "in_text"}), "leaks")
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_text"))
    hit = texts.join(overlaps.select("in_doc", "in_text").distinct(), same, "left_semi").select("doc_id", "text_hash", word_hashes(F.col("text")).alias("hashes"))
    # of the document, only the words beside the benchmark text
    beside = F.slice("hashes", F.greatest(F.col("offset"), F.lit(0)) + 1, F.col("length"))
    pairs = hit.join(overlaps, same).select("doc_id", "text_hash", "item", "offset", beside.alias("beside")).join(items, "item")
    before = F.least(F.col("offset"), F.lit(0))
    agreeing = F.filter(F.sequence(F.lit(0), F.col("length") - 1), lambda k: F.get("beside", k + before) == F.get("item_hashes", k))
    places = pairs.select("doc_id", "text_hash", "item_id", "length", agreeing.alias("places"))
    found = places.groupBy("doc_id", "text_hash", "item_id", "length").agg(F.max(most_in_dense_stretch(F.col("places"), min_density)).alias("n"))
    enough = F.least(F.lit(min_words), F.ceil(F.col("length") * min_share))
    found = found.where(F.col("n") >= enough)
    best = F.min(F.struct(-F.col("n"), "item_id"))
    caught = found.groupBy("doc_id", "text_hash").agg(F.count_distinct("item_id").alias("n_items"), best.alias("best"))
    return caught.select("doc_id", "text_hash", "n_items", F.col("best.item_id").alias("item_id"), (-F.col("best.col1")).alias("n_words"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 4, **options: object) -> DataFrame:
    """``docs`` without the rows that ``find_leaks`` names. All columns are kept, whatever their names.

    Agreement in fewer than ``least_words`` words drops nothing: a benchmark text of one or two
    common words occurs in many documents that have nothing to do with it.
    """
    found = find_leaks(docs, benchmark, id_col, text_col, **options).where(F.col("n_words") >= least_words)
    of_id, of_text = unused(docs, "of_id", "of_text")
    caught = materialize(found.select(F.col("doc_id").alias(of_id), F.col("text_hash").alias(of_text)), "leaks")
    same = F.col(f"`{id_col}`").eqNullSafe(F.col(of_id)) & (F.xxhash64(F.col(f"`{text_col}`")) == F.col(of_text))
    return docs.join(caught, same, "left_anti")
