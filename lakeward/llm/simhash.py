"""Near-duplicates by SimHash fingerprints, found with anchor points of a covering code.

Comparing all fingerprints with each other is out of the question. Instead the perfect Hamming
code of 63 bits serves as anchors: every fingerprint is within one bit (the covering radius) of
exactly one anchor. Two fingerprints that differ in at most two bits have a word between them
that differs from each in at most one; that word's anchor is then within two bits of both. So each
fingerprint is copied to the 32 anchors within the radius plus its half of the threshold, and
only fingerprints at the same anchor are compared. No anchor can have more than about 4,000
different fingerprints near it, however many documents resemble each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.columns import unused
from lakeward.operators.components import connected_components
from lakeward.workspace import materialize

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
#: The bits of a word whose position (0 to 63) has bit k set; their parities give the position of
#: the bit in which a word differs from its anchor.
CHECKS = [sum(1 << bit for bit in range(64) if bit >> k & 1) for k in range(6)]
MAX_DISTANCE = 2


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """64 bits; each is set if it is set in over half the XXH64 hashes of the text's shingles of
    words (repeats count). Fewer words form one shingle, no words give 0. A-Z count as a-z."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-size] + 1).tolist()]
    stops = ends[size - 1 :].tolist()
    digest = xxhash.xxh64_digest
    totals = np.zeros((8, 256), np.int64)
    for first in range(0, len(starts), 1 << 16):
        spans = zip(starts[first : first + (1 << 16)], stops[first : first + (1 << 16)], strict=True)
        hashes = np.frombuffer(b"".join([digest(joined[a:b], seed) for a, b in spans]), np.uint8)
        slots = hashes.reshape(-1, 8) + np.arange(0, 2048, 256)
        totals += np.bincount(slots.ravel(), minlength=2048).reshape(8, 256)
    bits = (totals @ BYTE_BITS).ravel() * 2 > len(starts)
    return int.from_bytes(np.packbits(bits).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a signed long; a NULL text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(value.as_py() or "", shingle) for value in texts], pa.int64())

    return fingerprints(text)


def anchors(word: Column) -> Column:
    """The codewords within two bits of ``word``. Flipping the pair of positions (i, i xor s)
    reaches a codeword for every i, where s is the position the parity checks name; bit 0 is no
    part of the code and stays clear."""
    parity = [F.bit_count(word.bitwiseAND(F.lit(np.int64(np.uint64(mask)).item()))) % 2 for mask in CHECKS]
    position = sum((bit * 2**k for k, bit in enumerate(parity)), F.lit(0)).cast("int")
    pairs = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: (i < i.bitwiseXOR(position)) | ((position == 0) & (i == 0)))
    one = F.lit(1).cast("long")
    flip = lambda i: F.call_function("shiftleft", one, i)
    return F.transform(pairs, lambda i: word.bitwiseXOR(flip(i)).bitwiseXOR(flip(i.bitwiseXOR(position))).bitwiseAND(F.lit(-2)))


def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Differing bits; counted unsigned, as numpy counts the bits of absolute values."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def linked(members: np.ndarray, max_distance: int) -> np.ndarray:
    """For each word the position of the first word of its group; groups are chains of words that
    differ in at most ``max_distance`` bits. Takes memory in proportion to the words."""
    root = np.full(len(members), -1)
    for start in range(len(members)):
        if root[start] >= 0:
            continue
        root[start] = start
        waiting = [start]
        while waiting and (rest := np.flatnonzero(root < 0)).size:
            near = rest[distance(members[rest], members[waiting.pop()]) <= max_distance]
            root[near] = start
            waiting.extend(near.tolist())
    return root


def compare_at_anchors(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each anchor; the rows come sorted by anchor. A group of
    linked fingerprints gives a link from each to the first, not one for every pair."""
    held = np.zeros((2, 0), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        anchor, words = rows
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(anchor) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(anchor)])
        pairs = starts[sizes == 2]
        near = pairs[distance(words[pairs], words[pairs + 1]) <= max_distance]
        left, right = [words[near]], [words[near + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            members = words[start : start + size]
            root = linked(members, max_distance)
            other = root != np.arange(size)
            left.append(members[root[other]])
            right.append(members[other])
        return pa.record_batch([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    for batch in batches:
        rows = np.hstack([held, np.vstack([batch["anchor"].to_numpy(), batch["fingerprint"].to_numpy()])])
        whole = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
        held = rows[:, whole:]
        yield links(rows[:, :whole])
    yield links(held)


def near_duplicates(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint`` and ``component`` for every fingerprint that is linked with another one.

    Two fingerprints are linked if they differ in at most ``max_distance`` bits (0 to 2).
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the anchors cover distances up to {MAX_DISTANCE}")
    words = prints.select("fingerprint").distinct()
    copies = words.select(F.explode(anchors(F.col("fingerprint"))).alias("anchor"), "fingerprint")
    dealt = copies.repartition("anchor").sortWithinPartitions("anchor")
    links = dealt.mapInArrow(lambda batches: compare_at_anchors(batches, max_distance), "a long, b long")
    return connected_components(materialize(links.distinct(), "simhash")).toDF("fingerprint", "component")


def group_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``fingerprint`` (long),
    ``component_id`` and ``kept``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. ``kept`` marks one row of each component: the smallest id, then the smallest text
    hash. Rows equal in both are marked together. A NULL or empty text has fingerprint 0; a NULL
    id counts as the largest, and a component with no other id has a NULL ``component_id``.
    """
    text = F.col(f"`{text_col}`")
    prints = materialize(
        docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(text).alias("text_hash"), fingerprint_column(text, shingle).alias("fingerprint")),
        "simhash",
    )
    groups = materialize(near_duplicates(prints, max_distance), "simhash")
    classes = prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
    classes = classes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    classes = materialize(classes, "simhash")
    firsts = materialize(classes.groupBy("component").agg(F.min("first").alias("first")), "simhash")
    named = materialize(classes.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "first"), "simhash")
    first = F.col("first")
    return prints.join(named, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", first["doc_id"].alias("component_id"),
        (F.col("doc_id").eqNullSafe(first["doc_id"]) & (F.col("text_hash") == first["text_hash"])).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``docs`` with one row of each group that ``group_documents`` finds. All columns are kept, whatever
    their names."""
    of_id, of_text = unused(docs, "of_id", "of_text")
    groups = materialize(group_documents(docs, id_col, text_col, **options).where("kept").groupBy("doc_id", "text_hash").agg(F.count("*").alias("n")), "simhash")
    chosen = groups.select(F.col("doc_id").alias(of_id), F.col("text_hash").alias(of_text))
    row_hash = F.xxhash64(F.col(f"`{text_col}`"))
    kept = docs.join(chosen, F.col(f"`{id_col}`").eqNullSafe(F.col(of_id)) & (row_hash == F.col(of_text)), "left_semi")
    if groups.where("n > 1").isEmpty():
        return kept
    # rows repeated as a whole, or at least in id and text
    return kept.withColumn(of_text, row_hash).dropDuplicates([id_col, of_text]).drop(of_text)
