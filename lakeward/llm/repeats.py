"""Removing text that repeats across documents, by sorting suffixes.

Sorting every suffix of a corpus would multiply its size by the length compared. Only some
suffixes are needed to find all repeated strings of a given length: in each string the eight-byte
word with the lowest hash is its anchor, so equal strings have equal anchors, and one anchor serves
about twenty overlapping strings. The suffixes that start at anchors, with the bytes around them,
are dealt to ranges of their leading bytes. Splitters come from a sample; leading bytes that are so
common that they equal several splitters are spread over the ranges between them. Each range orders
its suffixes, and then the strings around the anchors that may recur, by a multikey sort: by their
first eight bytes, and by the next eight only where those tie. Equal strings are then neighbours. Strings
whose leading bytes were spread over several ranges are compared once more across them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeward.workspace import materialize

#: Bytes of a word, and the multiplier of its hash.
WORD = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Documents are handled in pieces of about this many bytes together.
BLOCK_BYTES = 250_000
#: Suffixes that a task holds before it sends them on, and suffixes it compares at once.
HELD_ROWS, PART_ROWS = 300_000, 20_000
BYTE_HASHES = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ^ (np.arange(1, 257, dtype=np.uint64) << np.uint64(7))


def leading_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    words = data.astype(np.uint64)
    for width in (1, 2, 4):
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
    return words


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchored(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes that lie within one document.

    Per anchor: its position, the start of the first string it serves, and how many it serves
    (they start one after another). ``ends`` has the end of the document that each byte is in.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    words = leading_words(data)
    ranked = ((words * MIX) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(words), dtype=np.uint64)
    at = (sliding_minimum(ranked, length - WORD + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.arange(len(at)) + length <= ends[: len(at)])
    at = at[starts]
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]) if len(at) else at
    return at[first], starts[first], np.diff(np.r_[first, len(at)])


class Suffixes(NamedTuple):
    """Suffixes that start at anchors, with the bytes around them."""

    doc: np.ndarray
    #: Tells texts with the same document id apart.
    part: np.ndarray
    #: Where the first string that the anchor serves starts in its document.
    start: np.ndarray
    #: How many strings it serves; they start one after another.
    strings: np.ndarray
    #: The anchor's place in the first string.
    at: np.ndarray
    #: The bytes of all the strings, a row for each suffix, zero behind their end.
    text: np.ndarray

    def take(self, chosen: np.ndarray) -> Suffixes:
        return Suffixes(*(column[chosen] for column in self))

    def pack(self, length: int) -> tuple[bytes, bytes]:
        """The numbers and the bytes, each compressed by itself because they look different. Of the
        numbers, first all lowest bytes are written, then the next ones."""
        used = np.arange(self.text.shape[1]) < self.strings[:, None] + np.int64(length - 1)
        numbers = b"".join(column.view(np.uint8).reshape(len(column), -1).T.tobytes() for column in self[:5])
        codec = pa.Codec("zstd", 9)
        return codec.compress(numbers, asbytes=True), codec.compress(self.text[used].tobytes(), asbytes=True)


#: Types of the numbers of ``Suffixes``.
NUMBERS = tuple(map(np.dtype, ("<i8", "<i8", "<i4", "u1", "u1")))


def unpack(count: int, numbers: bytes, text: bytes, length: int) -> Suffixes:
    data = np.frombuffer(pa.decompress(numbers, count * sum(kind.itemsize for kind in NUMBERS), "zstd", asbytes=True), np.uint8)
    at, columns = 0, []
    for kind in NUMBERS:
        by_place = data[at : at + count * kind.itemsize].reshape(kind.itemsize, count)
        columns.append(np.ascontiguousarray(by_place.T).view(kind).ravel())
        at += by_place.size
    used = np.arange(2 * length - WORD) < columns[3][:, None] + np.int64(length - 1)
    rows = np.zeros(used.shape, np.uint8)
    rows[used] = np.frombuffer(pa.decompress(text, int(used.sum()), "zstd", asbytes=True), np.uint8)
    return Suffixes(*columns, rows)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(document ids, parts, first byte of each, bytes, end of each byte's document) of several
    texts."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        ids, parts = batch["doc_id"].to_numpy(), batch["part"].to_numpy()
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
            bounds = offsets[first : last + 1] - offsets[first]
            yield ids[first:last], parts[first:last], bounds[:-1], data[offsets[first] : offsets[last]], np.repeat(bounds[1:], np.diff(bounds))
            first = last


def suffixes(ids: np.ndarray, parts: np.ndarray, begins: np.ndarray, data: np.ndarray, ends: np.ndarray, length: int) -> Suffixes:
    at, starts, strings = anchored(data, ends, length)
    owner = np.searchsorted(begins, starts, "right") - 1
    width = 2 * length - WORD
    rows = np.lib.stride_tricks.sliding_window_view(np.r_[data, np.zeros(width, np.uint8)], width)[starts]
    return Suffixes(ids[owner], parts[owner], (starts - begins[owner]).astype("<i4"), strings.astype(np.uint8), (at - starts).astype(np.uint8), rows)


def leads_of(rows: Suffixes) -> np.ndarray:
    """The suffixes' first eight bytes as numbers that sort like them."""
    if not len(rows.doc):
        return np.zeros(0, np.uint64)
    columns = rows.at[:, None] + np.arange(WORD)
    return np.take_along_axis(rows.text, columns, axis=1).view(">u8").ravel().astype(np.uint64)


def ranges_of(leads: np.ndarray, salt: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """The range of each suffix. Leading bytes that several splitters equal fill the ranges between
    them, by ``salt``."""
    low, high = np.searchsorted(splitters, leads, "left"), np.searchsorted(splitters, leads, "right")
    return np.where(high - low > 1, low + salt % (high - low + 1), high)


def shared_by_documents(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which keys occur in more than one document."""
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    result = np.zeros(len(keys), bool)
    if len(keys):
        several = np.minimum.reduceat(docs, first) < np.maximum.reduceat(docs, first)
        result[order] = np.repeat(several, np.diff(np.r_[first, len(keys)]))
    return result


def prefix_hashes(text: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every row's first 0, 1, 2 ... bytes; a row for each number of bytes."""
    sums = np.zeros((text.shape[1] + 1, len(text)), np.uint64)
    for k, column in enumerate(np.ascontiguousarray(text.T)):
        sums[k + 1] = sums[k] * MIX + BYTE_HASHES[column]
    return sums


def part_hash(sums: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` bytes of each row from ``start`` on."""
    row = np.arange(sums.shape[1])
    value = sums[start + size, row] - sums[start, row] * np.uint64(pow(int(MIX), size, 2**64))
    return (value ^ (value >> np.uint64(31))) * MIX


def half_hashes(rows: Suffixes, length: int) -> np.ndarray:
    """Two hashes of every suffix, a row each: of its leading bytes with half of a string's other
    bytes behind them, and of those with the half before them. A shared string reaches one of the
    halves. A half that the suffix lacks is hashed as its document."""
    half = (length - WORD) // 2
    result = np.empty((2, len(rows.doc)), np.uint64)
    for first in range(0, len(rows.doc), PART_ROWS):
        here = slice(first, first + PART_ROWS)
        sums, right, strings = prefix_hashes(rows.text[here]), rows.at[here].astype(np.int64), rows.strings[here].astype(np.int64)
        own = rows.doc[here].view(np.uint64)
        fits = right + WORD + half <= strings + length - 1
        result[0, here] = np.where(fits, part_hash(sums, np.where(fits, right, 0), WORD + half), own)
        result[1, here] = np.where(right >= half, part_hash(sums, np.maximum(right - half, 0), WORD + half), own)
    return result


def words_at(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The eight bytes from each place of ``text``, read row by row, as numbers that sort like them."""
    if not len(places):
        return np.zeros(0, np.uint64)
    words = np.ndarray((text.size - WORD + 1,), ">u8", text, strides=(1,))
    return words[places].astype(np.uint64)


def multikey_sort(text: np.ndarray, places: np.ndarray, size: int, kinds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings of ``size`` bytes that start at ``places`` of ``text``; strings of
    different ``kinds`` differ. Equal strings keep their order.

    The second result has, for each string in that order, where the first one equal to it stands.
    Eight bytes are compared at a time, and only strings that tie so far are looked at again.
    """
    order, equal_from, tied = np.arange(len(places)), np.zeros(len(places), np.int64), np.arange(len(places))
    for step in [*([] if kinds is None else [None]), *range(0, size - WORD, WORD), size - WORD]:
        if not len(tied):
            break
        strings, group = order[tied], equal_from[tied]
        keys = kinds[strings] if step is None else words_at(text, places[strings] + step)
        by_key = np.lexsort((keys, group)) if group[-1] else np.argsort(keys, kind="stable")
        order[tied], keys = strings[by_key], keys[by_key]
        first = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])])
        sizes = np.diff(np.r_[first, len(tied)])
        equal_from[tied] = np.repeat(tied[first], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
    return order, equal_from


def string_hashes(text: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(len(places), np.uint64)
    for step in [*range(0, size - WORD, WORD), size - WORD]:
        hashes = (hashes ^ words_at(text, places + step)) * MIX
        hashes ^= hashes >> np.uint64(29)
    return hashes


def repeated_strings(rows: Suffixes, length: int, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(repeats, open ones) among the suffixes of one range.

    Repeats are (doc, part, start, end) of bytes covered by strings that also start in a smaller
    document of the range. Open are (hash, leading bytes, doc, part, start) of the smallest
    documents' strings whose leading bytes other ranges hold as well, those in ``spread``.
    """
    found, still = [np.zeros((3, 0), np.int64)], [np.zeros((5, 0), np.int64)]
    leads = leads_of(rows)
    # suffixes with equal leading bytes stay together; they are sorted a part at a time
    parts = len(leads) // PART_ROWS + 1
    part = (leads * MIX >> np.uint64(40)) % np.uint64(parts)
    width = rows.text.shape[1]
    for number in range(parts):
        chosen = np.flatnonzero(part == number)
        chosen = chosen[np.argsort(rows.doc[chosen], kind="stable")]
        some, lead = rows.take(chosen), leads[chosen]
        # a suffix that a smaller document has with all its strings needs no closer look; its first
        # and last string cover all bytes
        order, equal_from = multikey_sort(some.text, np.arange(len(chosen)) * width, width, some.strings)
        copied = np.zeros(len(chosen), bool)
        copied[order] = some.doc[order] > some.doc[order[equal_from]]
        copies = some.take(copied)
        found += [np.vstack([copies.doc, copies.part, copies.start + more]) for more in (0, copies.strings.astype(np.int64) - 1)]
        some, lead = some.take(~copied), lead[~copied]
        ahead, behind = half_hashes(some, length)
        keep = np.isin(lead, spread) | shared_by_documents(ahead, some.doc) | shared_by_documents(behind, some.doc)
        some, lead = some.take(keep), lead[keep]
        row = np.repeat(np.arange(len(lead)), some.strings)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(some.strings, dtype=np.int64) - some.strings, some.strings)
        order, equal_from = multikey_sort(some.text, row * width + offset, length)
        row, offset = row[order], offset[order]
        docs, places = some.doc[row], np.vstack([some.doc[row], some.part[row], some.start[row] + offset])
        repeats = docs > docs[equal_from]
        found.append(places[:, repeats])
        left = ~repeats & np.isin(lead, spread)[row]
        keys = string_hashes(some.text, row[left] * width + offset[left], length)
        still.append(np.vstack([keys.view(np.int64), lead[row[left]].view(np.int64), places[:, left]]))
    return joined(np.hstack(found), length), np.hstack(still)


def joined(places: np.ndarray, length: int) -> np.ndarray:
    """(doc, part, start, end) of the runs of bytes that the strings at ``places`` cover."""
    places = places[:, np.lexsort(places[::-1])]
    doc, part, start = places
    new = (doc[1:] != doc[:-1]) | (part[1:] != part[:-1]) | (start[1:] > start[:-1] + length)
    first = np.flatnonzero(np.r_[True, new]) if len(doc) else np.zeros(0, np.int64)
    last = np.r_[first[1:], len(doc)] - 1 if len(first) else first
    return np.vstack([places[:, first], start[last] + length])


def longs(*names: str) -> StructType:
    return StructType([StructField(name, LongType()) for name in names])


def repeated_spans(texts: DataFrame, length: int = 50, range_bytes: int = 4_000_000) -> DataFrame:
    """``doc_id``, ``part``, ``start`` and ``end`` of bytes covered by a string of ``length`` bytes
    that also starts in a document with a smaller id. Spans of a document may touch or overlap.

    ``texts`` has ``doc_id`` and ``part`` (long) and ``text``, none of them NULL. ``range_bytes``
    of text make one range of suffixes, which one task sorts in about fifteen times that memory.
    """
    total = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    count = -(-(total[0] or 0) // range_bytes) or 1

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, data, ends in blocks(batches):
            at, _, _ = anchored(data, ends, length)
            leads = leading_words(data)[at] if len(at) else np.zeros(0, np.uint64)
            yield pa.record_batch([pa.array((leads ^ np.uint64(1 << 63)).view(np.int64)[::10])], ["lead"])

    splitters = np.zeros(0, np.uint64)
    if count > 1:
        share = min(1.0, 40 * count / total[1])
        # drawn by id: copies of one text must not all be in the sample, or all missing
        some = texts.where(F.pmod(F.xxhash64("doc_id", "part"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
        leads = np.sort(np.array([row[0] for row in some.mapInArrow(sample, longs("lead")).collect()], np.int64))
        if len(leads):
            splitters = leads[np.arange(1, count) * len(leads) // count].view(np.uint64) ^ np.uint64(1 << 63)
    spread = splitters[1:][splitters[1:] == splitters[:-1]]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Suffixes] = []

        def packed() -> pa.RecordBatch:
            rows = Suffixes(*map(np.concatenate, zip(*held, strict=True)))
            held.clear()
            target = ranges_of(leads_of(rows), rows.doc, splitters)
            order = np.argsort(target, kind="stable")
            first = np.flatnonzero(np.r_[True, np.diff(target[order]) != 0]) if len(order) else np.zeros(0, np.int64)
            parts = [rows.take(part) for part in np.split(order, first[1:])] if len(order) else []
            counts, packs = [len(part.doc) for part in parts], [part.pack(length) for part in parts]
            columns = [target[order][first], counts, *([pack[k] for pack in packs] for k in (0, 1))]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)], ["range", "n", "numbers", "rows"])

        for block in blocks(batches):
            held.append(suffixes(*block, length))
            if sum(len(rows.doc) for rows in held) > HELD_ROWS:
                yield packed()
        if held:
            yield packed()

    def compare(table: pa.Table) -> pa.Table:
        parts = (unpack(*(value.as_py() for value in row), length) for row in zip(table["n"], table["numbers"], table["rows"], strict=True))
        rows = Suffixes(*map(np.concatenate, zip(*parts, strict=True)))
        spans, undecided = repeated_strings(rows, length, spread)
        columns = [[pa.nulls(n, pa.int64())] * 2 for n in (spans.shape[1], undecided.shape[1])]
        names = ["string", "lead", "doc_id", "part", "start", "end"]
        return pa.concat_tables([
            pa.table([*columns[0], *map(pa.array, spans)], names),
            pa.table([*map(pa.array, undecided), columns[1][0]], names),
        ])

    dealt = texts.select("doc_id", "part", "text").mapInArrow(deal, "range long, n long, numbers binary, rows binary")
    compared = dealt.groupBy("range").applyInArrow(compare, longs("string", "lead", "doc_id", "part", "start", "end"))
    compared = materialize(compared, "repeats")
    across = compared.where("string is not null")
    owners = across.groupBy("string", "lead").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("last > owner")
    late = across.join(owners, ["string", "lead"]).where("doc_id > owner")
    late = late.select("doc_id", "part", "start", (F.col("start") + length).alias("end"))
    return compared.where("string is null").select("doc_id", "part", "start", "end").unionByName(late)


def without(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the spans' bytes, and in how many runs they were removed."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, range_bytes: int = 4_000_000) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the remaining bytes of the text.

    A byte goes if a string of ``length`` bytes around it also starts in a document with a smaller
    id. Strings are judged on the input, texts as UTF-8, and never reach over a document's end. A
    NULL text counts as empty. Texts with one id don't repeat each other, and a NULL id counts as
    the largest.
    """
    row_id = F.col(f"`{id_col}`")
    rows = docs.select(row_id.alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    rows = rows.withColumns({"order": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), "part": F.xxhash64("text")})
    # the hash is only sent along where an id alone doesn't name the text
    again = rows.select("order", "part").distinct().groupBy("order").count().where("count > 1")
    again = materialize(again.select("order", F.lit(True).alias("again")), "repeats")
    rows = rows.join(again, "order", "left").withColumn("part", F.when(F.col("again"), F.col("part")).otherwise(0)).drop("again")
    long_enough = rows.where(F.octet_length("text") >= length).select(F.col("order").alias("doc_id"), "part", "text")
    spans = repeated_spans(long_enough, length, range_bytes)
    spans = spans.groupBy(F.col("doc_id").alias("order"), "part").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.arrow_udf("kept binary, n_spans long")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        results = []
        for text, found in zip(texts, removed, strict=True):
            spans_here = [(span["start"], span["end"]) for span in found.as_py() or []]
            results.append(without(text.as_py().encode("utf-8", "surrogatepass"), spans_here))
        return pa.StructArray.from_arrays([pa.array([kept for kept, _ in results], pa.binary()), pa.array([runs for _, runs in results], pa.int64())], ["kept", "n_spans"])

    done = rows.join(spans, ["order", "part"], "left").withColumn("cut", cut("text", "spans"))
    size = F.octet_length("text").cast("long")
    return done.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("cut.kept")).alias("n_removed"), "cut.n_spans", "cut.kept")
