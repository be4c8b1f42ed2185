"""Stretches of text that repeat themselves: the same words over and over, at a fixed period.

A run is a stretch in which words ``period`` apart are identical, four times the period long or
more. Blocks of 4, 8, 16, ... words, taken at every quarter of their length, are looked up in the
words that follow them: a suffix array tells where else a block occurs, and a wavelet matrix over it
gives the next occurrence after a place (a range successor). Where a text repeats, occurrences form
a progression, and its steps are the candidates for a period. Each candidate is then extended to
both sides by comparing words.

Why five occurrences are enough: a run of period q is looked up with blocks between 1.2 q and 2.4 q
long. Two occurrences less than a fifth of q apart would give the block, and so the run, a shorter
period. Hence at most four occurrences lie before the one at distance q. A run of length 4 q holds
such a block, the quarter block up to its start and the step of q.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.columns import unused

#: A run is at least this many periods and this many words long.
MIN_REPEATS, MIN_WORDS = 4, 6
OCCURRENCES = 5
#: Bytes of text handled at once; a longer text is handled alone.
BLOCK_BYTES = 4_000_000


class WaveletMatrix:
    """Finds the k-th smallest of any range of an array of the numbers 0 to n - 1, for many ranges at once.

    Each level keeps one bit of every number (packed) and moves numbers with a clear bit to the front.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Set bits in front of each ``end``."""
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return before[end >> 6] + np.bitwise_count(words[end >> 6] & below)

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many numbers in each range are less than its ``limit``."""
        found = np.zeros(len(low), np.int64)
        for bit, words, before, zeros in self.levels:
            low_ones, high_ones = self._ones(words, before, low), self._ones(words, before, high)
            up = (limit >> bit & 1).astype(bool)
            found += np.where(up, high - low - (high_ones - low_ones), 0)
            low, high = np.where(up, zeros + low_ones, low - low_ones), np.where(up, zeros + high_ones, high - high_ones)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The k-th smallest number, from 0, of each range."""
        found = np.zeros(len(low), np.int64)
        for bit, words, before, zeros in self.levels:
            low_ones, high_ones = self._ones(words, before, low), self._ones(words, before, high)
            clear = high - low - (high_ones - low_ones)
            up = k >= clear
            found += np.where(up, 1 << bit, 0)
            k = np.where(up, k - clear, k)
            low, high = np.where(up, zeros + low_ones, low - low_ones), np.where(up, zeros + high_ones, high - high_ones)
        return found


class Blocks(NamedTuple):
    """Blocks that occur more than once: their length and start, and the range of the suffix array
    that holds all occurrences."""

    length: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


def repeated_blocks(codes: np.ndarray) -> tuple[np.ndarray, Blocks]:
    """The suffixes whose first four codes occur elsewhere too, in the order of a suffix array, and
    the repeated blocks.

    Sorts by the first 1, 2, 4, ... codes. Suffixes that differ from all others are settled and
    take no part in later rounds.
    """
    total = len(codes)
    order = np.argsort(codes, kind="stable")
    rank = np.empty(total + 1, np.int64)
    rank[total] = -1

    def regroup(places: np.ndarray, suffixes: np.ndarray, is_new: np.ndarray) -> tuple[np.ndarray, ...]:
        """Rank suffixes by where their group begins; the members of groups of two and more."""
        firsts = np.flatnonzero(is_new)
        sizes = np.diff(np.append(firsts, len(places)))
        heads = np.repeat(places[firsts], sizes)
        rank[suffixes] = heads
        shared = np.repeat(sizes > 1, sizes)
        return places[shared], suffixes[shared], heads[shared], (heads + np.repeat(sizes, sizes))[shared]

    sorted_codes = codes[order]
    places, suffixes, heads, ends = regroup(np.arange(total), order, np.append(True, sorted_codes[1:] != sorted_codes[:-1])[:total])
    length, found, kept = 1, [], None
    while len(places):
        after = rank[np.minimum(suffixes + length, total)]
        sort = np.lexsort((after, heads))
        suffixes, after, heads = suffixes[sort], after[sort], heads[sort]
        order[places] = suffixes
        is_new = np.append(True, (heads[1:] != heads[:-1]) | (after[1:] != after[:-1]))
        places, suffixes, heads, ends = regroup(places, suffixes, is_new)
        length *= 2
        if length < 4:
            continue
        if kept is None:
            kept = places
        on_grid = suffixes % (length // 4) == 0
        found.append((np.full(on_grid.sum(), length), suffixes[on_grid], heads[on_grid], ends[on_grid]))
    if kept is None or not len(kept):
        none = np.zeros(0, np.int64)
        return none, Blocks(none, none, none, none)
    lengths, starts, lows, highs = (np.concatenate(column) for column in zip(*found, strict=True))
    return order[kept], Blocks(lengths, starts, np.searchsorted(kept, lows), np.searchsorted(kept, highs))


def candidates(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of blocks that occur again soon after, with the distance; the distance may be a period."""
    suffixes, blocks = repeated_blocks(codes)
    if not len(suffixes):
        return blocks.start, blocks.length, blocks.start
    positions = np.sort(suffixes)
    matrix = WaveletMatrix(np.searchsorted(positions, suffixes))
    length, start, low, high = blocks
    nth = matrix.count_below(low, high, np.searchsorted(positions, start) + 1)
    found = []
    for _ in range(OCCURRENCES):
        more = nth < high - low
        length, start, low, high, nth = length[more], start[more], low[more], high[more], nth[more]
        distance = positions[matrix.smallest(low, high, nth)] - start
        near = 6 * distance < 5 * length
        length, start, low, high, nth, distance = length[near], start[near], low[near], high[near], nth[near] + 1, distance[near]
        fits = (12 * distance >= 5 * length) | (length == 4)
        found.append((start[fits], length[fits], distance[fits]))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def agreeing(codes: np.ndarray, at: np.ndarray, period: np.ndarray, direction: int, step: int) -> np.ndarray:
    """How many codes from ``at`` on, in a ``direction``, equal those ``period`` later."""
    found = np.zeros(len(at), np.int64)
    open_rows = np.arange(len(at))
    while len(open_rows):
        waiting = []
        for rows in np.array_split(open_rows, len(open_rows) * step // 2_000_000 + 1):
            index = (at[rows] + direction * found[rows])[:, None] + direction * np.arange(step)
            other = index + period[rows, None]
            inside = (index >= 0) & (other < len(codes))
            same = inside & (codes[np.where(inside, index, 0)] == codes[np.where(inside, other, 0)])
            whole = same.all(axis=1)
            found[rows] += np.where(whole, step, same.argmin(axis=1))
            waiting.append(rows[whole])
        open_rows = np.concatenate(waiting)
    return found


def runs(codes: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run in ``codes``, a row each, by start and period."""
    found = []
    starts, lengths, periods = candidates(codes)
    for length in np.unique(lengths):
        these = lengths == length
        start, period = starts[these], periods[these]
        sort = np.lexsort((start, period))
        start, period = start[sort], period[sort]
        # blocks that overlap or touch, at one distance, are one stretch
        is_first = np.append(True, (period[1:] != period[:-1]) | (start[1:] > start[:-1] + length))
        last = start[np.append(np.flatnonzero(is_first)[1:] - 1, len(start) - 1)]
        first, period = start[is_first], period[is_first]
        step = max(4, int(length) // 4)
        first = first - agreeing(codes, first - 1, period, -1, step)
        end = last + length + agreeing(codes, last + length, period, 1, step) + period
        found.append(np.stack([first, end - first, period], axis=1))
    table = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    table = table[table[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * table[:, 2])]
    table = table[np.lexsort((table[:, 2], table[:, 1], table[:, 0]))]
    # multiples of a period span the same words as the period itself
    table = table[np.append(True, (table[1:, :2] != table[:-1, :2]).any(axis=1))[: len(table)]]
    return table[np.lexsort((table[:, 2], table[:, 0]))]


def collapse(texts: pa.Array) -> Iterator[pa.StructArray]:
    """The runs of each text, and the text without repeats, in blocks of bounded size."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        edges = offsets[first : last + 1] - offsets[first]
        yield collapse_block(everything[offsets[first] : offsets[last]], edges)
        first = last


def collapse_block(data: np.ndarray, edges: np.ndarray) -> pa.StructArray:
    letter = (data != 32) & ((data < 9) | (data > 13))
    begins = np.append(True, ~letter[:-1])[: len(data)]
    begins[edges[edges < len(data)]] = True
    begins &= letter
    letters = data[letter]
    first_letter = np.append(np.flatnonzero(begins[letter]), len(letters))
    sizes = np.diff(first_letter)
    text_of = np.searchsorted(edges, np.flatnonzero(begins), "right") - 1
    buffers = [None, pa.py_buffer(first_letter.astype(np.int64)), pa.py_buffer(letters)]
    words = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).dictionary_encode()
    # the same word in two texts counts as two, so nothing is found across texts
    codes = text_of * max(1, len(words.dictionary)) + words.indices.to_numpy()
    found = runs(codes)

    first_word = np.searchsorted(text_of, np.arange(len(edges)))
    run_text = text_of[found[:, 0]]
    columns = [found[:, 0] - first_word[run_text], found[:, 1], found[:, 2]]
    items = pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(run_text, np.arange(len(edges))), pa.int32()), items)

    depth = np.zeros(len(sizes) + 1, np.int64)
    np.add.at(depth, found[:, 0] + found[:, 2], 1)
    np.add.at(depth, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(depth[:-1]) == 0
    kept_text, kept_sizes = text_of[kept], sizes[kept]
    spaced = np.append(False, kept_text[1:] == kept_text[:-1])[: len(kept_text)]  # a space before all but a text's first word
    ends = np.cumsum(kept_sizes + spaced)
    joined = np.full(ends[-1] if len(ends) else 0, 32, np.uint8)
    places = np.repeat(ends - np.cumsum(kept_sizes), kept_sizes) + np.arange(kept_sizes.sum())
    joined[places] = letters[np.repeat(kept, sizes)]
    text_ends = np.append(0, ends)[np.searchsorted(kept_text, np.arange(len(edges)))]
    rest = pa.Array.from_buffers(pa.string(), len(edges) - 1, [None, pa.py_buffer(text_ends.astype(np.int32)), pa.py_buffer(joined)])
    return pa.StructArray.from_arrays([lists, rest], ["runs", "collapsed"])


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` for each whole text.

    Words are what stands between ASCII white space. ``runs`` lists ``start`` (word number from 0),
    ``length`` and ``period`` in words, by start and period. Every run is as long as it can be and
    has its smallest period. ``collapsed`` is the text with the first period of each run only, its words
    joined by one space; a word stays if no run repeats it.

    A NULL or empty text has no runs and becomes empty; an empty table stays empty. Columns of
    ``docs`` with these two names are replaced. A text is held by one task, which needs about
    200 bytes for each of its words.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(collapse(texts)) if len(texts) else collapse_block(np.zeros(0, np.uint8), np.zeros(1, np.int64))

    (found,) = unused(docs, "found")
    judged = docs.withColumn(found, search(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))
    return judged.withColumns({"runs": F.col(found)["runs"], "collapsed": F.col(found)["collapsed"]}).drop(found)
