"""Token counts of a byte-level BPE vocabulary, computed with ragged numpy arrays.

Pre-tokens that were not seen before are held together in one flat array of symbols. In every
round each sequence finds its lowest-ranked adjacent pair and merges all occurrences of it; the
sequences advance together, so a round is a handful of array operations whatever their number.
What counts is how many symbols survive.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text into pre-tokens.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_MERGE = np.iinfo(np.int32).max
#: Pre-tokens handled at once, and pre-tokens whose counts a worker remembers.
BLOCK, REMEMBERED = 200_000, 600_000


def printable_bytes() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary file: itself if
    printable in Latin-1, otherwise the next free code point from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class MergeTable:
    """The merges of a tokenizer file as sorted arrays, small enough to send to every task (16
    bytes for each of the vocabulary's merges)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        vocabulary = spec["model"]["vocab"]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"]]
        self.size = len(vocabulary)
        self.byte_ids = np.array([vocabulary[char] for char in printable_bytes()], dtype=np.int64)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int32)
        self.specials = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_MERGE)


def count_symbols(table: MergeTable, pre_tokens: list[str]) -> np.ndarray:
    """How many tokens each pre-token becomes."""
    encoded = [token.encode("utf-8", "surrogatepass") for token in pre_tokens]
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    counts = lengths.copy()
    active = np.flatnonzero(lengths > 1)
    owner = np.repeat(np.arange(len(encoded)), lengths)
    symbols = table.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
    keep = lengths[owner] > 1
    symbols, owner = symbols[keep], owner[keep]
    while len(symbols):
        inside = owner[1:] == owner[:-1]
        ranks = np.full(len(symbols), NO_MERGE, np.int32)
        ranks[:-1][inside] = table.pair_ranks(symbols[:-1][inside], symbols[1:][inside])
        starts = np.flatnonzero(np.r_[True, ~inside])
        sizes = np.diff(np.r_[starts, len(symbols)])
        lowest = np.minimum.reduceat(ranks, starts)
        counts[active] = sizes
        merge = (ranks == np.repeat(lowest, sizes)) & (ranks != NO_MERGE)
        # of overlapping occurrences (a a a) every second one merges, from the left
        hits = np.flatnonzero(merge)
        if len(hits):
            first = np.r_[True, np.diff(hits) != 1]
            runs = np.maximum.accumulate(np.where(first, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - runs) % 2 == 0]
        symbols[hits] = table.merged[ranks[hits]]
        keep = np.repeat(lowest != NO_MERGE, sizes)
        keep[hits + 1] = False
        symbols, owner = symbols[keep], owner[keep]
        active = active[lowest != NO_MERGE]
    return counts


def pre_token_blocks(text: str, pattern: regex.Pattern) -> Iterator[list[str]]:
    """The text's pre-tokens; a very long text is cut into blocks of them."""
    if len(text) <= 4 * BLOCK:
        yield pattern.findall(text)
        return
    matches = pattern.finditer(text)
    while block := [match[0] for match in islice(matches, BLOCK)]:
        yield block


class Counter:
    """Counts tokens text by text and remembers the pre-tokens it has met."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.known: dict[str, int] = {}
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.special = regex.compile("|".join(map(regex.escape, table.specials))) if table.specials else None

    def learn(self, blocks: list[list[str]]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = list(set().union(*blocks).difference(self.known))
        if fresh:
            self.known.update(zip(fresh, count_symbols(self.table, fresh).tolist(), strict=True))

    def count(self, texts: list[str | None]) -> list[int]:
        totals = [0] * len(texts)
        waiting: list[tuple[int, list[str]]] = []
        size = 0

        def settle() -> None:
            self.learn([block for _, block in waiting])
            for at, block in waiting:
                totals[at] += sum(map(self.known.__getitem__, block))
            waiting.clear()

        for at, text in enumerate(texts):
            if not text:
                continue
            parts = [text]
            if self.special and (found := len(self.special.findall(text))):
                totals[at] += found
                parts = self.special.split(text)
            for part in parts:
                for block in pre_token_blocks(part, self.pattern):
                    waiting.append((at, block))
                    size += len(block)
                    if size > BLOCK:
                        settle()
                        size = 0
        settle()
        return totals


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", limit: int = 1024) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) of each whole text.

    Counts are those of the vocabulary's own library without added begin or end tokens; strings of
    special tokens inside a text count as one token each. A NULL text counts as empty: 0 bytes and
    0 tokens. The file is read where the job starts and sent to the executors. Columns of ``docs``
    with these three names are replaced.
    """
    table = MergeTable(tokenizer_file)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(table)
        for texts in batches:
            yield pd.Series(counter.count(texts.tolist()), dtype="int64")

    text = F.col(f"`{text_col}`")
    counted = docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": tokens(text)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
