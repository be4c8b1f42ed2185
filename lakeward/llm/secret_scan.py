"""Secret scanning: known formats, and runs of characters that look random.

Three fixed patterns find secrets that announce themselves. Two character Markov models find
others: one learned how random strings continue from letter to letter, one how ordinary
identifiers and words do. A run whose mean log-likelihood ratio favours the random model is
reported as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.columns import unused

#: Kinds in order, with the pattern, the group whose length counts and the least length. They
#: run over lower-cased (assign) or plain UTF-8 bytes; all classes are ASCII, so the matches are
#: those in the text.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{16,}")
#: Runs the models judge.
RUN = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(rb"[A-Za-z0-9+/_=-]{4,}")
ALPHABET = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
CODES = np.zeros(256, np.int64)
CODES[list(ALPHABET)] = np.arange(len(ALPHABET))
STATES = len(ALPHABET)

Span = tuple[int, int, int]


def known_spans(data: bytes) -> list[Span]:
    """(start, end, kind number) in bytes of every match long enough for its kind."""
    spans = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(data.lower()) if m.end() - m.start(2) >= 12]
    spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(data) if m.end() - m.start() >= 18]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(data)]
    return sorted(spans, key=lambda span: (span[0], span[2]))


def transition_counts(strings: list[bytes]) -> np.ndarray:
    """How often each character follows each other one; flat, ``STATES`` squared long."""
    if not strings:
        return np.zeros(STATES * STATES, np.int64)
    codes = CODES[np.frombuffer(b" ".join(strings), np.uint8)]
    pairs = codes[:-1] * STATES + codes[1:]
    gaps = np.cumsum([len(s) + 1 for s in strings[:-1]], dtype=np.int64) - 1
    inside = np.ones(len(pairs), bool)
    inside[gaps] = False
    inside[gaps - 1] = False
    return np.bincount(pairs[inside], minlength=STATES * STATES)


#: Lower case, upper case, digits and signs, and how often one follows another in ordinary names, paths
#: and numbers. Prose shows too few of these to learn it from.
CLASS = np.repeat([0, 1, 2, 3], [26, 26, 10, STATES - 62])
USUAL_CLASSES = np.array([[0.86, 0.06, 0.02, 0.06], [0.55, 0.38, 0.02, 0.05], [0.04, 0.04, 0.77, 0.15], [0.45, 0.15, 0.20, 0.20]])


def log_ratio(random: np.ndarray, ordinary: np.ndarray, prior: float = 20.0) -> np.ndarray:
    """Log-likelihood ratio of every transition.

    Both models fall back on how frequent the second character is, by ``prior`` counts, and that on
    all being alike. The ordinary model learns which letter follows which without regard to case, as
    names are made of words. What kind of character follows another comes half from
    ``USUAL_CLASSES``, and a sign mostly repeats itself or stands alone. Labelled secrets show only some
    formats, so uniformly random characters are half of the random model.
    """

    def smoothed(counts: np.ndarray) -> np.ndarray:
        frequency = (counts.sum(axis=0) + prior / len(counts)) / (counts.sum() + prior)
        return (counts + prior * frequency) / (counts.sum(axis=1, keepdims=True) + prior)

    random, ordinary = random.reshape(STATES, -1), ordinary.reshape(STATES, -1)
    letters = smoothed(ordinary[:52, :52].reshape(2, 26, 2, 26).sum(axis=(0, 2)))
    starts = letters.mean(axis=0)
    inside = np.zeros((STATES, STATES))  # the chance of a character, given its kind and the one before
    inside[:52, :52] = np.tile(letters, (2, 2))
    inside[52:, :52] = np.tile(starts, 2)
    inside[:26, 26:52] = starts  # a capital after a small letter begins a word
    inside[:, 52:62] = 0.1
    inside[:, 62:] = 1 / (STATES - 62)
    inside[62:, 62:] = 0.1 / (STATES - 62) + 0.9 * np.eye(STATES - 62)
    kinds = np.zeros((4, 4))
    np.add.at(kinds, (CLASS[:, None], CLASS), ordinary)
    learned = (kinds + USUAL_CLASSES) / (kinds.sum(axis=1, keepdims=True) + 1)
    usual = inside * (0.5 * learned + 0.5 * USUAL_CLASSES)[CLASS[:, None], CLASS]
    return np.log(0.5 * smoothed(random) + 0.5 / STATES).ravel() - np.log(usual).ravel()


def train(docs: DataFrame, text_col: str = "text", sample_docs: int = 20_000) -> np.ndarray:
    """The transitions' log ratios, from labelled strings of at most about ``sample_docs`` texts.

    Labels come from the known formats: a matched secret's value is a random string, every other
    run of word characters an ordinary one. Which texts are sampled depends on their hash alone.
    """
    text = F.col(f"`{text_col}`")
    texts = docs.where(text.isNotNull()).select(text.alias("text"))
    share = min(1.0, sample_docs / max(1, texts.count()))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(2**62)) < int(share * 2**62) + 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, STATES * STATES), np.int64)
        for batch in batches:
            for value in batch["text"]:
                data = value.encode("utf-8", "surrogatepass")
                spans = known_spans(data)
                secrets = [data[start:end].rpartition(b"=")[2].strip(b" \"'") if kind == 0 else data[start:end] for start, end, kind in spans]
                totals[0] += transition_counts([s for s in map(b"".join, map(WORD.findall, secrets)) if s])
                rest = bytearray(data)
                for start, end, _ in spans:
                    rest[start:end] = b" " * (end - start)
                totals[1] += transition_counts(WORD.findall(bytes(rest)))
        yield pd.DataFrame({"label": np.repeat([0, 1], STATES * STATES), "pair": np.tile(np.arange(STATES * STATES), 2), "n": totals.ravel()})

    rows = sample.mapInPandas(count, "label int, pair int, n long").groupBy("label", "pair").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros((2, STATES * STATES))
    for row in rows:
        counts[row["label"], row["pair"]] = row["n"]
    return log_ratio(*counts)


def random_spans(data: bytes, taken: list[Span], ratios: np.ndarray, threshold: float) -> list[Span]:
    """Runs of at least 16 characters that the random model explains better, outside ``taken``, which
    comes by start."""
    found, passed, reach = [], 0, 0
    for match in RUN.finditer(data):
        while passed < len(taken) and taken[passed][0] < match.end():
            reach = max(reach, taken[passed][1])
            passed += 1
        codes = CODES[np.frombuffer(match[0], np.uint8)]
        if reach <= match.start() and ratios[codes[:-1] * STATES + codes[1:]].mean() >= threshold:
            found.append((match.start(), match.end(), 3))
    return found


def in_code_points(data: bytes, spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined, with offsets in characters."""
    if not spans:
        return ""
    edges = sorted({edge for span in spans for edge in span[:2]})
    chars, at, last = {}, 0, 0
    for edge in edges:
        at += len(data[last:edge].decode("utf-8", "surrogatepass"))
        chars[edge], last = at, edge
    return ",".join(f"{KINDS[kind]}:{chars[start]}:{chars[end]}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, ratios: np.ndarray, text_col: str = "text", threshold: float = 1.3) -> DataFrame:
    """``docs`` with what was found in each whole text.

    ``n_assign``, ``n_access`` and ``n_hex`` count the known formats, ``n_random`` the runs that
    only the models found: their mean log ratio a character is at least ``threshold``.
    ``known_spans`` and ``spans`` (known and random ones) list ``kind:start:end`` by start and
    kind, offsets in characters, end exclusive. A NULL or empty text has zeros and empty lists.
    Columns of ``docs`` with these names are replaced.
    """
    table = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_random long, known_spans string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            known = known_spans(data)
            extra = random_spans(data, known, table.value, threshold)
            kinds = [kind for _, _, kind in known]
            both = sorted(known + extra, key=lambda span: (span[0], span[2]))
            rows.append((*(kinds.count(k) for k in range(3)), len(extra), in_code_points(data, known), in_code_points(data, both)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "known_spans", "spans"])

    found = scan(F.col(f"`{text_col}`"))
    names = ("n_assign", "n_access", "n_hex", "n_random", "known_spans", "spans")
    (column,) = unused(docs, "scan")
    return docs.withColumn(column, found).withColumns({name: F.col(column)[name] for name in names}).drop(column)
