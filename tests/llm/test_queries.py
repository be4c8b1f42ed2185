"""Results of the text queries against plain Python over the same tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lakeward.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
# Kinds of known secrets: pattern, group that is measured, least length.
KNOWN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}


@pytest.fixture(params=["sf0001", "odd"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def rows_of(tables: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def test_shards_and_slots(spark, tables):
    docs = {row["doc_id"]: (row["text"] or "").encode() for row in rows_of(tables, "documents")}
    found = queries.document_shards(spark, tables).collect()
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in found} == {doc: (len(text) + 16, zlib.crc32(text)) for doc, text in docs.items()}
    slots = defaultdict(list)
    for row in found:
        assert row["law"] == "key" and 0 <= row["shard"] < 40 and row["grown_shard"] in (row["shard"], 40)
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())


def test_words_taken_meet_the_targets(spark, tables):
    docs = {row["doc_id"]: row for row in rows_of(tables, "documents")}
    size = {doc: len(WORD.findall(row["text"] or "")) for doc, row in docs.items()}
    total = Counter()
    for doc, row in docs.items():
        total[row["source"]] += size[doc]
    order = sorted(total, key=lambda source: (source is None, source))
    weight = {source: (5, 2, 1)[at % 3] for at, source in enumerate(order)}
    target, left, open_sources = {}, sum(total.values()), set(order)
    while open_sources:
        share = {source: left * weight[source] / sum(weight[other] for other in open_sources) for source in open_sources}
        full = {source for source in open_sources if share[source] > 3 * total[source]}
        target |= {source: 3 * total[source] for source in full} or share
        left -= sum(3 * total[source] for source in full)
        open_sources = open_sources - full if full else set()
    taken = Counter()
    for row in queries.source_mix(spark, tables).collect():
        source = docs[row["doc_id"]]["source"]
        assert (row["size"], row["source_size"]) == (size[row["doc_id"]], total[source]) and row["target"] == pytest.approx(target[source])
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[source] += row["taken"]
    longest = max(size.values())
    assert all(abs(taken[source] - target[source]) <= longest for source in order)


def test_repeated_bytes_are_removed(spark, sf0001):
    seen, expected = set(), {}
    for row in sorted(rows_of(sf0001, "documents"), key=lambda row: row["doc_id"]):
        text = (row["text"] or "").encode()
        strings = [hash(text[at:at + 50]) for at in range(len(text) - 49)]
        kept, end, removed, spans = bytearray(), 0, 0, 0
        for at, byte in enumerate(text):
            if at < len(strings) and strings[at] in seen:
                spans += end < at or not end
                end = at + 50
            if at < end:
                removed += 1
            else:
                kept.append(byte)
        seen.update(strings)
        expected[row["doc_id"]] = (len(text), removed, spans, hashlib.sha256(kept).hexdigest())
    found = queries.repeated_text(spark, sf0001).collect()
    assert {row["doc_id"]: tuple(row)[1:5] for row in found} == expected


def test_known_secrets(spark, tables):
    expected = {}
    for row in rows_of(tables, "documents"):
        spans = []
        for rank, (kind, (pattern, group, least)) in enumerate(KNOWN.items()):
            spans += [(hit.start(), rank, f"{kind}:{hit.start()}:{hit.end()}") for hit in pattern.finditer(row["text"] or "") if len(hit[group]) >= least]
        counts = Counter(rank for _, rank, _ in spans)
        listed = [span for *_, span in sorted(spans)]
        expected[row["doc_id"]] = (counts[0], counts[1], counts[2], hashlib.sha256(",".join(listed).encode()).hexdigest(), set(listed))
    for row in queries.document_secrets(spark, tables).collect():
        *counts, listed = expected.pop(row["doc_id"])
        assert list(row)[1:5] == counts and listed <= set(row["spans"].split(","))
    assert not expected


def test_addresses_are_judged_by_the_longest_rule(spark, tables):
    pages = {row["page_id"]: row["url"] for row in rows_of(tables, "pages")}
    for row in queries.page_verdicts(spark, tables).collect():
        _, scheme, rest = (pages.pop(row["page_id"]) or "").partition("://")
        before = re.split(r"[?#]", rest, maxsplit=1)[0] if scheme else ""
        host, slash, path = before.partition("/")
        host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
        fits = [rule for rule in RULES if f".{host}".endswith(f".{rule[0]}") and (slash + path).startswith(rule[1])]
        assert (row["host"], row["path"]) == (host, slash + path)
        if fits:
            best = max(fits, key=lambda rule: (rule[0].count("."), len(rule[1])))
            assert (row["rule"], row["verdict"]) == (best[0] + best[1], best[2])
        else:
            assert row["rule"] is None and row["verdict"] in ("allow", "block")
    assert not pages


def test_languages_are_learned_from_the_other_documents(spark, sf001):
    docs = {row["doc_id"]: row for row in rows_of(sf001, "documents")}
    found = queries.document_languages(spark, sf001).collect()
    assert {row["doc_id"]: row["held_out"] for row in found} == {doc: zlib.crc32(str(doc).encode()) % 4 == 2 for doc in docs}
    judged = [row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in found if row["held_out"] and docs[row["doc_id"]]["lang"]]
    assert sum(judged) >= 0.95 * len(judged) and all(0 <= row["score"] <= 1 for row in found)


def test_pipeline_stage_by_stage(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    passages = [row["text"] for row in rows_of(sf0001, "benchmark")]
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        columns, before = docs.columns, docs
        docs = stage(spark, docs, sf0001)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        counts.append(docs.count())
        assert docs.columns[:len(columns)] == columns
        assert docs.select(columns).distinct().exceptAll(before.distinct()).isEmpty(), name
        if name == "benchmark decontamination":
            assert not any(passage in (row["text"] or "") for row in docs.collect() for passage in passages)
    languages, copies, leaks, mixed, sharded = (after / before for before, after in zip(counts, counts[1:]))
    assert languages > 0.9 and 0.5 < copies < 1 and 0.5 < leaks < 1 and mixed > 0 and sharded == 1
