"""The secret model on held-out strings, known formats against a plain search, and clashing column names.

Credentials, names, texts and benchmark items here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import string

import pytest

import corpus_pipeline
from lakeward.llm import language, leaks, mixing, secret_scan, simhash

WORDS = "user account payment gateway handler request response config service manager factory builder data index value table stream order customer invoice".split()


@pytest.fixture(scope="module")
def ratios(spark, sf001):
    return secret_scan.train(spark.read.parquet(f"{sf001}/documents.parquet"))


def flagged(ratios, texts: list[str]) -> float:
    return sum(bool(secret_scan.random_spans(text.encode(), [], ratios, 1.3)) for text in texts) / len(texts)


def test_random_strings_are_told_from_names_paths_and_rulers(ratios):
    chosen = random.Random(21)
    some = lambda: chosen.sample(WORDS, 4)
    made = lambda letters: ["".join(chosen.choice(letters) for _ in range(chosen.randrange(16, 41))) for _ in range(500)]
    assert flagged(ratios, made(string.ascii_letters + string.digits)) > 0.95
    assert flagged(ratios, made(string.ascii_lowercase + string.digits)) > 0.9
    names = [join(some()) for _ in range(500) for join in ("_".join, "/".join, lambda words: "".join(map(str.title, words)))]
    assert flagged(ratios, names) < 0.01
    assert flagged(ratios, [sign * size for sign in "-=_" for size in range(16, 80)] + [f"/data/2024/{k % 12 + 1:02}/{k % 28 + 1:02}/orders" for k in range(100)]) < 0.01


def test_known_formats_are_those_of_a_plain_search():
    chosen = random.Random(22)
    pieces = ["password", "Secret", "api_key", "APIKEY", "token", "=", ": ", '"', "'", " ", "é", "AKIA", "ABCDEFGHIJKLMN", "AKIA9", "deadbeef", "0123456789abcdef", "x", "Q9+/=_.-", "\n"]
    kinds = (
        ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 0, 18),
        ("hex", "[0-9a-f]+", 0, 0, 16),
    )
    for _ in range(3000):
        text = "".join(chosen.choice(pieces) for _ in range(chosen.randrange(25)))
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, flags, group, least) in enumerate(kinds) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
        data = text.encode()
        assert secret_scan.in_code_points(data, secret_scan.known_spans(data)) == ",".join(span for *_, span in sorted(spans))


def test_columns_of_any_name_are_kept(spark, ratios, sf0001):
    names = "_id _hash _plan _nearest _scan _row _copy of_id of_text plan nearest scan row found".split()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = [*docs.columns, *names]
    docs = docs.selectExpr("*", *(f"'{name}' AS {name}" for name in names))
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    for result in (
        simhash.drop_near_duplicates(docs), leaks.drop_leaks(docs, benchmark), mixing.take_mix(docs), language.identify(docs, language.train(docs)),
        secret_scan.find_secrets(docs, ratios), *(stage(spark, docs, sf0001) for _, stage in corpus_pipeline.STAGES),
    ):
        assert result.columns[: len(columns)] == columns
        assert result.where(" and ".join(f"{name} = '{name}'" for name in names)).count() == result.count() > 0


def test_short_benchmark_items_drop_nothing_unless_asked(spark):
    docs = spark.createDataFrame([(1, "the river"), (2, "under the bridge"), (3, "light")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert leaks.find_leaks(docs, items).count() == 2
    assert leaks.drop_leaks(docs, items).count() == 3
    assert leaks.drop_leaks(docs, items, least_words=1).count() == 1
