"""The text operators applied to the tables ``documents``, ``pages``, ``embeddings`` and
``benchmark``. Every query is a function of the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import embeddings, language, leaks, mixing, nearest, repeats, secret_scan, sharding, simhash, tokens, urls
from lakeward.plans.tables import load

#: Web addresses to keep out, and exceptions from that.
URL_ENTRIES = (
    urls.Entry(urls.ALLOW, "com", "/"),
    urls.Entry(urls.BLOCK, "example.com", "/en/"),
    urls.Entry(urls.ALLOW, "www.example.com", "/en/"),
    urls.Entry(urls.BLOCK, "net", "/es/"),
    urls.Entry(urls.BLOCK, "net", "/fr/"),
)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by id, from which the language model learns nothing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text by a model trained on those not held out."""
    docs = load(spark, tables_dir, "documents")
    is_held_out = F.coalesce(held_out(F.col("doc_id")), F.lit(True))
    model = language.train(docs.where(~is_held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "lang_rejected")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.group_documents(load(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "kept")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    mixed = mixing.mix_sources(load(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and place of every document, and its shard if there were one more."""
    placed = sharding.shard_records(load(spark, tables_dir, "documents"), shards)
    return placed.select(
        "doc_id",
        sharding.record_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.highest_draw(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when strings that an earlier document has are removed."""
    rest = repeats.remove_repeats(load(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.link_vectors(load(spark, tables_dir, "embeddings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: known formats, and strings that look random."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train(docs))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("known_spans", 256).alias("base_sha256"), "spans", "n_random")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document. The vocabulary lies in ``tokenizer_dir``, by default the
    folder that the environment variable TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return tokens.count_tokens(docs, os.path.join(folder, "byte_bpe_50k.json")).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's address is allowed, and the entry that decides."""
    pages = load(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_ENTRIES).select("page_id", "host", "path", "rule", "verdict")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that repeat a text of the benchmark, with the text they share most words with."""
    found = leaks.find_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_items", "item_id", "n_words")


def best_vector_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product, for one embedding in a hundred."""
    vectors = load(spark, tables_dir, "embeddings")
    return nearest.best_matches(vectors, vectors.where("vec_id % 100 = 0"))
