"""From raw documents to shuffled shards of training text.

Every stage is a function of the session, the documents so far and the folder with the other
tables. ``run`` applies them in order and writes each stage's result, so that a lost executor
costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import language, leaks, mixing, sharding, simhash
from lakeward.llm.columns import unused
from lakeward.plans.tables import load
from lakeward.workspace import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the languages that the labelled ones are in."""
    (row,) = unused(docs, "row")
    known = language.identify(docs.withColumn(row, F.struct(*(docs[f"`{name}`"] for name in docs.columns))), language.train(docs))
    return known.where(~F.col("lang_rejected")).select(f"{row}.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a text of the benchmark."""
    return leaks.drop_leaks(docs, load(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source up to its share of the words, some of them repeatedly."""
    return mixing.take_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents over shards in random order."""
    return sharding.shard_records(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``: its columns with ``shard`` and ``slot``."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
