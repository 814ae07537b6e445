"""Prepare a training corpus: each stage keeps, drops or places documents.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder of tables) and
returns the documents that go on; the last one returns where each of them goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm import language_id, phrase_index, shards, simhash, source_mix
from kpiforge.llm.common import executors_ready, read_table, stored


def _row() -> Column:
    """Tells rows apart even if ids repeat; equal rows share it."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def _having(docs: DataFrame, rows: DataFrame, how: str, row: Column | None = None) -> DataFrame:
    """The documents whose ``row`` is in ``rows``, a table of one column, or is not (``how``)."""
    # A name that no column of the documents has.
    name = "_" + max(docs.columns, key=len)
    return docs.join(rows.toDF(name), (_row() if row is None else row) == F.col(name), how)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or no clear winner.

    The languages are learned from the labelled documents among the input.  Without any,
    nothing can be told and every document is dropped.  Null, empty and wordless texts go too;
    equal rows are judged alike; an empty table stays empty.
    """
    executors_ready(docs)
    model = language_id.fit_languages(docs)
    return docs.where(~language_id.language("text", model)["rejected"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each near-duplicate group.

    Of equal rows one stays.  Null and wordless texts form one group.
    """
    groups = stored(simhash.near_duplicates(docs.select(_row().alias("doc_id"), "text"), shingle=4, distance=4), "groups")
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    again = stored(
        groups.where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").count().where("count > 1").select("doc_id"),
        "repeated-rows",
    )
    kept = _having(docs, dropped.union(again), "left_anti")
    if again.isEmpty():
        return kept
    return kept.union(_having(docs, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in passages of the benchmark.

    Null and wordless texts hold no passage and stay, as does everything if the benchmark is
    empty.  Equal rows stay or go together.
    """
    index = phrase_index.build_index(docs.select(F.xxhash64(_row()).alias("doc_id"), "text"))
    found = phrase_index.match_benchmark(index, read_table(spark, folder, "benchmark"))
    return _having(docs, found.where(phrase_index.contaminated()).select("doc_id"), "left_anti", F.xxhash64(_row()))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target share asks for, up to three times.

    A document taken twice is there twice; one not taken is gone.  Rows with the same id are
    taken alike, a null source is a source of its own, and an empty table stays empty.
    """
    taken = source_mix.with_copies(docs, source_mix.mix_plan(docs)).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of every document, in 24 contiguous shards of near-equal bytes.

    A null text counts as empty, equal rows get slots of their own, and an empty table gives
    an empty result.
    """
    return shards.byte_shards(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents, writing each stage's result before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
