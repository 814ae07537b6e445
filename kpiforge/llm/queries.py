"""Corpus queries: each takes (spark, folder of tables) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm import (
    containment,
    language_id,
    main_text,
    packing,
    phrase_index,
    repeated_spans,
    secret_scan,
    shards,
    simhash,
    source_mix,
    token_count,
    token_pieces,
)
from kpiforge.llm.common import read_table


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix whose sources weigh 5, 2, 1 in turn."""
    docs = read_table(spark, folder, "documents")
    return source_mix.mix_sources(docs, source_mix.mix_plan(docs))


def byte_shard_query(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 contiguous shards of near-equal bytes."""
    placed = shards.byte_shards(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of known forms, a digest of their places, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    kinds = (*secret_scan.BASE_FORMS, *(c.name for c in secret_scan.CLASSES))

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in secret_scan.BASE_FORMS],
        F.sha2(secret_scan.joined_spans(F.col("base"), kinds), 256).alias("base_sha256"),
        secret_scan.joined_spans(F.concat("base", "random"), kinds).alias("spans"),
    )


def near_duplicate_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, distance=4)


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def fingerprint_query(spark: SparkSession, folder: str) -> DataFrame:
    """Containment fingerprints of every document and of its edited copy."""
    return containment.fingerprint_documents(read_table(spark, folder, "documents"))


def benchmark_match_query(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the share of words in them."""
    index = phrase_index.build_index(read_table(spark, folder, "documents"))
    found = phrase_index.match_benchmark(index, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        phrase_index.contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def repeat_removal_query(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its byte strings of 400 or more that occur elsewhere."""
    cleaned = repeated_spans.remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary."""
    return token_count.count_tokens(read_table(spark, folder, "documents"), token_count.default_vocabulary())


def main_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    found = main_text.extract_pages(pages, main_text.fit_tag_costs(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, placed in training sequences of 4096."""
    pieces = token_pieces.token_pieces(read_table(spark, folder, "documents"), token_pieces.default_tokenizer())
    sized = pieces.select(
        "doc_id",
        "piece",
        "start",
        F.expr(f"cast(octet_length(tokens) div {token_pieces.ID_BYTES} as long)").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
    )
    return packing.pack(sized, "length", token_pieces.SEQUENCE)
