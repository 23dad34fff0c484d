"""The text and vector operators applied to a folder of tables, with production settings.

Each function takes a session and the folder with ``documents``, ``embeddings``,
``pages`` and ``labels``, and reads its whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (
    divergence, html, language, lines, mixing, neighbours, packing, pieces, quality, rules, sharding,
)
from martkit.llm.common import ship_package, table

#: Weights of the sources in the mix, in code point order of their names, over and over.
SOURCE_WEIGHTS = [5, 2, 1]
#: Shards that the documents are placed in.
SHARDS = [f"shard-{i:03}" for i in range(64)]
#: Tokens of a training sequence, and the id that ends each document.
SEQUENCE_TOKENS, END_ID = 2048, 1


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest other vectors of every vector whose id is divisible by 50."""
    ship_package(spark)
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes."""
    documents = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(documents, SOURCE_WEIGHTS, share=1.5, max_repeats=2) \
        .select("doc_id", "size", "source_size", "target", "taken")


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document has."""
    return lines.delete_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from learning."""
    ship_package(spark)
    documents = table(spark, folder, "documents") \
        .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    profiles = language.learn_profiles(documents.filter("not held_out"))
    return documents.select("doc_id", "held_out", language.identify_language(F.col("text"), profiles).alias("_found")) \
        .select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good and not toxic; its source is its host, its language the path there."""
    documents = table(spark, folder, "documents").select(
        "doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    labels = table(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return quality.judge_quality(documents, labels)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return rules.judge_documents(table(spark, folder, "documents")).drop("clean_text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    ship_package(spark)
    pages = table(spark, folder, "pages")
    return pages.select("page_id", "url", html.extract_text(F.col("html"), html.learn_weights(pages)).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def pack_documents(documents: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    ship_package(documents.sparkSession)
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = documents.select("doc_id", packing.token_ids(F.col("text"), file, END_ID).alias("ids"))
    pieces = packing.cut_into_pieces(encoded, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        # every token of running text bears loss
        F.col("length").alias("loss_tokens"))
    return packing.pack(pieces, packing.Limits(tokens=SEQUENCE_TOKENS, loss_tokens=SEQUENCE_TOKENS)) \
        .drop("loss_tokens")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(table(spark, folder, "documents").select("doc_id", "source"), ["doc_id"], SHARDS)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each language's sources differs, and the words that mark each source."""
    ship_package(spark)
    return divergence.compare_sources(table(spark, folder, "documents").select("lang", "source", "text"))


def piece_checksums(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Checksums of every document's sentence pieces and of the text that they stand for."""
    ship_package(spark)
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = table(spark, folder, "documents").select("doc_id", pieces.pieces_and_text(F.col("text"), file).alias("found"))
    return encoded.select(
        "doc_id", (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"), F.sha2(F.col("found.decoded").cast("binary"), 256).alias("decoded_sha256"))
