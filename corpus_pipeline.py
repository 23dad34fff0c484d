"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each stage is written as Parquet and read
again, so a lost executor never costs more than the stage that runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import language, lines, mixing, simhash
from martkit.llm.common import WORD, Scratch, ship_package, table
from martkit.llm.queries import SOURCE_WEIGHTS, pack_documents

def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a letter; fills in missing languages."""
    ship_package(spark)
    profiles = language.learn_profiles(docs)
    found = docs.withColumn("_found", language.identify_language(F.col("text"), profiles))
    if profiles.languages:
        found = found.filter(F.col("_found.lang") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes runs of lines that an earlier document has; documents left without a word go."""
    cleaned = lines.delete_repeated_lines(docs)
    return cleaned.filter((F.col("removed_lines") == 0) | F.col("text").rlike(WORD)) \
        .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    ship_package(spark)
    # Ids may be null or repeated, so that a hash of id and text names the rows here.
    named = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(named.select(F.col("_row").alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    return named.join(first, "_row").dropDuplicates(["_row"]).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes about as many words as there are, divided among the sources by weight, in whole texts; some come twice."""
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_repeats=2, whole_documents=True)
    return mixing.taken_texts(mixed).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the texts into pieces and places them in training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identify_languages),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(f"stage{number}", stage(spark, docs, sf_dir))
        scratch.drop(f"stage{number - 1}")
    return docs
