"""Mixing sources to target weights by highest quotients.

The mix is measured in words and dealt out in blocks of equal size.  Seats of a
parliament are dealt the same way: a party with ``v`` votes asks for its j-th
seat with the quotient ``v / (2j - 1)``, and the highest quotients win.  Blocks
go to the sources first, then each source's blocks to its shards, so that every
shard of every source has a whole number of blocks to deliver.  A shard lines up
its documents in a seeded order and delivers its blocks from the front, going
through its documents again when its quota exceeds them.  Texts to train on are
taken whole: the document at the end of a quota is rounded up or down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martkit.llm.common import WORD, word_count


def apportion(parties: DataFrame, group: str, key: str) -> DataFrame:
    """``parties`` with ``quota``: the seats of each party, by highest quotients.

    Needs ``votes`` (0 or more) and ``seats`` (those of the whole group, on every
    row).  Ties go to the smaller key.  Only seats near the deciding quotient are
    compared one by one, about three for each party: a divisor a little above the
    deciding one gives seats that are surely won, one below gives those surely lost.
    """
    whole = W.partitionBy(group)
    sized = parties.withColumn("_all", F.sum("votes").over(whole)) \
        .withColumn("_n", F.count("*").over(whole) / 2)
    share = F.col("votes") / F.col("_all")
    sized = sized.withColumn("_sure", F.when(F.col("votes") > 0, F.greatest(
        F.lit(0), F.floor(share * (F.col("seats") - F.col("_n")) + 0.5) - 1)).otherwise(0)) \
        .withColumn("_most", F.when(F.col("votes") > 0, F.floor(
            share * (F.col("seats") + F.col("_n")) + 0.5) + 1).otherwise(0)) \
        .withColumn("_open", F.col("seats") - F.sum("_sure").over(whole))
    asked = sized.withColumn("_seat", F.explode_outer(F.when(
        F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most")))))
    quotient = F.col("votes") / (2 * F.col("_seat") - 1)
    rank = F.row_number().over(W.partitionBy(group).orderBy(quotient.desc_nulls_last(), key, "_seat"))
    won = (F.col("_seat").isNotNull() & (rank <= F.col("_open"))).cast("long")
    return asked.withColumn("_won", won).groupBy(group, key) \
        .agg(*[F.first(c).alias(c) for c in parties.columns if c not in (group, key)],
             (F.first("_sure") + F.sum("_won")).cast("long").alias("quota"))


def source_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """``sources`` (``weight``, ``source_size``) with ``target`` words for each.

    ``share`` of all words is divided by weight.  A target stops at ``max_repeats``
    times its source; the excess goes to the others by weight until none is above.
    Sorted by cap over weight, the level at which the rest is shared peaks at the
    first source that stays below its cap, so the highest level is the final one.
    One small row for each source.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = W.partitionBy(F.lit(0)).orderBy(cap / F.col("weight"), "_source")
    before = order.rowsBetween(W.unboundedPreceding, -1)
    after = order.rowsBetween(W.currentRow, W.unboundedFollowing)
    every = W.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(every) * F.lit(float(share))
             - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return sources.withColumn("_level", level) \
        .withColumn("target", F.least(cap, F.max("_level").over(every) * F.col("weight"))).drop("_level")


def cycling_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``sources`` with ``weight``: the given ones over and over, in code point order, null last."""
    place = F.row_number().over(W.partitionBy(F.lit(0)).orderBy("_source")) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def mix_sources(documents: DataFrame, weights: list[float], share: float = 1.5, max_repeats: int = 2,
                block_words: int = 8, shard_documents: int = 256, seed: int = 0,
                whole_documents: bool = False) -> DataFrame:
    """``documents`` with what a weighted mix takes of each.

    Needs ``doc_id``, ``source`` and ``text``.  Adds ``size`` (words), ``source_size``,
    ``target`` (words, both of its source) and ``taken`` (words, repeats counted, at
    most ``max_repeats`` times ``size``); columns of these names are replaced.

    The quota of a shard ends within a document.  That document counts with its words
    up to there or, with ``whole_documents``, in full if at least half of it is due
    and else not at all, so that every ``taken`` is a multiple of ``size``.

    A null source is a source of its own, the last.  A null or empty text has size 0
    and nothing taken of it.  Repeated rows count as separate documents.  An empty
    table gives an empty table.  Results depend on ids, sizes and ``seed`` only.

    A source has a shard for every ``shard_documents`` of its documents, so that few
    documents lie at the end of a quota, and a shard stays small enough to sort in one
    task however large the source is.
    """
    kept = [c for c in documents.columns if c not in ("size", "source_size", "target", "taken")]
    # null sorts last, behind every name
    source = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), "source")).alias("_source")
    shards = documents.groupBy(source).agg(F.ceil(F.count("*") / shard_documents).alias("_shards"))
    # One small row for each source.
    sized = documents.select(*[f"`{c}`" for c in kept], word_count(F.col("text")).alias("size"), source) \
        .join(F.broadcast(shards), "_source") \
        .withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "_shards")).drop("_shards")
    parts = sized.groupBy("_source", "_shard").agg(F.sum("size").alias("_words"))
    sources = source_targets(cycling_weights(
        parts.groupBy("_source").agg(F.sum("_words").alias("source_size")), weights), share, max_repeats)
    total = F.sum("target").over(W.partitionBy(F.lit(0)))
    by_source = apportion(sources.select(
        F.lit(0).alias("_all_sources"), "_source", "source_size", "target", F.col("target").alias("votes"),
        F.round(total / block_words).cast("long").alias("seats")), "_all_sources", "_source")
    quotas = apportion(parts.join(by_source.select("_source", "source_size", "target",
                                                   F.col("quota").alias("seats")), "_source")
                       .withColumn("votes", F.col("_words").cast("double")), "_source", "_shard")

    line_up = W.partitionBy("_source", "_shard").orderBy(
        F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size").rowsBetween(W.unboundedPreceding, W.currentRow)
    due = F.least(F.col("quota") * block_words, F.col("_words") * max_repeats)
    rounds = F.when(F.col("_words") > 0, F.floor(due / F.col("_words"))).otherwise(0)
    rest = due - rounds * F.col("_words")
    start = F.sum("size").over(line_up) - F.col("size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    if whole_documents:
        last = F.when(2 * last >= F.col("size"), F.col("size")).otherwise(0)
    taken = rounds * F.col("size") + last
    return sized.join(quotas.select("_source", "_shard", "_words", "quota", "source_size", "target"),
                      ["_source", "_shard"]) \
        .select(*[f"`{c}`" for c in kept], "size", "source_size", "target", taken.cast("long").alias("taken"))


def taken_texts(mixed: DataFrame) -> DataFrame:
    """The texts of a mix: a row for each time that a document is taken.

    Every row but a document's last has the whole text; the last has as many words
    from the front as are left to take, with the white space between them.
    """
    rows = mixed.filter("taken > 0").withColumn("_left", F.explode(F.expr(
        "transform(sequence(0L, (taken - 1) div size), i -> taken - i * size)")))
    pieces = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    front = F.array_join(F.slice(pieces, F.lit(1), F.col("_left").cast("int")), "")
    return rows.withColumn("text", F.when(F.col("_left") >= F.col("size"), F.col("text")).otherwise(front)) \
        .drop("_left", "size", "source_size", "target", "taken")
