"""Removing runs of lines that stand earlier in the corpus.

The corpus is one long sequence of lines.  Its suffixes are sorted by prefix
doubling: ranked by their first line, then by their first two, four and so on, the
rank of a longer prefix coming from the ranks of its two halves.  No full suffix
array is made, nor common prefix lengths of its neighbours: every repeated run is
covered by spans that just reach the least length, and equal ranks tell which spans
are equal.  That finds the same lines without comparing runs to their full length.
All copies of a run but the earliest are deleted.

Only as many lines are compared as a run needs to reach the least length, so few
doublings are made, and only of lines that occur more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martkit.llm.common import WORD, Scratch


def _ranked(rows: DataFrame, keys: list[str], scratch: Scratch, name: str) -> DataFrame:
    """The distinct ``keys`` that occur more than once, with ``rank``, their place in sorted order."""
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("_n")).filter("_n > 1").select(*keys)
    return scratch.store(name, repeated.orderBy(*keys).withColumn("rank", F.monotonically_increasing_id()))


def _line_table(documents: DataFrame, min_chars: int) -> DataFrame:
    """A row for each line with a word: its document, places, two hashes and the spans that need it.

    ``at`` counts the lines with a word, ``line`` all lines.  ``ahead`` is the number of
    lines, from this one on, that make up ``min_chars`` characters; ``back`` the same up
    to this one; null where the document has too few.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda text, i: F.struct(
        i.alias("line"), F.when(text.rlike(WORD), F.length(text)).alias("size"),
        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))), lambda x: x["size"].isNotNull())
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.posexplode(lines).alias("at", "_x")) \
        .select("doc_id", "doc", "at", "_x.*").dropDuplicates(["doc", "at"])
    document = W.partitionBy("doc")
    rows = rows.withColumn("until", F.sum("size").over(
        document.orderBy("at").rowsBetween(W.unboundedPreceding, W.currentRow)))
    rows = rows.withColumn("since", F.col("until") - F.col("size"))
    return rows.select(
        "doc_id", "doc", "at", "line", "h1", "h2",
        F.when(F.max("until").over(document) - F.col("since") >= min_chars, F.count("*").over(
            document.orderBy("since").rangeBetween(0, min_chars - 1))).cast("int").alias("ahead"),
        F.when(F.col("until") >= min_chars, F.count("*").over(
            document.orderBy("until").rangeBetween(1 - min_chars, 0))).cast("int").alias("back"))


def repeated_lines(documents: DataFrame, min_chars: int = 200) -> DataFrame:
    """``doc`` (a hash of ``doc_id`` and ``text``) and ``gone``, the sorted places of its lines to delete.

    Every repeated run of at least ``min_chars`` characters is covered by spans that
    just reach that length, from either end; a span of n lines is named by n and the
    ranks of the two stretches of 2^k lines, 2^k <= n < 2^(k+1), at its ends.
    """
    scratch = Scratch(documents.sparkSession, "lines")
    table = scratch.store("lines", _line_table(documents, min_chars))
    ranks = _ranked(table, ["h1", "h2"], scratch, "ranks0")
    repeated = scratch.store("repeated", table.join(ranks, ["h1", "h2"]).drop("h1", "h2"))
    scratch.drop("lines")
    spans = scratch.store("spans", repeated.filter("ahead is not null").select(
        "doc_id", "doc", F.col("at").alias("start"), F.col("ahead").alias("n")).union(
        repeated.filter("back is not null").select(
            "doc_id", "doc", F.expr("at - back + 1").alias("start"), F.col("back").alias("n"))).distinct())

    places = repeated.select("doc", "at", "rank")
    named, size = [], 1
    while True:
        first = places.select("doc", F.col("at").alias("start"), F.col("rank").alias("head"))
        last = places.select("doc", F.col("at").alias("_last"), F.col("rank").alias("tail"))
        named.append(spans.filter(F.col("n").between(size, 2 * size - 1)).join(first, ["doc", "start"])
                     .withColumn("_last", F.expr(f"start + n - {size}")).join(last, ["doc", "_last"]).drop("_last"))
        longer = spans.filter(F.col("n") >= 2 * size).join(first, ["doc", "start"], "left_semi")
        if longer.isEmpty():
            break
        second = places.select("doc", (F.col("at") - size).alias("at"), F.col("rank").alias("next"))
        pairs = scratch.store(f"pairs{size}", places.withColumnRenamed("rank", "head").join(second, ["doc", "at"]))
        ranks = _ranked(pairs, ["head", "next"], scratch, f"ranks{size * 2}")
        places = scratch.store(f"places{size * 2}",
                               pairs.join(ranks, ["head", "next"]).select("doc", "at", "rank"))
        size *= 2
    spans = named[0]
    for more in named[1:]:
        spans = spans.union(more)
    spans = scratch.store("named", spans)

    name = ["n", "head", "tail"]
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "doc", "start")
    # Stored, so that the join can split a run that very many documents share.
    earliest = scratch.store("earliest", spans.groupBy(*name).agg(
        F.min(order).alias("_first"), F.count("*").alias("_n")).filter("_n > 1"))
    later = spans.join(earliest, name).filter(order != F.col("_first"))
    gone = later.select("doc", F.explode(F.sequence(F.col("start"), F.expr("start + n - 1"))).alias("at")).distinct()
    return gone.join(repeated.select("doc", "at", "line"), ["doc", "at"]) \
        .groupBy("doc").agg(F.array_sort(F.collect_list("line")).alias("gone"))


def delete_repeated_lines(documents: DataFrame, min_chars: int = 200) -> DataFrame:
    """``documents`` without the lines of runs that stand earlier; adds ``removed_lines``.

    A run is one or more whole lines, blank ones between them ignored, with at least
    ``min_chars`` characters together.  Earlier means in a document with a smaller
    ``doc_id`` (null last), or further up in the same one; the earliest copy stays.
    A document whose every line is deleted keeps an empty text.  Null and empty texts
    stay as they are.  Rows that are equal in ``doc_id`` and ``text`` count as one
    document, so they are treated alike.  An input column ``removed_lines`` is replaced.
    """
    columns = [c for c in documents.columns if c != "removed_lines"]
    gone = repeated_lines(documents.select("doc_id", "text"), min_chars)
    lines = F.split("text", "\n")
    # The stretches between deleted lines, so that long texts take one pass.
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("gone")), lambda i: F.slice(
        "_lines", F.coalesce(F.get("gone", i - 1), F.lit(-1)) + 2,
        F.coalesce(F.get("gone", i), F.size("_lines")) - F.coalesce(F.get("gone", i - 1), F.lit(-1)) - 1)))
    return documents.select(*[f"`{c}`" for c in columns], F.xxhash64("doc_id", "text").alias("doc")) \
        .join(gone, "doc", "left").withColumn("_lines", F.when(F.col("gone").isNotNull(), lines)) \
        .withColumn("text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))) \
        .select(*[f"`{c}`" for c in columns],
                F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("removed_lines"))
