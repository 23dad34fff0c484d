"""How the word use of sources differs within each language.

Words are counted by fixed-width digests, and only those travel between tasks.  A first
reading finds the digests that are in enough documents.  A second one counts just these by
source and keeps their words in a stored table.  There the smallest and the largest word of
a digest tell whether several words share it; such digests are split by word.  The text
comes back only for the words that are reported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martkit.llm.common import Scratch

#: Letters A to Z become lower case; other ASCII characters separate words.
_WORD_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Different words that a task counts before it passes them on.
_COUNTED_WORDS = 400_000
#: Bits, as a power of two, that mark frequent digests for the second reading: 8 MB at any size of the input.
#: Digests that share a bit are told apart later; more of them only cost time.
_MARK_BITS = 26


def _words(text: pa.Scalar) -> list[bytes]:
    return text.as_py().translate(_WORD_BYTES).split()


def _digests(lang: str, words: list[bytes], digest: Callable[[bytes], int]) -> tuple[np.ndarray, np.ndarray]:
    """Signed 64-bit digests of words, and others that depend on the language too."""
    plain = np.fromiter(map(digest, words), np.uint64, len(words))
    return plain.view(np.int64), (plain ^ np.uint64(xxh64_intdigest(lang.encode()))).view(np.int64)


def _count_documents(digest: Callable[[bytes], int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """In how many documents of a language each word is, in part."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, documents in counts.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array(_digests(lang, [*documents], digest)[1]), pa.array([*documents.values()], pa.int32())],
                    ["mark", "documents"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                counts.setdefault(lang, Counter()).update(set(_words(text)))
                if sum(map(len, counts.values())) > _COUNTED_WORDS:
                    yield from passed_on()
        yield from passed_on()

    return count


def _marks(texts: DataFrame, min_documents: int, digest: Callable[[bytes], int]) -> np.ndarray:
    """A bit for each word that is in enough documents of its language, perhaps with some others."""
    frequent = texts.select("lang", "text").mapInArrow(_count_documents(digest), "mark long, documents int") \
        .groupBy("mark").agg(F.sum("documents").alias("documents")).filter(F.col("documents") >= min_documents)
    place = F.col("mark").bitwiseAND(2**_MARK_BITS - 1)
    found = frequent.select((place / 64).cast("int").alias("slot"), F.expr("shiftleft(1L, cast(mark & 63 AS int))").alias("bit")) \
        .groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    marks = np.zeros(2**_MARK_BITS // 64, np.int64)
    marks[found["slot"].to_numpy()] = found["bits"].to_numpy()
    return marks


def _count_words(marks: np.ndarray, digest: Callable[[bytes], int], spell_all: bool = False
                 ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Occurrences and documents of marked words by ``lang`` and ``source``, in part; every group also gets a null digest.

    Of a word's rows in a language only one has its text, unless ``spell_all``.
    """
    def marked(lang: str, words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
        digests, places = _digests(lang, words, digest)
        kept = np.flatnonzero(marks[(places & (2**_MARK_BITS - 1)) >> 6] >> (places & 63) & 1)
        return [words[i] for i in kept], digests[kept]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def without_rare() -> int:
            for (lang, source), (occurrences, documents) in counts.items():
                words = marked(lang, [*occurrences])[0]
                counts[lang, source] = tuple(Counter({w: c[w] for w in words}) for c in (occurrences, documents))
            return sum(len(occurrences) for occurrences, _ in counts.values())

        def passed_on() -> Iterator[pa.RecordBatch]:
            spelled: dict[str, set[bytes]] = {}
            names = ["lang", "source", "digest", "term", "occurrences", "documents"]
            for (lang, source), (occurrences, documents) in counts.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang]), pa.array([source]), pa.array([None], pa.int64()), pa.array([None], pa.string()),
                    pa.array([0]), pa.array([0])], names)
                words, digests = marked(lang, [*occurrences])
                known = spelled.setdefault(lang, set())
                texts = words if spell_all else [None if word in known else word for word in words]
                known.update(words)
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(lang, len(words)), pa.repeat(source, len(words)), pa.array(digests),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    *(pa.array(np.fromiter(map(c.__getitem__, words), np.int64, len(words))) for c in (occurrences, documents))],
                    names)
            counts.clear()

        held = 0
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, strict=True):
                occurrences, documents = counts.setdefault((lang, source), (Counter(), Counter()))
                words = _words(text)
                held -= len(occurrences)
                occurrences.update(words)
                documents.update(set(words))
                held += len(occurrences)
                if held > _COUNTED_WORDS:
                    held = without_rare()
                    if held > _COUNTED_WORDS // 2:
                        yield from passed_on()
                        held = 0
        yield from passed_on()

    return count


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of absolute differences between all places of the lists ``shares``, for each ``lang``."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            shares = batch.column(1).filter(pa.array(langs == lang))
            table = shares.flatten().to_numpy().reshape(len(shares), -1)
            for place in range(table.shape[1]):
                apart = np.abs(table - table[:, [place]]).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(apart)), pa.array([place] * len(apart), pa.int32()),
                     pa.array(range(len(apart)), pa.int32()), pa.array(apart, pa.int64())],
                    ["lang", "place", "other", "value"])


def compare_sources(documents: DataFrame, min_documents: int = 30, top_terms: int = 50,
                    digest: Callable[[bytes], int] = xxh64_intdigest) -> DataFrame:
    """Which sources of a language differ most, and by which terms, for ``lang``, ``source`` and ``text``.

    Terms are runs of letters A to Z, in lower case, and of characters beyond ASCII.  A language keeps those in at
    least ``min_documents`` of its documents.  A term's share in a source is smoothed by 5 occurrences and counted in
    billionths.  Part ``pair`` has a row for every two sources of a language, with the sum of the differences of all
    shares; part ``term`` has, for each source, the ``top_terms`` terms whose share exceeds that in the language most.
    ``rank`` goes from the largest ``value`` down, then by ``item``.  Null values count as empty; a language without
    kept terms has pairs of value 0.

    ``digest`` maps the UTF-8 bytes of a term to a number of 64 bits; terms that share one are told apart.
    """
    scratch = Scratch(documents.sparkSession, "divergence")
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    marks = _marks(texts, min_documents, digest)
    schema = "lang string, source string, digest long, term string, occurrences long, documents long"
    # Next to texts of its own source, a word is counted in few tasks; the random number divides large sources.
    gathered = texts.repartitionByRange("lang", "source", F.rand(0))
    parts = scratch.store("parts", gathered.mapInArrow(_count_words(marks, digest), schema))
    words = parts.filter("digest IS NOT NULL")
    spelled = words.filter("term IS NOT NULL").select("lang", "digest", "term").distinct().groupBy("lang", "digest").agg(F.min("term").alias("low"), F.max("term").alias("high"))
    spelled = scratch.store("spelled", spelled)
    # Stored, so that the planner sees how few there are and sends them to the counts.
    shared = scratch.store("shared", spelled.filter("low <> high").select("lang", "digest"))

    # ``split`` is the term itself where several have one digest, else null.
    key, totals = ["lang", "digest", "split"], [F.sum("occurrences").alias("count"), F.sum("documents").alias("documents")]
    by_digest = words.groupBy("lang", "digest", "source").agg(*totals).join(shared, ["lang", "digest"], "left_anti") \
        .withColumn("split", F.lit(None).cast("string"))
    counted = by_digest
    if not shared.isEmpty():  # hardly ever: then the texts are read once more
        by_term = texts.mapInArrow(_count_words(marks, digest, spell_all=True), schema) \
            .join(shared, ["lang", "digest"], "left_semi") \
            .groupBy("lang", "digest", "source", F.col("term").alias("split")).agg(*totals)
        counted = by_digest.unionByName(by_term)
    terms = counted.groupBy(*key).agg(
        F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("counts"),
        F.sum("count").alias("lang_count"), F.sum("documents").alias("documents")) \
        .filter(F.col("documents") >= min_documents).drop("documents")
    terms = scratch.store("terms", terms)

    kept = terms.select("lang", F.explode("counts").alias("source", "count")).groupBy("lang", "source") \
        .agg(F.sum("count").alias("total"))
    sources = parts.select("lang", "source").distinct().join(kept, ["lang", "source"], "left").fillna(0, ["total"]) \
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"),
                             F.sum("total").alias("lang_total")) \
        .join(terms.groupBy("lang").agg(F.count("*").alias("vocabulary")), "lang", "left")
    sources = scratch.store("sources", sources)

    # Whole billionths, exact at any size, for every source of the language, those without the term included.
    share = "1 + (1000000000BD * ({} + 5)) div (cast({} AS decimal(20,0)) + 5 * vocabulary)"
    shares = terms.join(sources, "lang").select(
        *key, F.expr(share.format("lang_count", "lang_total")).alias("lang_share"),
        F.expr("transform(sources, s -> coalesce(counts[s.source], 0L))").alias("counts"),
        F.expr(f"transform(sources, s -> {share.format('coalesce(counts[s.source], 0L)', 's.total')})").alias("shares"))
    shares = scratch.store("shares", shares)
    names = sources.select("lang", "sources.source")
    return _pairs(names, shares).unionByName(_terms(names, shares, spelled, top_terms))


def _pairs(names: DataFrame, shares: DataFrame) -> DataFrame:
    """The distance between all two sources of a language."""
    apart = shares.select("lang", "shares").mapInArrow(_distances, "lang string, place int, other int, value long") \
        .groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    named = names.select("lang", F.col("source").alias("others"), F.posexplode("source").alias("place", "source")) \
        .select("lang", "place", "source", F.posexplode("others").alias("other", "item")).filter("place <> other")
    pairs = named.join(apart, ["lang", "place", "other"], "left").fillna(0, ["value"])
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.expr(
        "cast(row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS int)").alias("rank"))


def _terms(names: DataFrame, shares: DataFrame, spelled: DataFrame, top_terms: int) -> DataFrame:
    """The terms that each source uses more than its language does."""
    more = shares.select("lang", "digest", "split", "lang_share",
                         F.posexplode(F.arrays_zip("counts", "shares")).alias("place", "own")) \
        .filter("own.counts > 0 AND own.shares > lang_share").withColumn("value", F.expr("own.shares - lang_share"))
    # Terms of equal value get the same rank here, so that their order by text can wait.
    near = more.withColumn("near", F.expr("rank() OVER (PARTITION BY lang, place ORDER BY value DESC)")) \
        .filter(F.col("near") <= top_terms)
    return near.join(spelled.select("lang", "digest", "low"), ["lang", "digest"]) \
        .join(names.select("lang", F.posexplode("source").alias("place", "source")), ["lang", "place"]) \
        .withColumn("item", F.coalesce("split", "low")) \
        .withColumn("rank", F.expr("cast(row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS int)")) \
        .filter(F.col("rank") <= top_terms).select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
