"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter sequences, most frequent
first.  A text gets a profile of its own, and each of its sequences counts how
many places it lies away from its place in a language's profile; a sequence that
the profile lacks counts as far away as possible.  The language with the smallest
sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: The answer for a text without a letter.
UNDETERMINED = "und"
#: Sequences in a profile.
PROFILE_SIZE = 300
#: Bits that hold one character of a sequence; three fit in a 64-bit number.
_BITS = 21


#: Stands for whatever lies between words; no letter has this number.
_GAP = 1


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else the gap."""
    return np.fromiter((i if chr(i).isalpha() else _GAP for i in range(0x110000)), np.int64, 0x110000)


def sequence_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The sequences of one to three characters of a whole text, as sorted numbers, and their counts.

    Letters are lower-cased; a gap counts as one character at either end of a word.
    """
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    marks = _letters()[points]
    marks = marks[(marks != _GAP) | np.concatenate(([True], marks[:-1] != _GAP))]
    pairs = (marks[:-1] << _BITS) | marks[1:]
    triples = (pairs[:-1] << _BITS) | marks[2:]
    found = np.concatenate((marks[marks != _GAP], pairs, triples[marks[1:-1] != _GAP]))
    if len(marks) < 3:
        found = found[:0]
    found.sort()
    first = np.flatnonzero(np.concatenate((found[:1] == found[:1], found[1:] != found[:-1])))
    return found[first], np.diff(np.append(first, len(found)))


@dataclass(frozen=True)
class Profiles:
    """The profiles of all languages: their sequences in order, and each one's place in each language."""

    languages: tuple[str, ...]
    sequences: np.ndarray
    places: np.ndarray  # one row for each language; PROFILE_SIZE where it lacks a sequence

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 to 1."""
        found, counts = sequence_counts(text)
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0
        found = found[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
        at = np.minimum(np.searchsorted(self.sequences, found), len(self.sequences) - 1)
        places = np.where(self.sequences[at] == found, self.places[:, at], PROFILE_SIZE)
        moved = np.where(places < PROFILE_SIZE, np.abs(places - np.arange(len(found))), PROFILE_SIZE).sum(axis=1)
        best = int(moved.argmin())
        return self.languages[best], float(1 - moved[best] / (PROFILE_SIZE * len(found)))


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            found, counts = zip(*map(sequence_counts, texts), strict=True)
            kinds, which = np.unique(np.concatenate(found), return_inverse=True)
            total = np.bincount(which, np.concatenate(counts), len(kinds)).astype(np.int64)
            yield pd.DataFrame({"lang": lang, "sequence": kinds, "n": total})


def learn_profiles(labelled: DataFrame, texts_per_language: int = 5000) -> Profiles:
    """Profiles from ``labelled`` (``text``, ``lang``), whole texts.

    Rows without a text or a language are left out, and copies of a text count once.
    About ``texts_per_language`` different texts of each language are read, chosen by a
    hash of the text; all, if there are fewer.  The result holds ``PROFILE_SIZE`` sequences for each language.
    """
    labelled = labelled.select("lang", "text").dropna()
    share = labelled.groupBy("lang").agg(
        (F.lit(texts_per_language) / F.count_distinct(F.xxhash64("text"))).alias("_share"))
    # One row for each language, far less than the profiles that are returned.
    sample = labelled.join(F.broadcast(share), "lang") \
        .filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("_share") * 1_000_000) \
        .select("lang", "text").distinct()
    counts = sample.mapInPandas(_count_batches, "lang string, sequence long, n long") \
        .groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    order = W.partitionBy("lang").orderBy(F.desc("n"), "sequence")
    rows = counts.withColumn("place", F.row_number().over(order) - 1).filter(F.col("place") < PROFILE_SIZE) \
        .select("lang", "sequence", "place").toPandas()
    languages = tuple(sorted(rows["lang"].unique()))
    sequences = np.unique(rows["sequence"].to_numpy(np.int64))
    places = np.full((len(languages), len(sequences)), PROFILE_SIZE, np.int64)
    places[rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64),
           np.searchsorted(sequences, rows["sequence"].to_numpy(np.int64))] = rows["place"]
    return Profiles(languages, sequences, places)


def identify_language(text: Column, profiles: Profiles) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    ``und`` and 0 for a null text, a text without a letter, or empty profiles.
    """

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.identify(t) for t in texts], columns=["lang", "score"])

    # Not to be run again for a filter on its result.
    return identify.asNondeterministic()(text)
