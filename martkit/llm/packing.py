"""Packing tokenized texts into training sequences under several limits at once.

A sequence has room for so many tokens, so many segments and so many tokens that
bear loss.  An example is a vector of what it takes of each.  A sequence is filled
with the example whose demand best matches the room that is left, measured by their
dot product, until none fits; then the next one is opened.
"""

from __future__ import annotations

import json
import os
from array import array
from dataclasses import dataclass
from functools import cache, cached_property
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tiktoken import Encoding

from martkit.llm.common import Scratch
from martkit.llm.distinct import cut, encode_parts, in_blocks, joined, places

#: Words that are told apart at once, about, at 8 bytes each.
_KNOWN_WORDS = 1_000_000
#: Lower-case Latin letters, perhaps with punctuation behind them: one or two runs.
_LETTERS, _PUNCTUATION = "a-zß-öø-ÿāăąćčďđēęěğīłńňōőœřśşšţťūůűźżž", r"\-.,;:!?*#$%&)"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
_BORDER = f"([{_LETTERS}])([{_PUNCTUATION}])"
#: Longer words are left to the tokenizer itself.
_LONGEST_PLAIN = 64
#: The bytes that byte-level BPE writes as other characters, since they aren't printable in Latin-1.
_HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_OF = {chr(b): b for b in range(256) if b not in _HIDDEN_BYTES} | {chr(256 + i): b for i, b in enumerate(_HIDDEN_BYTES)}
#: Examples that are packed together, on average.
_BLOCK_SIZE = 2048


def _merger(model: dict) -> tuple[Encoding, np.ndarray, np.ndarray]:
    """What merges runs that have a space behind each, the ids of its tokens, and which of them end a run.

    The space stands for the mark of the end, so it is merged with the last byte before anything else.
    """
    mark, vocabulary = model["end_of_word_suffix"], model["vocab"]
    letters = {letter: bytes([byte]) for letter, byte in _BYTE_OF.items()}
    tokens = [*letters, *(letter + mark for letter in letters if letter + mark in vocabulary), *map("".join, model["merges"])]
    ranks = {b"".join(map(letters.__getitem__, token.removesuffix(mark))) + b" " * token.endswith(mark): i
             for i, token in enumerate(tokens)}
    return Encoding("runs", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}), \
        np.array([vocabulary.get(token, 0) for token in tokens], "<u4"), np.array([t.endswith(mark) for t in tokens])


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins words.

    Needs byte-level BPE whose tokens mark the end of a word and are each what their own
    letters merge to, over lower-cased text that is cut into runs of letters and of
    punctuation.  Each distinct word of many texts is encoded once.  Plain words are cut
    here and merged all at once; the marks tell them apart.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)

    @cached_property
    def _merging(self) -> tuple[Encoding, np.ndarray, np.ndarray]:
        return _merger(json.loads(self._tokenizer.to_str())["model"])

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        merger, ids, is_end = self._merging
        runs = pc.replace_substring_regex(words, _BORDER, r"\1 \2")
        last = np.cumsum(1 + pc.subtract(pc.binary_length(runs), pc.binary_length(words)).to_numpy())
        tokens = merger.encode_to_numpy(joined(runs, " "))
        return cut(ids[tokens], (np.flatnonzero(is_end[tokens]) + 1)[last - 1])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        written = pc.split_pattern(pa.array([normalize("NFC", joined(words, " ")).lower()]), " ").flatten()[:-1]
        plain = pc.and_(pc.match_substring_regex(written, _PLAIN_WORD), pc.less_equal(pc.binary_length(written), _LONGEST_PLAIN))
        other = pc.invert(plain)
        found = self._tokenizer.encode_batch_fast(words.filter(other).to_pylist(), add_special_tokens=False)
        encoded = pa.concat_arrays([self._encode_plain(written.filter(plain)),
                                    pa.array([array("I", f.ids).tobytes() for f in found], pa.large_binary())])
        return encoded.take(places(other))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of whole texts as unsigned little-endian 32-bit numbers; a null text counts as empty."""
        texts = pc.fill_null(texts, "")
        # Capitals A to Z don't matter, but in the vocabulary's own marks.
        written = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        return encode_parts(pc.ascii_split_whitespace(written), self._encode_words)

    def encode(self, text: str | None) -> bytes:
        """The ids of one text."""
        return self.encode_all(pa.array([(text or "").encode("utf-8", "replace").decode()]))[0].as_py()


@cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def token_ids(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """The ids of each whole text and ``end_id``, as binary little-endian 32-bit numbers.

    The tokenizer must drop white space and treat words one by one.  The file must
    be readable on every executor.  A null text counts as empty.
    """
    end = array("I", [end_id]).tobytes()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer_file)
        blocks = [encoder.encode_all(block) for block in in_blocks(texts, 8 * _KNOWN_WORDS)]
        return pa.array((ids.as_py() + end for block in blocks for ids in block), pa.binary())

    # Not to be run again for a filter on its result.
    return encode.asNondeterministic()(text)


def cut_into_pieces(encoded: DataFrame, max_tokens: int) -> DataFrame:
    """A row for each run of up to ``max_tokens`` ids of ``ids``, with ``start``, ``length`` and ``doc_tokens``.

    Other columns are repeated on every piece; ``ids`` becomes the piece's own.
    """
    size = (F.octet_length("ids") / 4).cast("long")
    sized = encoded.withColumn("doc_tokens", size)
    starts = F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(max_tokens).cast("long"))
    return sized.filter("doc_tokens > 0").withColumn("start", F.explode(starts)) \
        .withColumn("length", F.least(F.lit(max_tokens).cast("long"), F.col("doc_tokens") - F.col("start"))) \
        .withColumn("ids", F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))"))


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


def fill_sequences(tokens: np.ndarray, loss_tokens: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset there of each example.

    An example that is over a limit by itself gets a sequence of its own.
    """
    kinds, kind_of = np.unique(np.stack([tokens, np.ones_like(tokens), loss_tokens], axis=1),
                               axis=0, return_inverse=True)
    members = np.argsort(kind_of.ravel(), kind="stable")
    left = np.bincount(kind_of.ravel(), minlength=len(kinds))
    next_member = np.cumsum(left) - left
    limit = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)
    demand = kinds / limit
    scarce = (demand * left[:, None]).sum(axis=0) / len(tokens)
    sequence, offset = np.empty(len(tokens), np.int64), np.empty(len(tokens), np.int64)
    number, room, filled, placed = 0, limit.copy(), 0, 0
    while placed < len(tokens):
        fits = (left > 0) & (kinds <= room).all(axis=1)
        if not filled and not fits.any():
            fits = left > 0
        if not fits.any():
            number, room, filled = number + 1, limit.copy(), 0
            continue
        best = int(np.where(fits, demand @ (scarce * room / limit), -1.0).argmax())
        item = members[next_member[best]]
        sequence[item], offset[item] = number, filled
        next_member[best] += 1
        left[best] -= 1
        room = room - kinds[best]
        filled += int(kinds[best][0])
        placed += 1
    return sequence, offset


def pack(examples: DataFrame, limits: Limits) -> DataFrame:
    """``examples`` with ``sequence_id`` and ``offset``; columns of these names are replaced.

    Needs ``length`` and ``loss_tokens``.  Examples are dealt in turn to blocks of
    bounded size, and each block is packed by itself, so no key gathers in one task.
    Sequence ids are unique; offsets in a sequence have no gap and start at 0.
    """
    examples = examples.drop("sequence_id", "offset")
    examples = Scratch(examples.sparkSession, "packing").store("examples", examples)
    blocks = max(1, -(-examples.count() // _BLOCK_SIZE))

    def place(rows: pa.Table) -> pa.Table:
        block = rows["_block"][0].as_py()
        sequence, offset = fill_sequences(rows["length"].to_numpy(), rows["loss_tokens"].to_numpy(), limits)
        return rows.drop_columns("_block").append_column("sequence_id", pa.array(sequence + (block << 32))) \
            .append_column("offset", pa.array(offset))

    schema = T.StructType([*examples.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return examples.withColumn("_block", F.monotonically_increasing_id() % blocks) \
        .groupBy("_block").applyInArrow(place, schema)
