"""Exact encoding and decoding with sentence-piece vocabularies of the merging kind.

Merging joins the best-scored pair of neighbours until none is left.  The result has a
property that allows a direct search: a sequence of pieces is the result exactly if each
piece and its successor would stay apart when merged by themselves.  So a text is read
from left to right, taking the longest piece that stays apart from the one before it, and
going back where none does.  Positions that led nowhere are marked and never tried again.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections import Counter
from functools import cache, lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tiktoken import Encoding

from martkit.llm.distinct import cut, encode_parts, in_blocks, joined, places

#: How the vocabulary writes a space.
_SPACE = "▁"
#: Bytes of texts whose words are told apart at once, about.
_BLOCK_BYTES = 16 * 2**20
#: A byte that no text has.
_CUT = b"\xff"

codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceEncoder:
    """Encodes and decodes texts as the vocabulary's own library does, without sampling.

    Needs a vocabulary with byte pieces, without user-defined pieces, in which no piece
    has a space behind another character, so that runs between spaces are independent.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self._library = library = SentencePieceProcessor(model_file=model_file)
        self.begin, self.end = library.bos_id(), library.eos_id()
        self._texts: dict[int, str] = {}
        self._byte_ids: dict[int, int] = {}
        self._output = [b""] * library.get_piece_size()
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self._byte_ids[int(piece[1:-1], 16)] = i
                self._output[i] = bytes([int(piece[1:-1], 16)])
            elif library.is_unknown(i):
                self._output[i] = library.decode([i]).encode()
            elif not library.is_control(i):
                self._texts[i] = piece
                self._output[i] = piece.replace(_SPACE, " ").encode()
        self._id_of = {piece: i for i, piece in self._texts.items()}
        # Equal scores are told apart by position only.
        self._rank = {piece: -library.get_score(i) for piece, i in self._id_of.items()}
        letters = set("".join(self._rank))
        if len(self._byte_ids) < 256 or not letters <= self._rank.keys() \
                or any(_SPACE in piece.lstrip(_SPACE) for piece in self._rank):
            raise ValueError("the vocabulary lacks byte or character pieces, or has pieces of several words")
        # Where no piece reaches across, merging works on both sides by itself.
        self._run = _SCRIPT_RUN if all(map(_SCRIPT_RUN.fullmatch, self._rank)) else _WORD_RUN
        self._apart = next((chr(c) for c in range(128) if chr(c) not in letters), "")
        if not self._apart:
            raise ValueError("the vocabulary has pieces for every ASCII character")
        self._prepare_merging(letters)
        self._parts: dict[str, tuple[str, str]] = {}
        self._find_parts()
        self._stay_apart = lru_cache(2**17)(self._compatible)
        self._written = [_bytes(i) for i in range(library.get_piece_size())]
        self._outputs = pa.array(self._output, pa.large_binary())

    def _prepare_merging(self, letters: set[str]) -> None:
        """Lets runs be merged from their bytes: first to characters, then to pieces in the order of their scores.

        Runs with characters that have no piece, or with pieces of equal score, are special.
        """
        count = Counter(self._rank[piece] for piece in self._rank if len(piece) > 1)
        equal = [piece for piece in self._rank if len(piece) > 1 and count[self._rank[piece]] > 1]
        self._special = re.compile("|".join([f"[^{re.escape(''.join(sorted(letters)))}]", *map(re.escape, equal)]))
        written = [letter.encode() for letter in sorted(letters)]
        longer = sorted((p for p in self._rank if len(p) > 1 and count[self._rank[p]] == 1), key=self._rank.__getitem__)
        starts = (letter[:size] for size in (2, 3) for letter in written if len(letter) > size)
        tokens = dict.fromkeys([*(bytes([b]) for b in range(256)), *starts, *written, *(p.encode() for p in longer)])
        id_of = {piece.encode(): i for piece, i in self._id_of.items()}
        self._merged_ids = np.array([id_of.get(token, 0) for token in tokens], "<u4")
        # The mark behind each run has no piece, so whatever is in front of it is merged as it would be alone.
        self._merger = Encoding("pieces", pat_str=f"[^{self._apart}]*{self._apart}", special_tokens={},
                                mergeable_ranks={token: i for i, token in enumerate(tokens)})

    def _find_parts(self) -> None:
        """The two pieces that each piece is merged from; pieces that merging never makes can't be matched."""
        self._matcher = ahocorasick.Automaton()
        for piece in sorted(self._rank, key=self._rank.__getitem__):
            if len(piece) > 1:
                splits = ((piece[:k], piece[k:]) for k in range(1, len(piece)))
                parts = next((p for p in splits if all(len(x) == 1 or x in self._parts for x in p)
                              and self._merges_last(*p, self._rank[piece])), None)
                if parts is None:
                    continue
                self._parts[piece] = parts
            self._matcher.add_word(piece, self._id_of[piece])
        self._matcher.make_automaton()
        made = {piece: i for piece, i in self._id_of.items() if len(piece) == 1 or piece in self._parts}
        self._id_of = made
        self._reach = max(map(len, made))
        self._size = {i: len(piece) for piece, i in made.items()}
        #: The next shorter piece that starts a piece.
        self._shorter = {i: next((made[piece[:k]] for k in range(len(piece) - 1, 0, -1) if piece[:k] in made), None)
                         for piece, i in made.items()}

    def _formed(self, piece: str) -> float:
        return self._rank[piece] if len(piece) > 1 else -inf

    def _merges_last(self, left: str, right: str, before: float) -> bool:
        """Whether merging the characters of both gives just these two, until the merges ranked ``before``.

        Goes back in time from the whole pieces: of the two parts that touch, the one
        formed later is taken apart again.  A merge across the border must come too late
        for every pair that touched.  Equal merges happen from left to right.
        """
        left_gone = right_gone = before
        while True:
            across = self._rank.get(left + right, inf)
            if across < left_gone and across <= right_gone:
                return False
            if len(left) == len(right) == 1:
                return True
            if self._formed(left) > self._formed(right):
                left_gone = self._formed(left)
                left = self._parts[left][1]
            else:
                right_gone = self._formed(right)
                right = self._parts[right][0]

    def _compatible(self, left: int, right: int) -> bool:
        return self._merges_last(self._texts[left], self._texts[right], inf)

    def _longest(self, run: str, at: int) -> int:
        """The longest piece that starts at a place; for a character without one, its inverted code point."""
        near = run[at:at + self._reach]
        size = self._matcher.longest_prefix(near)
        while size and (near := near[:size]) not in self._id_of:
            size -= 1
        return self._id_of[near] if size else ~ord(run[at])

    def _search(self, run: str, taken: list[int]) -> list[int]:
        """The pieces of a run, of which ``taken`` are the first that a search takes."""
        size_of, shorter, length = self._size, self._shorter, len(run)
        failed = bytearray(length // 8 + 1)
        at = sum(size_of[piece] if piece >= 0 else 1 for piece in taken)
        piece: int | None = self._longest(run, at)
        while True:
            if piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = taken.pop()
                at -= size_of[piece] if piece >= 0 else 1
            else:
                end = at + (size_of[piece] if piece >= 0 else 1)
                if not failed[end >> 3] >> (end & 7) & 1 and (
                        not taken or piece < 0 or taken[-1] < 0 or self._stay_apart(taken[-1], piece)):
                    taken.append(piece)
                    at = end
                    if at == length:
                        return taken
                    piece = self._longest(run, at)
                    continue
            piece = shorter[piece] if piece >= 0 else None

    def _are_special(self, runs: pa.Array) -> pa.Array:
        return pa.array((self._special.search(run) is not None for run in runs.to_pylist()), pa.bool_())

    def _merge(self, runs: pa.Array) -> pa.Array:
        """The ids of runs that aren't special, merged all at once."""
        tokens = self._merger.encode_to_numpy(joined(runs, self._apart))
        is_mark = tokens == ord(self._apart)
        # Without the marks between them, each run ends as many ids earlier as there were marks.
        ends = np.flatnonzero(is_mark)
        return cut(self._merged_ids[tokens[~is_mark]], ends - np.arange(len(ends)))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word: plain ones are merged, the runs of others searched."""
        special = self._are_special(words)
        runs = pa.array(map(self._run.findall, words.filter(special).to_pylist()), pa.list_(pa.string()))
        encoded = pa.concat_arrays([self._merge(words.filter(pc.invert(special))), encode_parts(runs, self._encode_runs)])
        return encoded.take(places(special))

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        special = self._are_special(runs)
        searched = pa.array(map(self._encode_searched, runs.filter(special).to_pylist()), pa.large_binary())
        return pa.concat_arrays([self._merge(runs.filter(pc.invert(special))), searched]).take(places(special))

    def _encode_searched(self, run: str) -> bytes:
        return b"".join([self._written[i] if i >= 0 else self._write_bytes(i) for i in self._search(run, [])])

    def _write_bytes(self, character: int) -> bytes:
        return array("I", [self._byte_ids[b] for b in chr(~character).encode()]).tobytes()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of whole texts, without those of begin and end, as unsigned little-endian 32-bit numbers."""
        space = _SPACE.encode()
        # Words start at the first of the spaces before them.
        written = (self._library.normalize(text or "").encode().replace(space, _CUT + space).replace(space + _CUT, space)
                   for text in texts.to_pylist())
        words = pc.split_pattern(pa.array(written, pa.binary()), _CUT)
        return encode_parts(words.cast(pa.list_(pa.string())), self._encode_words)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, with those of begin and end, as unsigned little-endian 32-bit numbers."""
        return self.enclose(self.encode_all(pa.array([text or ""]))[0].as_py())

    def enclose(self, ids: bytes) -> bytes:
        """``ids`` between those of begin and end."""
        return self._written[self.begin] + ids + self._written[self.end]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that aren't valid together become U+FFFD each."""
        numbers = np.frombuffer(ids, "<u4")
        written = self._outputs.take(pa.array(numbers)).buffers()[2]
        text = written.to_pybytes() if written else b""
        if text[:1] == b" " and next(i for i in map(int, numbers) if self._output[i]) in self._texts:
            text = text[1:]  # encoding puts a space before each text
        return text.decode("utf-8", "replace_each_byte")


#: Spaces and what follows them: up to the next space, or only letters or only other characters.
_WORD_RUN = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
_SCRIPT_RUN = re.compile(rf"{_SPACE}*(?:[^\W\d_]+|(?:[^\w{_SPACE}]|[\d_])+)|{_SPACE}+")


def _bytes(number: int) -> bytes:
    return array("I", [number]).tobytes()


@cache
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def piece_ids(text: Column, model_file: str) -> Column:
    """The ids of each whole text as binary little-endian 32-bit numbers; a null text counts as empty.

    The file must be readable on every executor.
    """
    return _pieces(text, model_file, decode=False)["ids"]


def pieces_and_text(text: Column, model_file: str) -> Column:
    """``ids`` as in ``piece_ids`` and ``decoded``, the text that they stand for."""
    return _pieces(text, model_file, decode=True)


def piece_text(ids: Column, model_file: str) -> Column:
    """The text of ids as ``piece_ids`` gives them; null for null."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        encoder = _encoder(model_file)
        return pa.array([encoder.decode(r.as_py()) if r.is_valid else None for r in rows], pa.string())

    return decode(ids)


def _pieces(text: Column, model_file: str, decode: bool) -> Column:
    kind = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    @F.arrow_udf(kind)
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model_file)
        blocks = [encoder.encode_all(block) for block in in_blocks(texts, _BLOCK_BYTES)]
        ids = pa.array((encoder.enclose(i.as_py()) for block in blocks for i in block), pa.binary())
        decoded = pa.array((encoder.decode(i.as_py()) if decode else None for i in ids), pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    # Not to be run again for each use of its result.
    return encode.asNondeterministic()(text)
