"""Encoding many texts at once, each distinct part of them only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def in_blocks(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """``texts`` in order, in blocks of about ``max_bytes``; no text is divided."""
    before = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    for start, end in pairwise([0, *np.flatnonzero(np.diff(before // max_bytes)) + 1, len(texts)]):
        yield texts[start:end]


def cut(codes: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``codes``, cut behind so many codes each."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * codes.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(codes)])


def places(last: pa.Array) -> pa.Array:
    """Where each item is once those for which ``last`` is true have been moved behind the others."""
    order = np.argsort(last.to_numpy(zero_copy_only=False), kind="stable")
    return pa.array(np.argsort(order))


def joined(parts: pa.Array, separator: str) -> str:
    """``parts`` as one text, with ``separator`` behind each."""
    whole = pa.LargeListArray.from_arrays(pa.array([0, len(parts)], pa.int64()), parts)
    return (pc.binary_join(whole, separator)[0].as_py() + separator) if len(parts) else ""


def encode_parts(texts: pa.ListArray, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """The bytes of each text's parts in a row; ``encode`` gives those of each distinct part as large binary."""
    parts = texts.flatten().dictionary_encode()
    found = encode(parts.dictionary).take(parts.indices)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy(), dtype=np.int64)])
    bounds = texts.offsets.to_numpy()
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [
        None, pa.py_buffer(ends[bounds - bounds[0]]), found.buffers()[2]])
