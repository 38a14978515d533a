"""64-bit hashes of words, lines and phrases, computed on the UTF-8 bytes of many texts at once.

A block holds the texts of some rows back to back. One running sum over its
bytes gives the hash of any stretch in constant time, so the cost of a text
does not depend on how many words or lines are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A Python worker holds several 64-bit numbers for each byte of a block, and seldom gives memory back before it ends.
BLOCK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII characters that are neither digits nor small letters.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not (chr(b).isdigit() or "a" <= chr(b) <= "z") for b in range(256)])
SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Block(NamedTuple):
    """Texts ``first`` to ``first + len(bounds) - 2`` of a batch."""

    first: int
    bounds: np.ndarray
    data: np.ndarray


class Words(NamedTuple):
    """Words in order: the text each belongs to, where it starts and ends in the block, its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Whole texts in blocks of about ``size`` bytes; a longer text is a block of its own. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield Block(first, bounds[first : last + 1] - bounds[first], whole[bounds[first] : bounds[last]])
        first = last


def stretches(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts that ``data`` holds from each start to its end."""
    offsets = np.concatenate(([0], np.cumsum(end - start))).astype(np.int32)
    taken = data[np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


def flagged(block: Block, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[block.bounds[1:]] - total[block.bounds[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of a factor, as many as were ever needed."""

    def __init__(self, factor: np.uint64):
        self.factor, self.known = factor, np.ones(1, np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(max(n, 2 * len(self.known)), self.factor)
            steps[0] = 1
            self.known = np.cumprod(steps, dtype=np.uint64)
        return self.known[:n]


_powers, _inverses = _Powers(_BASE), _Powers(_INVERSE)


class Spans:
    """Hashes of any stretches of one sequence of codes."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(len(codes)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _inverses(len(self.sums))[start])


def byte_spans(data: np.ndarray) -> Spans:
    return Spans(_BYTE_CODES[data])


def words(block: Block, separators: np.ndarray = BLANKS, fold: np.ndarray | None = None) -> Words:
    """The words of a block: longest runs of bytes that are no separators, after ``fold`` (such as ``SMALL``)."""
    data = block.data if fold is None else fold[block.data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[block.bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    text = np.searchsorted(block.bounds, start, "right") - 1
    return Words(text, start, end, byte_spans(data)(start, end))


def phrases(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``width`` words within one text."""
    n = len(found.text) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = np.flatnonzero(found.text[:n] == found.text[width - 1 :])
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _BASE + found.hash[k : k + n]
    return start, mix(total[start])


def phrase_hash(*parts: str) -> int:
    """The hash that ``phrases`` gives to these consecutive words."""
    found = next(blocks(pa.array([" ".join(parts)])))
    return int(phrases(words(found), len(parts))[1][0])
