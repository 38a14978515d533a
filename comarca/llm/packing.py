"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

COLUMNS = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, padded_to int"
TEXTS_AT_ONCE = 256

#: How byte-level vocabularies cut a text before merging bytes, and their one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def read_vocabulary(ranks: str):
    """The byte-level encoding whose tokens (in base 64) and ranks stand on the lines of a file."""
    import tiktoken

    with open(ranks, "rb") as lines:
        merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


class OpenWindows:
    """A fixed number of part-filled windows; pieces go where they leave the least room."""

    def __init__(self, length: int, windows: int, slack: int):
        self.length, self.slack = length, slack
        self.pieces: list[list[tuple]] = [[] for _ in range(windows)]
        self.room = np.full(windows, length)

    def _close(self, at: int) -> list[tuple]:
        full, self.pieces[at], self.room[at] = self.pieces[at], [], self.length
        return full

    def add(self, doc_id, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Place a document; yields every sequence that this completes."""
        total, at = len(ids), 0
        while total - at >= self.length:
            yield [(doc_id, at, ids[at : at + self.length], total)]
            at += self.length
        if at == total:
            return
        fits = np.where(self.room >= total - at, self.room, self.length + 1)
        best = int(fits.argmin())
        if fits[best] > self.length:
            best = int(self.room.argmin())
            if self.room[best] > self.slack:
                head = at + int(self.room[best])
                self.pieces[best].append((doc_id, at, ids[at:head], total))
                at = head
            yield self._close(best)
        self.pieces[best].append((doc_id, at, ids[at:], total))
        self.room[best] -= total - at
        if not self.room[best]:
            yield self._close(best)

    def merge(self) -> Iterator[list[tuple]]:
        """Join what the windows still hold, fullest first; the rest is cut at powers of two, which need no padding."""
        left = [piece for at in np.argsort(self.room, kind="stable") for piece in self._close(int(at))]
        tokens = sum(len(piece[2]) for piece in left)
        sizes = [self.length] * (tokens // self.length)
        sizes += [1 << bit for bit in reversed(range(self.length.bit_length())) if tokens % self.length >> bit & 1]
        for size in sizes:
            sequence = []
            while size:
                doc_id, start, ids, total = left.pop(0)
                sequence.append((doc_id, start, ids[:size], total))
                if len(ids) > size:
                    left.insert(0, (doc_id, start + size, ids[size:], total))
                size -= len(sequence[-1][2])
            yield sequence


def pack(
    docs: DataFrame, ranks: str, length: int = 2048, windows: int = 64, slack: int = 16, end_id: int = 1
) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    Each partition keeps ``windows`` open windows. A document goes into the one
    it fills best; where none has room, the fullest is completed with its head
    (or left as it is with ``slack`` tokens of room or fewer) and emitted. At
    the end of a partition the open windows are merged. Nothing is shuffled,
    and memory holds the open windows and one batch of texts.

    ``ranks`` is the path of a byte-level vocabulary (a token in base 64 and its
    rank on each line) that every executor can read. A null or empty text is the closing id alone; repeated
    rows are packed as often as they occur; a null ``doc_id`` stays null; an
    empty table gives no rows; other columns are ignored.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and ``padded_to``, the sequence's padded length.
    """

    def rows(sequences: Iterable[list[tuple]], number: int) -> tuple[pa.RecordBatch, int]:
        out: list[tuple] = []
        for sequence in sequences:
            offset = 0
            size = sum(len(piece[2]) for piece in sequence)
            padded = size if size & (size - 1) == 0 else length
            for doc_id, start, ids, total in sequence:
                out.append((doc_id, start, ids.tobytes(), total, number, offset, padded))
                offset += len(ids)
            number += 1
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
        columns = zip(*out, strict=True) if out else [[]] * len(kinds)
        names = [column.split()[0] for column in COLUMNS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names), number

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, open_windows = read_vocabulary(ranks), OpenWindows(length, windows, slack)

        def tokens(text: str) -> np.ndarray:
            return np.append(vocabulary.encode_to_numpy(text, allowed_special="all"), np.uint32(end_id)).astype("<u4")

        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                sequences = (
                    sequence
                    for doc_id, text in zip(*(column.to_pylist() for column in part.columns), strict=True)
                    for sequence in open_windows.add(doc_id, tokens(text or ""))
                )
                done, number = rows(sequences, number)
                yield done
        yield rows(open_windows.merge(), number)[0]

    return docs.select("doc_id", "text").mapInArrow(pack_partition, COLUMNS)
