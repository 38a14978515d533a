"""Short license notices in texts, found even where a few characters differ."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases that count wherever their words stand consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices that count with a few edits as well, in small letters and single blanks, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under a creative commons attribution": "cc-by",
    "this work is dedicated to the public domain": "public-domain",
}
#: Words that tell one license from another. A notice has to have its own as they are; edits may fall elsewhere.
TELLING = frozenset("apache version 2 0 mit bsd mozilla gnu lesser general creative commons attribution domain".split())
#: One edit (a character changed, added or left out) for so many characters of a notice.
CHARACTERS_PER_ERROR = 12

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 0x80 or chr(b).isdigit() or 97 <= b <= 122 else 32 for b in range(256)
)
_FOUND = pa.list_(
    pa.struct(
        [
            ("label", pa.string()),
            ("first_word", pa.int64()),
            ("last_word", pa.int64()),
            ("errors", pa.int32()),
            ("score", pa.float64()),
        ]
    )
)
SCHEMA = (
    "doc_id long, n_words long, "
    "notices array<struct<label: string, first_word: long, last_word: long, errors: int, score: double>>"
)


class Notice(NamedTuple):
    text: str
    label: str
    most_errors: int
    pattern: object
    telling: frozenset


class Seeds:
    """Exact pieces of notices: one more for each notice than it may have errors, so that one is always intact."""

    def __init__(self, notices: dict[str, str]):
        import ahocorasick
        import regex

        self.pieces = ahocorasick.Automaton()
        by_piece: dict[str, list[tuple[Notice, int]]] = {}
        for text, label in notices.items():
            errors = len(text) // CHARACTERS_PER_ERROR
            notice = Notice(text, label, errors, regex.compile(f"(?b)(?:{regex.escape(text)}){{e<={errors}}}"), TELLING & {*text.split()})
            cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                by_piece.setdefault(text[start:end], []).append((notice, end))
        for piece, owners in by_piece.items():
            self.pieces.add_word(piece, owners)
        self.pieces.make_automaton()

    def windows(self, text: str) -> Iterator[tuple[Notice, int, int]]:
        """Stretches of the text that may hold a notice; those of one notice that overlap are joined."""
        spans: dict[str, list] = {}
        for last, owners in self.pieces.iter(text):
            for notice, end in owners:
                start = max(0, last + 1 - end - notice.most_errors)
                stop = last + 1 + len(notice.text) - end + notice.most_errors
                own = spans.setdefault(notice.text, [])
                if own and start <= own[-1][2]:
                    own[-1] = (notice, min(own[-1][1], start), max(own[-1][2], stop))
                else:
                    own.append((notice, start, stop))
        for own in spans.values():
            yield from own


def places_of_blanks(characters: np.ndarray) -> Callable[[int], int]:
    """Tells how many blanks stand before a place, without counting them anew."""
    blanks = np.flatnonzero(characters == 32)
    return lambda at: int(np.searchsorted(blanks, at))


def find(text: str | None, seeds: Seeds) -> tuple[int, list[dict]]:
    """The number of words, and the phrases and notices of a text with the words they span."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    word_at = places_of_blanks(np.frombuffer(line, np.uint8))
    found = []
    for phrase, label in PHRASES.items():
        sought = f" {phrase} ".encode()
        at = line.find(sought)
        while at >= 0:
            first = word_at(at)
            found.append(dict(label=label, first_word=first, last_word=first + phrase.count(" "), errors=None, score=1.0))
            at = line.find(sought, at + 1)
    plain = line.decode("utf-8", "replace")
    windows = list(seeds.windows(plain))
    if windows:
        word_at = places_of_blanks(np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), np.uint32))
    for notice, start, stop in windows:
        for match in notice.pattern.finditer(plain, start, stop):
            first = word_at(match.start() + (plain[match.start()] == " ")) - 1
            last = word_at(match.end() - (plain[match.end() - 1] == " ")) - 1
            if not notice.telling <= {word.decode("utf-8", "replace") for word in words[first : last + 1]}:
                continue
            errors = sum(match.fuzzy_counts)
            score = 1 - errors / len(notice.text)
            found.append(dict(label=notice.label, first_word=first, last_word=last, errors=errors, score=score))
    return len(words), found


def scan(docs: DataFrame) -> DataFrame:
    """License phrases and notices in every whole text: ``doc_id``, ``n_words`` and ``notices``.

    Words are runs of digits, letters and characters beyond ASCII, in small
    letters. ``PHRASES`` count wherever they stand, with null ``errors``.
    ``NOTICES`` may have one edit per twelve characters: cut into one piece more
    than that, at least one piece is found as it is, and the ``regex`` library
    matches the whole notice around it. Words in ``TELLING`` must stand as they
    are, or one license would pass for another. Each has the first and last word it
    spans and a score from 0 to 1, its share of unedited characters.

    Null and empty texts have no words and no notices. Repeated rows come back
    as often as they occur, an empty table stays empty, and other columns are
    ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = Seeds(NOTICES)
        for batch in batches:
            found = [find(text.as_py(), seeds) for text in batch.column(1)]
            words, notices = zip(*found, strict=True) if found else ((), ())
            arrays = [batch.column(0), pa.array(words, pa.int64()), pa.array(notices, _FOUND)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "notices"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
