"""Likelihood of texts against sums over all spellings, on texts made up for the tests."""

import os
import random
import re
from collections import Counter
from math import exp, isclose, log, log10

import pyarrow as pa
import pytest
from comarca.llm import hashing, subword_lattice
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_weights(path):
    """Weight of every piece by its rank, read from the model anew."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [(model.is_byte(i), -model.get_score(i), i, model.id_to_piece(i)) for i in range(3, model.get_piece_size())]
    names = [row for row in sorted(names) if "▁" not in row[3][1:]]
    whole = sum(1 / rank for rank in range(1, len(names) + 1))
    weights = Counter()
    for rank, (byte, _, _, name) in enumerate(names, 1):
        weights[bytes([int(name[3:5], 16)]) if byte else name.encode()] += 1 / rank / whole
    assert isclose(sum(weights.values()), 1)
    return weights


def spelled(word, weights):
    """Sum over all ways to cut a word, its start mark included, by trying each cut."""
    mark = "▁".encode()
    data = mark + word.encode()
    later = lambda piece: 0.0 if piece.startswith(mark) else weights[piece]
    reached = [0.0] * (len(data) + 1)
    reached[3] = weights["▁".encode()]
    for end in range(4, len(data) + 1):
        reached[end] = weights[data[:end]] + sum(reached[at] * later(data[at:end]) for at in range(3, end))
    return reached[-1]


def test_spellings_add_up_all_cuts(vocabulary_path):
    weights, vocabulary = piece_weights(vocabulary_path), subword_lattice.read_vocabulary(vocabulary_path)
    words = ["the", "international", "río", "日本語", "x", "qzx", "", "a▁b", "über" * 9]
    got = subword_lattice.spellings(next(hashing.blocks(pa.array(words))), vocabulary)
    for word, value in zip(words, got, strict=True):
        assert isclose(exp(value), spelled(word, weights), rel_tol=1e-9)


def test_likelihood_of_every_document(spark, vocabulary_path):
    draw = random.Random(2)
    words = ["the", "Tree", "of", "río", "日本", "grows,"] + ["".join(draw.choice("abcde") for _ in range(5)) for _ in range(60)]
    texts = [" ".join(draw.choice(words[: draw.choice([6, 66])]) for _ in range(draw.randint(0, 60))) for _ in range(80)]
    texts += [None, "", " \n", texts[3], "the " * 20_000 + "rare"]
    rows = [(None if i == 7 else i, text, i % 5 == 1, "x") for i, text in enumerate(texts)] + [(3, texts[3], False, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, held boolean, hash string")
    got = subword_lattice.likelihood(table, vocabulary_path, ~F.col("held")).collect()

    split = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    seen = Counter(word for _, text, held, _ in rows if not held for word in split(text))
    ends = sum(not held for _, _, held, _ in rows)
    total, kinds = sum(seen.values()) + ends, len(seen) + 1
    once, twice = (sum(n == k for n in seen.values()) for k in (1, 2))
    off = once / (once + 2 * twice) if once else 0.5
    weights = piece_weights(vocabulary_path)
    base = lambda n: log10((n + 0.5) / (total + 0.5 * (kinds + 1)))
    own = {w: log10((max(seen[w] - off, 0) + (off * len(seen) + 1) * spelled(w, weights)) / (total + 2)) for _, t, _, _ in rows for w in split(t)}
    want = []
    for doc_id, text, held, _ in rows:
        found = split(text)
        known = sum(seen[w] > 0 for w in found) + 1
        want.append((doc_id, held, len(found) + 1, known, total, sum(base(seen[w]) for w in found) + base(ends), sum(own[w] for w in found) + log10((ends + 1) / (total + 2))))
    order = lambda row: (row[0] is None, row[0], row[2])
    for a, b in zip(sorted(map(tuple, got), key=order), sorted(want, key=order), strict=True):
        assert a[:5] == b[:5]
        assert isclose(a[5], b[5], rel_tol=1e-9) and isclose(a[6], b[6], rel_tol=1e-9)


def test_odd_tables(spark, vocabulary_path):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    untrained = {row.doc_id: row for row in subword_lattice.likelihood(table, vocabulary_path, F.lit(None).cast("boolean")).collect()}
    assert untrained[2].base_score == 0 and isclose(untrained[2].score, log(0.5, 10)) and untrained[1].n_known == 0
    assert subword_lattice.likelihood(table.limit(0), vocabulary_path, F.lit(True)).count() == 0
