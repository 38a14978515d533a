"""Source divergence against exact sums over all kept terms, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from comarca.llm import source_divergence

DOCS = "text string, lang string, source string, value int, term string"


def every_difference(rows, least, top):
    terms, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((text or "", lang or "", source or "") for text, lang, source in rows):
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", small)
        groups[lang].add(source)
        terms[lang, source].update(found)
        documents[lang].update(set(found))
    out = set()
    for lang, sources in groups.items():
        kept = [term for term, n in documents[lang].items() if n >= least]

        def shares(counts, kept=kept):
            size = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // size for t in kept}

        share = {s: shares(terms[lang, s]) for s in sources}
        whole = shares(sum((terms[lang, s] for s in sources), Counter()))
        away = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(-sum(away(share[s][t], share[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            own = [(-away(share[s][t], whole[t]), t.encode()) for t in kept if terms[lang, s][t] and share[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_divergence_is_exact(spark):
    draw = random.Random(11)
    words = [a + b for a in ("Tree", "über", "RÍO", "la", "日本", "x") for b in ("", "s", "É", "ing", "no")]
    some = lambda n: " ".join(draw.choice(words[: 1 + int(30 * draw.random() ** 2)]) + draw.choice(["", ",", " 12", "_"]) for _ in range(n))
    rows = [(some(draw.randint(0, 40)), draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", "dé", None, ""])) for _ in range(300)]
    rows += [rows[0]] * 3 + [(None, "en", "silent"), ("only here", "pt", "one"), ("", "pt", "two"), (some(30_000), "de", "long"), (None, None, None)]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], DOCS)
    got = source_divergence.divergence(table, top_terms=7).collect()
    want = every_difference(rows, 3, 7)
    assert len(got) == len(want)
    assert {(r["lang"], r["source"], r["part"], r["item"], r["value"], r["rank"]) for r in got} == want
    assert source_divergence.divergence(table.limit(0)).count() == 0
