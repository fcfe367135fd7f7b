"""Distances between sources against sums over every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tessera.llm.source_divergence import divergences

DOCS = "text string, lang string, source string, term string, n int"


def _expected(rows, least, top):
    terms = [Counter(re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in text or ""))) for text, _, _ in rows]
    here, documents = defaultdict(Counter), defaultdict(Counter)
    for found, (_, lang, source) in zip(terms, rows):
        here[lang or "", source or ""].update(found)
        documents[lang or ""].update(found.keys())
    out = []
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]
        groups = {source: counts for (g, source), counts in here.items() if g == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        share = {source: shares(counts) for source, counts in groups.items()}
        for source, p in share.items():
            far = lambda q, t: (p[t] - q[t]) ** 2 // (p[t] + q[t])
            pairs = [(sum(far(q, t) for t in kept), other) for other, q in share.items() if other != source]
            typical = [(far(whole, t), t) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", typical)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, source, part, item, value, k) for k, (value, item) in enumerate(ranked, 1) if part == "pair" or k <= top]
    return sorted(out)


def test_divergences_match_sums_over_all_terms(spark):
    draw = random.Random(6)
    words = [f"{a}{b}" for a in "abcdefghijklmn" for b in ("", "x", "É", "é", "ß", "日", "yz")] + ["THE", "the", "a1b", "İ"]
    rows = [(" ".join(draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=draw.randint(0, 90))),
             draw.choice(("en", "en", "de", None)), draw.choice(("s1", "s2", "s3", "", None, "S"))) for _ in range(120)]
    rows += [(None, "en", "silent"), ("", "fr", "s1"), ("rare", "fr", "s2"), (None, None, None), rows[0]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    got = divergences(docs, least_documents=4, top=5)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _expected(rows, 4, 5)


def test_no_documents(spark):
    assert divergences(spark.createDataFrame([], DOCS)).isEmpty()
