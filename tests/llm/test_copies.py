"""Repeated passages, exact and near copies, and near vectors against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np

from tessera.llm.exact_copies import Filter, drop_exact_copies, grouped_copies
from tessera.llm.near_copies import drop_near_copies, near_copies
from tessera.llm.near_vectors import near_vectors
from tessera.llm.repeats import remove_repeats

DOC = "doc_id long, text string, key string"


def _texts(seed, vocabulary=60):
    """Invented texts with shared passages, edited copies, runs and odd rows."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)]
    base = [[draw.choice(words) for _ in range(draw.randint(1, 120))] for _ in range(25)]
    edited = [[w if draw.random() > 0.03 else "new" for w in b] for b in base[:10]]
    texts = [" ".join(b) for b in base + edited] + ["a b " * 50, "x " * 80, "", None, " \t\n", "one", base[0] and " ".join(base[0])]
    rows = [(i, t, "k") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, " ".join(base[1]), None)]


def _groups(n, links):
    parent = list(range(n))

    def top(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in links:
        parent[top(a)] = top(b)
    return [top(a) for a in range(n)]


def test_repeated_windows_match_brute_force(spark):
    for window in (3, 12, 35):
        rows = _texts(window)
        cut = [(t or "").split() for _, t, _ in rows]
        seen = Counter(tuple(w[k:k + window]) for w in cut for k in range(len(w) - window + 1))
        want = Counter()
        for (doc, _, _), words in zip(rows, cut):
            gone = {j for k in range(len(words) - window + 1) if seen[tuple(words[k:k + window])] > 1 for j in range(k, k + window)}
            want[doc, " ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone)] += 1
        got = remove_repeats(spark.createDataFrame(rows, DOC), window=window)
        assert got.columns == ["doc_id", "text", "key", "n_words", "n_removed"]
        assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect()) == want


def test_near_copies_match_brute_force(spark):
    rows = _texts(5)
    sets = []
    for _, text, _ in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    of = _groups(len(rows), links)
    least = {g: min((r[0] for r, h in zip(rows, of) if h == g and r[0] is not None), default=None) for g in of}
    docs = spark.createDataFrame(rows, DOC)
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_copies(docs).collect())
    assert got == Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, of))
    left = drop_near_copies(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(least.values())


def test_exact_copies_keep_the_largest_id(spark):
    rows = _texts(9)
    docs = spark.createDataFrame(rows, DOC)
    same = {}
    for doc, text, _ in rows:
        same.setdefault(text or "", []).append(doc)
    want = Counter((doc, max((i for i in same[text or ""] if i is not None), default=None), len(same[text or ""]),
                    hashlib.sha256((text or "").encode()).hexdigest()) for doc, text, _ in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in grouped_copies(docs).collect()) == want
    left = drop_exact_copies(docs).collect()
    assert Counter(r.text or "" for r in left) == Counter(list(same))


def test_filter_holds_its_keys_and_few_others():
    draw = np.random.default_rng(1)
    for n in (1, 2, 50, 3000):
        keys = draw.integers(0, 2**63, n).astype(np.uint64)
        made = Filter.of(keys)
        assert made.holds(keys).all()
        assert made.holds(draw.integers(0, 2**63, 20_000).astype(np.uint64)).mean() < 0.01


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((30, 16))
    vectors = np.concatenate([base, base[:12] + 0.02 * draw.standard_normal((12, 16)), base[:3]])
    rows = [(i, [float(x) for x in v], int(i % 3 == 5)) for i, v in enumerate(vectors)]
    rows += [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, rows[0][1], None), (104, [None] * 16, 0), (105, [1.0], 0)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    of = _groups(len(vectors), [(int(a), int(b)) for a, b in np.argwhere(near)])
    want = {i: (int(near[i].sum()) - 1, of.index(of[i])) for i in range(len(vectors))} | {i: (0, i) for i in range(100, 106)}
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and len(got) == len(rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOC)
    assert remove_repeats(docs).isEmpty() and near_copies(docs).isEmpty() and grouped_copies(docs).isEmpty()
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).isEmpty()
