"""Vector codes against a search of every entry with Python's integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from tessera.llm.vector_codes import Walk, compress, distances

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def _expected(rows, parts, entries, rounds):
    kept = [(i, [math.floor(4096 * float(np.float32(x))) for x in v], g) for i, v, g in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[1]))
    width = len(kept[0][1]) // parts
    cut = [[v[k * width:(k + 1) * width] for k in range(parts)] for _, v, _ in kept]
    books = [[cut[e][k] for e in range(min(entries, len(cut)))] for k in range(parts)]

    def assigned(k):
        far = [[sum((a - b) ** 2 for a, b in zip(c[k], entry)) for entry in books[k]] for c in cut]
        return [(min(range(len(f)), key=lambda e: (f[e], e)), min(f)) for f in far]

    for _ in range(rounds):
        for k in range(parts):
            of = assigned(k)
            for e in range(len(books[k])):
                mine = [c[k] for c, (entry, _) in zip(cut, of) if entry == e]
                if mine:
                    books[k][e] = [sum(x) // len(mine) for x in zip(*mine)]
    final = [assigned(k) for k in range(parts)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    errors = [sum(final[k][n][1] for k in range(parts)) for n in range(len(kept))]
    return sorted((i, "".join(f"{final[k][n][0]:02x}" for k in range(parts)), errors[n],
                   sum(e for e, (_, _, other) in zip(errors, kept) if other == g), digest) for n, (i, _, g) in enumerate(kept))


def test_codes_match_a_full_search(spark):
    draw = random.Random(4)
    rows = [(i, [draw.choice((draw.gauss(0, 1), 0.5, -0.25)) for _ in range(12)], draw.choice((1, 2, None))) for i in range(90)]
    rows += [rows[3], rows[40], (200, None, 1), (201, [], 1), (202, [1.0] * 11 + [None], 1), (203, [math.nan] * 12, 1), (204, [math.inf] * 12, 2)]
    given = spark.createDataFrame([(*r, "x") for r in rows], VECTORS)
    got = sorted(map(tuple, compress(given, parts=4, entries=7, rounds=3).collect()))
    assert got == _expected(rows, 4, 7, 3)


def test_walk_prefers_the_first_of_equal_entries():
    draw = np.random.default_rng(2)
    entries = np.concatenate((draw.integers(-3, 4, (40, 2)), [[0, 0], [0, 0]]))
    points = draw.integers(-5, 6, (500, 2))
    entry, far = Walk(entries).nearest(points)
    all_far = distances(points[:, None], entries[None])
    assert (entry == all_far.argmin(axis=1)).all() and (far == all_far.min(axis=1)).all()


def test_fewer_vectors_than_entries_and_none(spark):
    rows = [(2, [1.0, 2.0], 1, "x"), (1, [0.0, -1.0], 1, "x"), (3, [1.0, 2.0, 3.0, 4.0], None, "x"), (4, [1e6, 0.0], None, "x")]
    got = sorted(map(tuple, compress(spark.createDataFrame(rows, VECTORS), parts=2).collect()))
    assert [r[:4] for r in got] == [(1, "0000", 0, 0), (2, "0101", 0, 0)]
    assert compress(spark.createDataFrame([], VECTORS)).isEmpty()
