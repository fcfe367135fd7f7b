"""Searches against scores worked out in plain Python over small made-up articles."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random
import re

import numpy as np
import pytest
from tessera.plans import text as plan

WORDS = ["servidor", "consulta", "datos", "tabla", "de", "la", "el", "error", "valor", "red"]
DOC = "doc_id string, title string, content string, date date, title_embedding array<float>"


def _articles(seed=5, n=60):
    draw = random.Random(seed)
    day = dt.date(2024, 1, 1)
    rows = [(f"d{i:02d}", " ".join(draw.choices(WORDS, k=draw.randint(0, 4))), " ".join(draw.choices(WORDS, k=draw.randint(0, 30))),
             draw.choice([None, *[day + dt.timedelta(days=k) for k in range(9)]]),
             draw.choice([None, [0.0] * 3, *[[draw.gauss(0, 1) for _ in range(3)] for _ in range(8)]])) for i in range(n)]
    return rows + [("stop", "de la", "de", day, None)]


def _unit(v):
    v = np.array([np.float32(x) for x in v], np.float64)
    return v / np.linalg.norm(v)


def _within(date, low, high):
    return (low is None or (date is not None and date >= low)) and (high is None or (date is not None and date <= high))


QUERIES = [(1, "servidor datos datos", [1.0, 0.0, 0.2], None, None), (2, "TABLA", None, dt.date(2024, 1, 3), None),
           (3, "nada", [0.0, -1.0, 0.5], dt.date(2024, 1, 2), dt.date(2024, 1, 6)), (4, "consulta", [0.0, 0.0, 0.0], None, dt.date(2024, 1, 4)),
           (5, "de la", None, None, None)]


def _queries(spark, wanted=None):
    rows = [(*q, (wanted or {}).get(q[0])) for q in QUERIES]
    return spark.createDataFrame(rows, "query_id long, text string, vector array<float>, date_from date, date_to date, wanted string")


def test_search_jobs_share_one_stored_index(spark, odd):
    first = plan.index(spark, odd).postings.inputFiles()
    found = plan.hybrid_search(spark, odd)
    assert found.columns == ["query_id", "rank", "doc_id", "lexical", "vector", "score"] and not found.isEmpty()
    compared = plan.search_mode_comparison(spark, odd)
    urls = {r.query_id: r.wanted_url for r in spark.read.parquet(f"{odd}/search_queries.parquet").where("wanted_url is not null").collect()}
    assert {r.query_id: r.doc_id for r in compared.collect()} == {q: hashlib.md5(u.encode()).hexdigest() for q, u in urls.items()}
    assert plan.index(spark, odd).postings.inputFiles() == first
