"""Digests of formatted chats against plain Python, and chats of very many turns."""

from __future__ import annotations

import hashlib
import random
import time

from tessera.llm.chats import chat_digests

SCHEMA = "conv_id long, turn int, role string, text string"


def _expected(rows):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    chats = {}
    for chat, turn, role, text in rows:
        chats.setdefault(chat, []).append((turn, role, text or ""))
    out = set()
    for chat, turns in chats.items():
        turns.sort()
        learned = "".join(t for _, role, t in turns if role == "assistant")
        out.add((chat, len(turns), digest("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(learned), digest(learned)))
    return out


def _found(spark, rows):
    return {tuple(r)[:5] for r in chat_digests(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_digests_match_plain_python(spark):
    # Made-up turns, many of which look like the template's own marks.
    draw = random.Random(5)
    parts = ["[INST]", "</s>", "<s>", "\\", "[AND]", "[TEXT]", "[/ROLE]", "ok", " ", "\n", "ñ😀", ""]
    rows = [(chat, turn, draw.choice(["user", "assistant", "assistant", "system", "tool"]), draw.choice([None, "".join(draw.choices(parts, k=6))]))
            for chat in range(60) for turn in range(draw.randint(1, 12))]
    assert _found(spark, rows) == _expected(rows)


def test_very_many_turns_are_quick(spark):
    rows = [(1, i, ("user", "assistant", "assistant")[i % 3], f"made-up turn {i}") for i in range(24_000)]
    _found(spark, rows[:10])
    start = time.time()
    assert _found(spark, rows) == _expected(rows)
    assert time.time() - start < 20
