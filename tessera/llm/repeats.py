"""Removal of long passages that repeat anywhere in a corpus.

Each text is read as a sequence of words and compressed in rounds: two
neighbouring symbols become one named symbol when the first falls in the left
and the second in the right half of the current alphabet.  Names and halves
depend on content only, so equal passages are cut into the same symbols except
close to their ends.  Every window of ``window`` words holds at least one
symbol that no surrounding word can change; the longest of them is the
window's *anchor*, and neighbouring windows with one anchor form a *stretch*.
Runs of equal stretches (text that repeats itself word for word) are named and
kept as one.

Spark then works on stretches, a twentieth of the words, in three rounds:

1. anchors that occur once rule their windows out; where all stretches of an
   anchor are equal, all their windows repeat;
2. of the other anchors, stretches that occur twice repeat as a whole;
3. what is left (the ends of repeats) is decided window by window.

Counts are aggregated before they are shuffled and joined back by adaptive
joins, which split frequent keys; no group is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tessera.functions import fresh
from tessera.llm.hashing import Words, mix, slices, span_names
from tessera.llm.shared import row_key, staged, text_bytes
from tessera.sources import read_table

_U = np.uint64


def _rounds(window: int) -> int:
    """How many rounds leave a whole symbol in every window: each round may
    take one symbol, so at most 2**round words, off either end."""
    rounds = 0
    while 2 * (2 ** (rounds + 1) - 1) < window:
        rounds += 1
    return rounds


def anchors(names: np.ndarray, text: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor of each window of words: its symbol's number and its name.

    ``names`` are word names, ``text`` the number of each word's text and
    ``start`` the first words of the windows.
    """
    symbol, length, low, high = names, np.ones(len(names), np.int64), start, start + window
    for level in range(_rounds(window)):
        right = (mix(symbol, 7 + level) & _U(1)).astype(np.int64)
        second = np.zeros(len(symbol), bool)
        second[1:] = (right[:-1] == 0) & (right[1:] == 1) & (text[:-1] == text[1:])
        low = low + right[low]
        high = high - (1 - right[high - 1])
        keep = np.flatnonzero(~second)
        place = np.concatenate((np.cumsum(~second) - 1, [len(keep)]))
        first = np.flatnonzero(second) - 1
        symbol, length = symbol.copy(), length.copy()
        symbol[first] = mix(mix(symbol[first], 3) + symbol[first + 1], 5)
        length[first] += length[first + 1]
        symbol, length, text = symbol[keep], length[keep], text[keep]
        low, high = place[low], place[high]
    # Longest first, then by name, then leftmost: 6, 28 and 30 bits.
    order = ((_U(63) - np.minimum(length, 63).astype(_U)) << _U(58)) | (mix(symbol, 11) >> _U(36) << _U(30))
    best = order | np.arange(len(order), dtype=_U)
    width = high - low
    out = np.empty(len(start), _U)
    step = 1
    while len(start) and step <= width.max():
        of = np.flatnonzero((width >= step) & (width < 2 * step))
        out[of] = np.minimum(best[low[of]], best[high[of] - step])
        best = np.minimum(best, np.concatenate((best[step:], np.full(min(step, len(best)), ~_U(0)))))
        step *= 2
    at = (out & _U((1 << 30) - 1)).astype(np.int64)
    return at, symbol[at]


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number of each word; first words of all windows."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    last = words.first[1:][text]
    at = np.arange(len(text))
    return text, at[at + window <= last]


def _stretches(texts: list[bytes | None], window: int) -> dict[str, np.ndarray]:
    """Stretches of some texts: anchor and content names, first window, number
    of windows with that content and, for runs, all windows of the run."""
    words = Words(texts)
    text, start = _windows(words, window)
    names = words.names()
    at, anchor = anchors(names, text, start, window)
    cut = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (text[start[1:]] != text[start[:-1]])))) if len(start) else start
    after = np.append(cut[1:], len(start))
    first, n = start[cut], after - cut
    content = span_names(mix(names, 13), first, first + n + window - 1, 1)
    of = text[first]
    run = np.flatnonzero(np.concatenate(([True], (content[1:] != content[:-1]) | (of[1:] != of[:-1])))) if len(cut) else cut
    times = np.diff(np.append(run, len(cut)))
    end = (first + n)[np.append(run[1:], len(cut)) - 1] if len(run) else run
    return {"text": of[run], "anchor": anchor[cut][run], "content": content[run], "at": (first - words.first[of])[run],
            "n": n[run], "span": end - first[run], "times": times}


_STRETCH = pa.schema([("doc", pa.int64()), ("anchor", pa.int64()), ("content", pa.int64()), ("at", pa.int32()),
                      ("n", pa.int32()), ("span", pa.int32()), ("times", pa.int32())])


def _find_stretches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts = batch.column(0).to_numpy(), text_bytes(batch.column(1))
            for a, b in slices(texts):
                found = _stretches(texts[a:b], window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[a:b][found["text"]])] + [pa.array(found[c].view(np.int64)) for c in ("anchor", "content")]
                    + [pa.array(found[c].astype(np.int32)) for c in ("at", "n", "span", "times")], schema=_STRETCH)

    return run


def _covered(ranges: list[dict] | None, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges (at, span)."""
    steps = np.zeros(size + 1, np.int64)
    if ranges:
        at = np.array([(r["at"], r["at"] + r["span"]) for r in ranges], np.int64)
        np.add.at(steps, at[:, 0], 1)
        np.add.at(steps, at[:, 1], -1)
    return np.cumsum(steps[:size]) > 0


@F.arrow_udf(BinaryType())
def _pack(text: pa.Array) -> pa.Array:
    """Texts compressed for the way through shuffles."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([None if t is None else pack(t) for t in text_bytes(text)], pa.binary())


def _unpack(packed: pa.Array) -> list[bytes | None]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [None if x is None else unpack(x) for x in packed.to_pylist()]


_WINDOW = pa.schema([("doc", pa.int64()), ("one", pa.int64()), ("two", pa.int32()), ("at", pa.int32())])


def _find_windows(window: int):
    """Names (96 bits) of the single windows in each text's open stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), 256):
                batch = whole.slice(k, 256)
                docs, lists, texts = batch.column(0).to_numpy(), batch.column(2).to_pylist(), _unpack(batch.column(1))
                for a, b in slices(texts):
                    words = Words(texts[a:b])
                    names = words.names()
                    own = [np.flatnonzero(_covered(lists[i], words.first[i - a + 1] - words.first[i - a])) for i in range(a, b)]
                    text, at = np.repeat(np.arange(b - a), [len(x) for x in own]), np.concatenate(own)
                    begin = at + words.first[text]
                    one = span_names(names, begin, begin + window, 2)
                    two = span_names(mix(names, 17), begin, begin + window, 3)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[a:b][text]), pa.array(one.view(np.int64)),
                         pa.array((two >> _U(32)).astype(np.uint32).view(np.int32)), pa.array(at.astype(np.int32))], schema=_WINDOW)

    return run


def _remove(window: int):
    """Cut the words of repeated windows out of each text."""

    @F.arrow_udf("struct<kept string, n_words long, n_removed long>")
    def remove(packed: pa.Array, sure: pa.Array, single: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        for k in range(0, len(packed), 256):
            part = slice(k, k + 256)
            for text, ranges, places in zip(_unpack(packed[part]), sure[part].to_pylist(), single[part].to_pylist(), strict=True):
                words = text.split() if text else []
                found = [{"at": r["at"], "span": r["span"] + window - 1} for r in ranges or ()]
                found += [{"at": p, "span": window} for p in places or ()]
                gone = _covered(found, len(words)) if found else None
                left = words if gone is None else [words[i] for i in np.flatnonzero(~gone)]
                kept.append(b" ".join(left))
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
                                           pa.array(n_removed, pa.int64())], ["kept", "n_words", "n_removed"])

    return remove


def remove_repeats(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Remove every word that lies in a repeated window of ``window`` words.

    A window repeats when its words, in order, also start at any other place
    of any text, its own included; windows are judged on the input.  Words are
    runs of characters other than space and the ASCII controls 9 to 13.

    Returns the columns of ``docs`` with the text replaced by the kept words
    joined by one space, plus ``n_words`` and ``n_removed`` (an existing
    column of that name is replaced).  One row comes back for each row: null
    and empty texts give an empty text and zeros, texts shorter than a window
    keep all their words, and repeated rows are copies of each other and so
    lose every full window.  An empty table gives an empty table.
    """
    key, packed, sure, single, out = fresh(docs.columns, "key", "packed", "sure", "single", "out")
    keyed = docs.withColumn(key, row_key(*[docs[c] for c, kind in docs.dtypes if c == text or kind in ("bigint", "int", "string")]))
    found = staged(keyed.select(key, text).mapInArrow(_find_stretches(window), "doc long, anchor long, content long, at int, n int, span int, times int"), "stretches")

    by_anchor = (found.groupBy("anchor").agg(F.sum("times").alias("count"), (F.min("content") == F.max("content")).alias("same"))
                 .where("count > 1").select("anchor", "same"))
    likely = staged(found.join(by_anchor, "anchor").drop("anchor"), "likely")
    by_content = likely.where("not same").groupBy("content").agg(F.sum("times").alias("count"), F.min("doc").alias("least")).where("count > 1")
    judged = staged(likely.where("same").select("doc", "at", "n", "span", F.lit(True).alias("sure"), F.lit(False).alias("open"))
                    .union(likely.where("not same").join(by_content, "content", "left")
                           .select("doc", "at", "n", "span", F.col("count").isNotNull().alias("sure"),
                                   (F.col("count").isNull() | (F.col("doc") == F.col("least"))).alias("open"))), "judged")

    def ranges(rows: DataFrame, size: str, name: str) -> DataFrame:
        return rows.groupBy(F.col("doc").alias(key)).agg(F.collect_set(F.struct("at", F.col(size).alias("span"))).alias(name))

    base = keyed.withColumn(packed, _pack(text)).drop(text, "n_words", "n_removed")
    windows = staged(base.select(key, packed).join(ranges(judged.where("open"), "n", sure), key)
                     .mapInArrow(_find_windows(window), "doc long, one long, two int, at int"), "windows")
    again = windows.groupBy("one", "two").count().where("count > 1").select("one", "two")
    places = windows.join(again, ["one", "two"]).groupBy(F.col("doc").alias(key)).agg(F.collect_set("at").alias(single))
    return (base.join(ranges(judged.where("sure"), "span", sure), key, "left").join(places, key, "left")
            .withColumn(out, _remove(window)(packed, sure, single))
            .select(*[F.col(f"{out}.kept").alias(text) if c == text else F.col(c) for c in docs.columns if c not in ("n_words", "n_removed")],
                    f"{out}.n_words", f"{out}.n_removed"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 35 words that occur
    elsewhere are removed: word counts and a digest of the kept words."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
