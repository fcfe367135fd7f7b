"""Byte-level BPE encoding and decoding by replaying merges over many words.

Texts are cut by a split pattern, and each distinct piece is encoded once per
task.  New pieces are encoded together, and only the neighbours of merged tokens
are looked at again.  For long pieces an index leads from the rank of a mergeable
token pair to all positions where it stands, and merges are replayed in rank
order; short ones take the next merge of every piece in one vectorised round.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tessera.functions import fresh
from tessera.sources import read_table

#: How texts are split before merging: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same for Python's own, faster ``re``, which has no classes ``\p{L}`` and ``\p{N}``.
PLAIN_PATTERN = r""" ?[^\W\d_]+| ?\d+|'(?:[stmd]|re|ve|ll)| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""

#: A task remembers at most this many encoded pieces, besides those of the texts at hand.
REMEMBERED = 150_000

#: The rank of two tokens that do not join.
NEVER = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def replay(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """Token ids of each non-empty word, all words merged together in rank order."""
    token: list[bytes | None] = []
    begins = []
    for word in words:
        begins.append(len(token))
        token += [word[i:i + 1] for i in range(len(word))] + [None]
    after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
    places: dict[int, list[int]] = {}
    waiting: list[int] = []

    def note(at: int) -> int | None:
        """Index the pair that starts at ``at``; its rank if it can merge."""
        if at < 0 or token[at] is None or token[after[at]] is None:
            return None
        rank = ranks.get(token[at] + token[after[at]])
        if rank is not None:
            if rank not in places:
                places[rank] = []
                heapq.heappush(waiting, rank)
            places[rank].append(at)
        return rank

    gone = bytearray(len(token))
    for at in range(len(token)):
        note(at)
    while waiting:
        rank = heapq.heappop(waiting)
        todo = sorted(places.pop(rank))
        for k, at in enumerate(todo):
            if gone[at]:
                continue
            right = after[at]
            if token[right] is None or ranks.get(token[at] + token[right]) != rank:
                continue
            token[at] += token[right]
            gone[right] = 1
            after[at] = after[right]
            before[after[at]] = at
            made = [r for r in (note(before[at]), note(at)) if r is not None]
            if made and min(made) < rank:
                # A merge of lower rank is now possible and goes first.
                for later in todo[k + 1:]:
                    if not gone[later]:
                        note(later)
                break
    out = []
    for at in begins:
        ids = []
        while token[at] is not None:
            ids.append(ranks[token[at]])
            at = after[at]
        out.append(ids)
    return out


@cache
def splitter(pattern: str = PATTERN) -> Callable[[str], list[str]]:
    """A function that cuts a text into the matches of ``pattern``.

    With the usual pattern, ``re`` cuts all texts but those that hold a
    character which it puts in another class than ``regex`` does, such as a
    fraction, or one beyond the basic plane.
    """
    exact = regex.compile(pattern).findall
    if pattern != PATTERN:
        return exact
    basic = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x10000))))
    classes = ((r"[^\W\d_]", r"\p{L}"), (r"\d", r"\p{N}"), (r"\s", r"\s"))
    unlike = set().union(*(set(re.findall(a, basic)) ^ set(regex.findall(b, basic)) for a, b in classes))
    differs = re.compile(f"[{re.escape(''.join(sorted(unlike)))}\U00010000-\U0010FFFF]").search
    ascii_only, plain = re.compile(PLAIN_PATTERN, re.ASCII).findall, re.compile(PLAIN_PATTERN).findall

    def split(text: str) -> list[str]:
        return ascii_only(text) if text.isascii() else exact(text) if differs(text) else plain(text)

    return split


def mergeable(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of tokens that join to a token, sorted (left << 32 | right), and that token's rank;
    then the ranks of all pairs of bytes (first << 8 | second), the largest integer where they do not join."""
    pairs = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    names = np.fromiter(pairs, np.int64, len(pairs))
    order = np.argsort(names)
    of_bytes = np.array([ranks.get(bytes((a, b)), NEVER) for a in range(256) for b in range(256)], np.int64)
    return names[order], np.fromiter(pairs.values(), np.int64, len(pairs))[order], of_bytes


def replay_short(words: list[bytes], ranks: dict[bytes, int], pairs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[bytes]:
    """The same ids as ``replay``, packed as 32-bit integers, for many short words at once.

    Every round applies the lowest-ranked merge of each unfinished word and
    looks up only the pairs beside merged tokens again.
    """
    names, merged, of_bytes = pairs

    def look_up(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
        return np.where(names[at] == wanted, merged[at], NEVER)

    single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    token = single[letters]
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    rank = np.full(len(token), NEVER)
    rank[:-1] = np.where(word[1:] == word[:-1], of_bytes[letters[:-1] << 8 | letters[1:]], NEVER)
    done = [(word[:0], token[:0])]
    again = set()
    while len(token):
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        sizes = np.diff(np.append(first, len(token)))
        least = np.minimum.reduceat(rank, first)
        open_ = np.repeat(least < NEVER, sizes)
        done.append((word[~open_], token[~open_]))
        token, word, rank, lowest = token[open_], word[open_], rank[open_], np.repeat(least, sizes)[open_]
        if not len(token):
            break
        at = np.flatnonzero(rank == lowest)
        # Of merges that overlap, as in a run of one letter, the first, third ... take place.
        run = np.concatenate(([True], np.diff(at) > 1))
        at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
        token[at] = rank[at]
        stays = np.ones(len(token), bool)
        stays[at + 1] = False
        place = np.cumsum(stays) - 1
        token, word, rank, lowest = token[stays], word[stays], rank[stays], lowest[stays]
        near = np.zeros(len(token), bool)
        near[place[at]] = near[np.maximum(place[at] - 1, 0)] = True
        beside = np.flatnonzero(near)
        rank[beside] = NEVER
        beside = beside[beside + 1 < len(token)]
        beside = beside[word[beside] == word[beside + 1]]
        rank[beside] = look_up(token[beside], token[beside + 1])
        # A merge that made a lower-ranked one possible might have had to wait for it.
        again.update(word[beside[rank[beside] < lowest[beside]]].tolist())
    word, token = map(np.concatenate, zip(*done, strict=True))
    ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
    ids = token[np.argsort(word, kind="stable")].astype("<u4").tobytes()
    out = [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]
    for k, found in zip(again, replay([words[k] for k in again], ranks), strict=True):
        out[k] = pack(f"<{len(found)}I", *found)
    return out


#: Words of more bytes than this are merged through the index of pairs, shorter ones in rounds.
SHORT = 64


class _Pieces(dict):
    """Encoded pieces: text to little-endian 32-bit ids.

    When half of the room is taken, all pieces become old ones; those that no
    text uses until the next time are forgotten, so frequent pieces stay.
    """

    def __init__(self, ranks: dict[bytes, int], pairs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        super().__init__()
        self.ranks, self.pairs = ranks, pairs
        self.old: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        if len(self) > REMEMBERED // 2:
            self.old = dict(self)
            self.clear()
        new = pieces - self.keys()
        kept = new & self.old.keys()
        self.update(zip(kept, map(self.old.__getitem__, kept), strict=True))
        short, long = {}, {}
        for piece in new - kept:
            word = piece.encode()
            whole = self.ranks.get(word)
            if whole is not None:
                self[piece] = pack("<I", whole)
            elif len(word) <= SHORT:
                short[piece] = word
            else:
                long[piece] = word
        self.update(zip(short, replay_short(list(short.values()), self.ranks, self.pairs), strict=True))
        for piece, ids in zip(long, replay(list(long.values()), self.ranks), strict=True):
            self[piece] = pack(f"<{len(ids)}I", *ids)


def _few(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The same values in short arrays, so that a task never holds the results of a whole batch."""
    for batch in batches:
        for k in range(0, len(batch), rows):
            yield batch[k:k + rows]


def encoder(spark: SparkSession, ranks: dict[bytes, int], pattern: str = PATTERN):
    """A column function from text to its token ids, packed as little-endian
    unsigned 32-bit integers; a null text has no ids."""
    shared = spark.sparkContext.broadcast((ranks, mergeable(ranks)))

    @F.arrow_udf(BinaryType())
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, known = splitter(pattern), _Pieces(*shared.value)
        for texts in _few(batches):
            cut = [split(t) if t else [] for t in texts.to_pylist()]
            known.learn(set().union(*cut))
            yield pa.array([b"".join(map(known.__getitem__, pieces)) for pieces in cut], pa.binary())

    return encode


def decoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A column function from packed token ids back to the encoded bytes."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf(BinaryType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_rank = {rank: token for token, rank in shared.value.items()}
        tokens = pa.array(map(by_rank.get, range(max(by_rank, default=-1) + 1)), pa.binary())
        for packed in _few(batches):
            rows = [ids or b"" for ids in packed.to_pylist()]
            found = tokens.take(pa.array(np.frombuffer(b"".join(rows), "<u4")))
            if found.null_count:
                raise KeyError("an id without a token")
            begins = np.cumsum([0, *(len(ids) // 4 for ids in rows)], dtype=np.int32)
            yield pc.binary_join(pa.ListArray.from_arrays(begins, found), b"")

    return decode


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add packed token ids of ``text`` as column ``into`` (replacing one of that name).

    Special tokens are ordinary text.  Null and empty texts get no ids; an
    empty table stays empty.  Each row is worked on alone, so repeated rows get
    equal ids.
    """
    return docs.withColumn(into, encoder(docs.sparkSession, read_ranks(ranks_path))(docs[text]))


def decoded(docs: DataFrame, ranks_path: str, ids: str = "token_ids") -> Column:
    """The bytes that the packed ids in column ``ids`` stand for."""
    return decoder(docs.sparkSession, read_ranks(ranks_path))(docs[ids])


def ranks_file(folder: str | None = None) -> str:
    """The rank file for many languages in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of each document."""
    docs = encode_texts(read_table(spark, root, "documents", ["doc_id", "text"]), ranks_file())
    (back,) = fresh(docs.columns, "back")
    return docs.withColumn(back, decoded(docs, ranks_file())).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(back, 256).alias("decoded_sha256"))
