"""SentencePiece encoding that keeps the source bytes of every piece, and decoding.

A text is first normalised by the model's compiled character map: at each place
the longest entry that fits is replaced, and every new byte remembers where its
source began.  Spaces become a visible mark, and the text is cut where no piece
of the model can reach across.  Each distinct word is merged once per task, many
words together.  The ends of the pieces are then looked up in the record of
source places.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import fresh
from tessera.sources import read_table

#: Stands for a space inside pieces.
MARK = "▁"

# Kinds of pieces and kinds of models, as model files number them.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2

#: A task remembers at most this many encoded words, besides those of the texts at hand.
REMEMBERED = 150_000

#: Words of more characters than this are merged one by one, through a queue.
SHORT = 64

_NEVER = np.iinfo(np.int64).max


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at:at + size]
            at += size


@dataclass(frozen=True)
class Model:
    """A model file: pieces with their scores and kinds, and how texts are normalised."""

    pieces: list[tuple[str, float, int]]
    character_map: bytes = b""
    leading_space: bool = True
    single_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> Model:
        pieces, trainer, rules = [], {}, {}
        for field, value in _fields(data):
            if field == 1:
                piece = dict(_fields(value))
                pieces.append((piece[1].decode(), unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                rules = dict(_fields(value))
        kinds = {kind for _, _, kind in pieces}
        if trainer.get(3) != BPE or trainer.get(24) or BYTE not in kinds or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only BPE models with byte pieces, leading spaces and no user-defined pieces are supported")
        return cls(pieces, rules.get(2, b""), bool(rules.get(3, 1)), bool(rules.get(4, 1)))


class CharacterMap:
    """Longest-prefix replacement by a compiled map: a trie in one array of 32-bit units, then the new texts."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``data`` has at ``at``."""
        found = None
        unit = self.units[0]
        node = unit >> 10 << ((unit & 512) >> 6)
        for k in range(at, len(data)):
            node ^= data[k]
            unit = self.units[node]
            if unit & 0x800000FF != data[k]:
                break
            node ^= unit >> 10 << ((unit & 512) >> 6)
            if unit & 256:
                found = k + 1 - at, self.units[node] & 0x7FFFFFFF
        return found and (found[0], self.texts[found[1]:self.texts.index(b"\0", found[1])])

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The replaced text and, for each of its bytes, where its source begins in ``data``."""
        if not self.units:
            return data, np.arange(len(data))
        out, begins, at = [], [], 0
        while at < len(data):
            size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
            size, new = self.longest(data, at) or (size, data[at:at + size])
            out.append(new)
            begins.append(at)
            at += size
        return b"".join(out), np.repeat(np.array(begins, np.int64), np.fromiter(map(len, out), np.int64, len(out)))


class Normaliser:
    """Texts as the model reads them."""

    def __init__(self, model: Model) -> None:
        self.model, self.map = model, CharacterMap(model.character_map)

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in the source's bytes."""
        source = text.encode()
        data, places = self.map.apply(source)
        space = np.frombuffer(data, np.uint8) == 32
        if self.model.single_spaces and len(data):
            keep = ~(space & np.concatenate(([True], space[:-1])))
            last = np.flatnonzero(keep)[-1:]
            keep[last[space[last]]] = False
            data, places, space = np.frombuffer(data, np.uint8)[keep].tobytes(), places[keep], space[keep]
        if not data:
            return "", np.array([len(source)])
        places = np.repeat(places, np.where(space, len(MARK.encode()), 1))
        if self.model.leading_space:
            places = np.concatenate((np.full(len(MARK.encode()), places[0]), places))
        return MARK * self.model.leading_space + data.decode().replace(" ", MARK), np.append(places, len(source))


class Merger:
    """Merges characters to pieces, the best-scored pair first, of equals the leftmost.

    Characters that are no piece are numbered after the pieces; in the end they
    become one piece for each of their bytes.
    """

    def __init__(self, model: Model) -> None:
        self.size = len(model.pieces)
        ids = {piece: i for i, (piece, _, kind) in enumerate(model.pieces) if kind == NORMAL}
        _, self.order, ties = np.unique([-score for _, score, _ in model.pieces], return_inverse=True, return_counts=True)
        self.tied = ties > 1

        def symbol(text: str) -> int | None:
            return ids.get(text, self.size + ord(text) if len(text) == 1 else None)

        pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pairs = pairs
        names = np.fromiter(pairs, np.int64, len(pairs))
        place = np.argsort(names)
        self.names, self.merged = names[place], np.fromiter(pairs.values(), np.int64, len(pairs))[place]
        self.character = np.arange(self.size, self.size + 0x110000)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.character[ord(piece)] = i
        self.bytes = np.array([i for i, (_, _, kind) in enumerate(model.pieces) if kind == BYTE])

    def symbols(self, text: str) -> np.ndarray:
        return self.character[np.frombuffer(text.encode("utf-32-le"), "<u4")]

    def spelled(self, tokens: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece as their bytes."""
        unknown = tokens >= self.size
        if not unknown.any():
            return tokens, word
        code = np.where(unknown, tokens - self.size, 0)
        sizes = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        letters = np.frombuffer("".join(map(chr, code[unknown].tolist())).encode(), np.uint8)
        tokens, word, unknown = np.repeat(tokens, sizes), np.repeat(word, sizes), np.repeat(unknown, sizes)
        tokens[unknown] = self.bytes[letters]
        return tokens, word

    def one(self, text: str) -> bytes:
        """Packed ids of one word, merged pair by pair."""
        token = self.symbols(text).tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def note(at: int) -> None:
            if at >= 0 and after[at] < len(token):
                merged = self.pairs.get(token[at] << 32 | token[after[at]])
                if merged is not None:
                    heapq.heappush(queue, (int(self.order[merged]), at, after[at], merged))

        for at in range(len(token)):
            note(at)
        while queue:
            _, at, right, merged = heapq.heappop(queue)
            # The pair may have changed since it was noted.
            if token[at] < 0 or after[at] != right or self.pairs.get(token[at] << 32 | token[right]) != merged:
                continue
            token[at], token[right] = merged, -1
            after[at] = after[right]
            if after[at] < len(token):
                before[after[at]] = at
            note(before[at])
            note(at)
        left = np.array([t for t in token if t >= 0], np.int64)
        return self.spelled(left, left)[0].astype("<u4").tobytes()

    def many(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word; every round merges the best pair of each unfinished word."""
        token = self.symbols("".join(words))
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        merged = np.full(len(token), -1)
        order = np.full(len(token), _NEVER)

        def look_up(at: np.ndarray) -> None:
            """Note what the tokens at ``at`` and after them merge to."""
            merged[at], order[at] = -1, _NEVER
            at = at[at + 1 < len(token)]
            at = at[word[at] == word[at + 1]]
            wanted = token[at] << 32 | token[at + 1]
            place = np.minimum(np.searchsorted(self.names, wanted), len(self.names) - 1)
            known = self.names[place] == wanted
            merged[at[known]] = self.merged[place[known]]
            order[at[known]] = self.order[merged[at[known]]]

        look_up(np.arange(len(token)))
        done, again = [(token[:0], word[:0])], set()
        while len(token):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.repeat(np.minimum.reduceat(order, first), np.diff(np.append(first, len(token))))
            unfinished = best < _NEVER
            done.append((token[~unfinished], word[~unfinished]))
            token, word, merged, order, best = (x[unfinished] for x in (token, word, merged, order, best))
            if not len(token):
                break
            at = np.flatnonzero(order == best)
            # Pairs of different pieces with one score go strictly from left to right.
            again.update(word[at[self.tied[order[at]]]].tolist())
            # Of pairs that overlap, as in a run of one letter, the first, third ... are merged.
            run = np.concatenate(([True], np.diff(at) > 1))
            at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            token[at] = merged[at]
            stays = np.ones(len(token), bool)
            stays[at + 1] = False
            place = np.cumsum(stays) - 1
            at = place[at]
            token, word, merged, order, best = (x[stays] for x in (token, word, merged, order, best))
            changed = np.zeros(len(token), bool)
            changed[at] = changed[np.maximum(at - 1, 0)] = True
            beside = np.flatnonzero(changed)
            look_up(beside)
            # A merge that made a better one possible might have had to wait for it.
            again.update(word[beside[order[beside] <= best[beside]]].tolist())
        token, word = self.spelled(*map(np.concatenate, zip(*done, strict=True)))
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        ids = token[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        out = [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        for k in again:
            out[k] = self.one(words[k])
        return out


def boundaries(model: Model) -> re.Pattern:
    """Words that can be merged on their own.

    Where no piece holds a mark after another character, a word begins at each
    run of marks.  ASCII characters that no longer piece contains stand alone.
    """
    longer = [piece for piece, _, kind in model.pieces if kind == NORMAL and len(piece) > 1]
    used = set().union(*longer)
    alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in used)
    if any(MARK in piece.lstrip(MARK) for piece in longer):
        return re.compile(f"[{alone}]|[^{alone}]+" if alone else "(?s:.+)")
    return re.compile(f"[{alone}]|{MARK}*[^{MARK}{alone}]+|{MARK}+" if alone else f"{MARK}*[^{MARK}]+|{MARK}+")


class Encoder:
    """Encodes texts and remembers their words.

    When half of the room is taken, all words become old ones; those that no
    text uses until the next time are forgotten, so frequent words stay.
    """

    def __init__(self, model: Model) -> None:
        self.normalise, self.merger, self.split = Normaliser(model), Merger(model), boundaries(model).findall
        self.sizes = np.array([1 if kind == BYTE else len(piece.encode()) for piece, _, kind in model.pieces])
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        if len(self.new) > REMEMBERED // 2:
            self.old, self.new = self.new, {}
        missing = words - self.new.keys()
        kept = missing & self.old.keys()
        self.new.update((word, self.old[word]) for word in kept)
        missing -= kept
        short = [word for word in missing if len(word) <= SHORT]
        self.new.update(zip(short, self.merger.many(short), strict=True))
        self.new.update((word, self.merger.one(word)) for word in missing if len(word) > SHORT)

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Packed ids of each text, and packed places where their pieces end in the text's bytes."""
        normal = [self.normalise(text) for text in texts]
        cut = [self.split(text) for text, _ in normal]
        self.learn(set().union(*cut))
        out = []
        for words, (_, places) in zip(cut, normal, strict=True):
            ids = b"".join(map(self.new.__getitem__, words))
            ends = places[np.cumsum(self.sizes[np.frombuffer(ids, "<u4")])]
            out.append((ids, ends.astype("<u4").tobytes()))
        return out


class Decoder:
    """Texts of packed ids: bytes that are no UTF-8 become replacement characters, one each."""

    def __init__(self, model: Model) -> None:
        spaced = model.leading_space or model.single_spaces
        self.space_first = [spaced and kind == NORMAL and piece.startswith(MARK) for piece, _, kind in model.pieces]
        self.text = [b"" if kind == CONTROL else bytes([int(piece[3:5], 16)]) if kind == BYTE
                     else " ⁇ ".encode() if kind == UNKNOWN else piece.replace(MARK, " ").encode() for piece, _, kind in model.pieces]

    def decode(self, ids: bytes) -> str:
        pieces = np.frombuffer(ids, "<u4").tolist()
        data = b"".join(map(self.text.__getitem__, pieces))
        # The mark that normalising puts before a text goes again.
        first = next((i for i in pieces if self.text[i]), None)
        data = data[1:] if first is not None and self.space_first[first] else data
        try:
            return data.decode()
        except UnicodeDecodeError:
            # Surrogates hold the places of the bytes that do not fit.
            return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def _few(batches: Iterator[pa.Array], rows: int = 128) -> Iterator[pa.Array]:
    """The same values in short arrays, so that a task never holds the results of a whole batch."""
    for batch in batches:
        for k in range(0, len(batch), rows):
            yield batch[k:k + rows]


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids", ends: str = "piece_ends") -> DataFrame:
    """Add the piece ids of ``text`` and, for each, where its source ends in the text's UTF-8 bytes.

    Both columns hold little-endian unsigned 32-bit integers and replace columns
    of their names.  A piece begins where the one before it ends.  When one
    source character gives several pieces, the last of them holds it; a
    character without a piece gives one for each byte.

    Null and empty texts have no pieces; an empty table stays empty.  Texts are
    encoded whole, each in one task, which needs about 30 times a text's size.
    Each row is worked on alone, so repeated rows get equal ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("ids binary, ends binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Model.parse(shared.value))
        for few in _few(batches):
            found = encoder.encode([t or "" for t in few.to_pylist()])
            yield pa.StructArray.from_arrays([pa.array([a for a, _ in found], pa.binary()), pa.array([b for _, b in found], pa.binary())], ["ids", "ends"])

    (both,) = fresh(docs.columns, "encoded")
    return docs.withColumn(both, encode(docs[text])).withColumns({ids: F.col(both)["ids"], ends: F.col(both)["ends"]}).drop(both)


def decode_ids(docs: DataFrame, model: bytes, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """Add the text that the packed ids in column ``ids`` stand for; null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(Model.parse(shared.value))
        for few in _few(batches):
            yield pa.array([decoder.decode(x.as_py() or b"") for x in few], pa.string())

    return docs.withColumn(into, decode(docs[ids]))


def model_file(folder: str | None = None) -> str:
    """The piece model in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Piece count, digest of the ids with begin and end marks, and digest of the decoded text of each document."""
    model = read_model(model_file())
    marks = {piece: i.to_bytes(4, "little") for i, (piece, _, kind) in enumerate(Model.parse(model).pieces) if kind == CONTROL}
    docs = encode_texts(read_table(spark, root, "documents", ["doc_id", "text"]), model)
    docs = docs.withColumn("piece_ids", F.concat(F.lit(marks["<s>"]), "piece_ids", F.lit(marks["</s>"])))
    return decode_ids(docs, model).select(
        "doc_id", (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
