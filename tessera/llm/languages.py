"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of the letters within words, up to ``order`` letters
including word ends.  A model is a set of sorted arrays of hashed letter
sequences with their probabilities and back-off weights, looked up by binary
search.  A text goes to the language with the lowest cross-entropy per letter.
Texts that even the best model finds far less likely than held-back texts of
that language are marked as not accepted.  What counts as far has two parts: chance,
which evens out over a long text, and topic and style, which do not.

Models are fitted on a bounded sample: about ``per_language`` texts of each
language, chosen by hashed id.  Prediction covers every whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from tessera.functions import fresh
from tessera.llm.hashing import mix
from tessera.sources import read_table

_U = np.uint64
_letters = regex.compile(r"\p{L}+").findall

#: The answer for texts without a letter.
UNKNOWN = "und"

#: Texts may cost this much more a letter than usual for their topic and style, even if the held-back ones
#: are all alike.  Texts of another language cost several times as much more.
LEAST_SPREAD = 0.3

#: A task forgets the words it has scored beyond this many, which bounds its memory.
REMEMBERED = 150_000

#: Languages that share tables.  More would save searches but leave more of a table's cells empty.
TOGETHER = 4


def sequences(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each letter and end of each word: the ``order`` letters up to it
    (code points, 0 before the word, 1 at its end), and the word's number."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    gap = order - 1
    text = ("\0" * gap).join([""] + [w + "\1" for w in words])
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    at = np.flatnonzero(points != 0)
    return np.stack([points[at - k] for k in range(gap, -1, -1)], axis=1), np.repeat(np.arange(len(words)), sizes)


def _names(rows: np.ndarray) -> list[np.ndarray]:
    """Hashed names of the last 1, 2 ... letters of each row."""
    out, name = [], np.zeros(len(rows), _U)
    for k in range(rows.shape[1] - 1, -1, -1):
        name = mix(name + rows[:, k], 29)
        out.append(name)
    return out


def _lookups(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2 ... letters up to the last of each row: their name, and that of those before the last."""
    return list(zip(_names(rows), [np.zeros(len(rows), _U), *_names(rows[:, :-1])], strict=True))


class Model:
    """One language: for each length, sorted names with log-linear parts."""

    def __init__(self, rows: np.ndarray, counts: np.ndarray) -> None:
        order = rows.shape[1]
        self.order = order
        self.seen: list[tuple[np.ndarray, np.ndarray]] = []  # sequence: discounted share
        self.back: list[tuple[np.ndarray, np.ndarray]] = []  # history: weight of the shorter one
        for k in range(1, order + 1):
            whole = _names(rows[:, order - k:])[-1] if k < order else _names(rows)[-1]
            name, first, inverse = np.unique(whole, return_index=True, return_inverse=True)
            # The longest sequences count as often as they occur, others by the letters they follow.
            if k == order:
                times = np.bincount(inverse, counts)
            else:
                longer = np.unique(_names(rows[:, order - k - 1:])[-1], return_index=True)[1]
                times = np.bincount(inverse[longer], minlength=len(name)).astype(float)
            one, two = (times == 1).sum(), (times == 2).sum()
            cut = one / (one + 2 * two) if one and two else 0.5
            history = self._history(rows[first], k)
            base, of = np.unique(history, return_inverse=True)
            total = np.bincount(of, times)
            self.seen.append((name, np.maximum(times - cut, 0) / total[of]))
            self.back.append((base, cut * np.bincount(of) / total))
        self.floor = 1.0 / (len(self.seen[0][0]) + 1000)

    @staticmethod
    def _history(rows: np.ndarray, k: int) -> np.ndarray:
        """Names of the ``k - 1`` letters before the last one."""
        order = rows.shape[1]
        return _names(rows[:, order - k:order - 1])[-1] if k > 1 else np.zeros(len(rows), _U)


class _Shared:
    """Models of a few languages in common tables, so that one search serves them all."""

    def __init__(self, models: list[Model]) -> None:
        self.floor = np.array([m.floor for m in models])
        self.seen = [self._join(tables, 0.0) for tables in zip(*(m.seen for m in models), strict=True)]
        self.back = [self._join(tables, 1.0) for tables in zip(*(m.back for m in models), strict=True)]

    @staticmethod
    def _join(tables: tuple[tuple[np.ndarray, np.ndarray], ...], missing: float) -> tuple[np.ndarray, np.ndarray]:
        """All names of ``tables``, sorted, with a column for each; the row after the last is for other names."""
        names = np.unique(np.concatenate([name for name, _ in tables]))
        values = np.full((len(names) + 1, len(tables)), missing)
        for k, (name, value) in enumerate(tables):
            values[np.searchsorted(names, name), k] = value
        return names, values

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> np.ndarray:
        names, values = table
        at = np.searchsorted(names, wanted)
        at[names[np.minimum(at, len(names) - 1)] != wanted] = len(names)
        return values[at]

    def cost(self, lookups: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Negative log probability of each row's last letter given those before, a column for each language."""
        chance = self.floor
        for (name, history), seen, back in zip(lookups, self.seen, self.back, strict=True):
            chance = self._find(seen, name) + self._find(back, history) * chance
        return -np.log(chance)


class Languages:
    """Models of several languages and the limits beyond which texts are rejected."""

    def __init__(self, models: dict[str, Model]) -> None:
        self.names, self.order = sorted(models), next(iter(models.values())).order
        self.tables = [_Shared([models[n] for n in self.names[k:k + TOGETHER]]) for k in range(0, len(models), TOGETHER)]
        self.usual = np.zeros(len(models))
        self.slack = np.full(len(models), np.inf)  # chance: shrinks with the root of the length
        self.spread = np.zeros(len(models))  # topic and style: the same a letter at any length
        self.place: dict[str, int] = {}
        self.costs = np.zeros((0, len(models)))

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.place]
        if len(self.place) + len(new) > REMEMBERED:
            self.place, self.costs, new = {}, self.costs[:0], list(words)
        if new:
            rows, word = sequences(new, self.order)
            lookups = _lookups(rows)
            own = np.stack([np.bincount(word, cost, len(new)) for t in self.tables for cost in t.cost(lookups).T], axis=1)
            self.place.update(zip(new, range(len(self.costs), len(self.costs) + len(new)), strict=True))
            self.costs = np.concatenate((self.costs, own))

    def judge(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cost per letter in each language and number of letters of each text."""
        costs, sizes = np.zeros((len(texts), len(self.names))), np.zeros(len(texts))
        for k in range(0, len(texts), 256):
            cut = [_letters(t.lower()) if t else [] for t in texts[k:k + 256]]
            self._learn(set().union(*cut))
            for i, words in enumerate(cut, k):
                if words:
                    sizes[i] = sum(map(len, words)) + len(words)
                    costs[i] = self.costs[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))].sum(axis=0) / sizes[i]
        return costs, sizes

    def calibrate(self, costs: np.ndarray, sizes: np.ndarray, langs: np.ndarray) -> None:
        """Set the limits from what :meth:`judge` found for texts that the models were not fitted on."""
        for k, name in enumerate(self.names):
            own = (langs == name) & (sizes > 0)
            if own.any():
                self.usual[k] = np.average(costs[own, k], weights=sizes[own])
                self.spread[k] = max(3 * np.sqrt(np.average((costs[own, k] - self.usual[k]) ** 2, weights=sizes[own])), LEAST_SPREAD)
                self.slack[k] = 2.5 * max(((costs[own, k] - self.usual[k]) * np.sqrt(sizes[own])).max(), 3.0)

    def accepted(self, best: np.ndarray, least: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether texts with cost ``least`` in language ``best`` are within its limits."""
        return (sizes > 0) & ((least - self.usual[best] - self.spread[best]) * np.sqrt(sizes) <= self.slack[best])


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", order: int = 5,
        per_language: int = 1000, held_back: int = 200) -> Languages | None:
    """Fit models on about ``per_language`` texts of each language and calibrate
    them on about ``held_back`` others.  Rows without a text or language are
    not learned from; without any other row there is no model.  Only counts of
    letter sequences and the costs of the held-back texts come to the driver."""
    known = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"), docs[lang].alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    place = F.pmod(F.xxhash64(F.lit("language"), "id"), F.lit(1 << 40)) / float(1 << 40)
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, (per_language + held_back) / n)).otherwise(share)
    sample = known.withColumn("place", place / share).where("place < 1")
    part = per_language / (per_language + held_back)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by: dict[str, Counter] = {}
            for one, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by.setdefault(name, Counter()).update(_letters(one.lower()))
            for name, words in by.items():
                if words:
                    rows, word = sequences(list(words), order)
                    rows, inverse = np.unique(rows, axis=0, return_inverse=True)
                    times = np.bincount(inverse.ravel(), np.fromiter(words.values(), float)[word])
                    packed = np.ascontiguousarray(rows.astype("<u4")).view(f"S{4 * order}").ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(rows)), pa.array([p.ljust(4 * order, b"\0") for p in packed.tolist()], pa.binary()), pa.array(times.astype(np.int64))],
                        names=["lang", "letters", "times"])

    counts = (sample.where(F.col("place") < part).select("text", "lang").mapInArrow(count, "lang string, letters binary, times long")
              .groupBy("lang", "letters").agg(F.sum("times").alias("times")).toArrow())
    names, letters, times = counts.column("lang").to_numpy(), counts.column("letters").to_pylist(), counts.column("times").to_numpy()
    models = {}
    for name in sorted(set(names)):
        of = np.flatnonzero(names == name)
        models[name] = Model(np.frombuffer(b"".join([letters[i] for i in of]), "<u4").reshape(-1, order), times[of])
    if not models:
        return None
    found = Languages(models)
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, sizes = shared.value.judge(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(list(costs)), pa.array(sizes)], names=["lang", "costs", "size"])

    rest = sample.where(F.col("place") >= part).select("text", "lang").mapInArrow(judge, "lang string, costs array<double>, size double").toArrow()
    found.calibrate(np.array(rest.column("costs").to_pylist()).reshape(-1, len(models)), rest.column("size").to_numpy(),
                    rest.column("lang").to_numpy(zero_copy_only=False))
    return found


_ANSWER = StructType().add("lang", StringType()).add("score", DoubleType()).add("accepted", BooleanType())


def predictor(spark: SparkSession, languages: Languages):
    """A column function from text to (lang, score, accepted).

    ``score`` (0 to 1) is the language's share of all languages' likelihoods
    for ten average letters of the text.  Texts that are null or have no letter
    are ``und`` with score 0 and not accepted.
    """
    shared = spark.sparkContext.broadcast(languages)

    @F.arrow_udf(_ANSWER)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            costs, sizes = known.judge(texts.to_pylist())
            best = costs.argmin(axis=1)
            least = costs[np.arange(len(best)), best]
            score = np.where(sizes > 0, 1 / np.exp(10 * (least[:, None] - costs)).sum(axis=1), 0.0)
            accepted = known.accepted(best, least, sizes)
            names = [known.names[b] if n else UNKNOWN for b, n in zip(best, sizes, strict=True)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(accepted)], ["lang", "score", "accepted"])

    return predict


def learned_from(doc_id: Column) -> Column:
    """Two thirds of the documents, by a checksum of their id, serve to learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 != 1, F.lit(True))


def known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised; an empty table stays empty.

    Without any labelled text there is nothing to judge by, and every document
    with a letter is kept.
    """
    labelled = docs.where(docs["lang"].isNotNull() & F.regexp_like(docs["text"], F.lit(r"\p{L}")))
    learned = docs.where(learned_from(docs["doc_id"]))
    if labelled.where(learned_from(docs["doc_id"])).isEmpty():
        if labelled.isEmpty():
            return docs.where(F.regexp_like(docs["text"], F.lit(r"\p{L}")))
        learned = docs
    (answer,) = fresh(docs.columns, "answer")
    predict = predictor(docs.sparkSession, fit(learned))
    return docs.withColumn(answer, predict(docs["text"])).where(F.col(answer)["accepted"]).drop(answer)


def predicted_languages(docs: DataFrame, languages: Languages | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its id, ``held_out``, ``lang_pred``, ``score`` and ``accepted``.

    Texts that are null or have no letter are ``und`` with score 0, and so are
    all texts when there is no model.  An empty table stays empty.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    found = nothing if languages is None else predictor(docs.sparkSession, languages)(docs[text])
    judged = docs.select(docs[doc_id].alias("doc_id"), (~learned_from(docs[doc_id])).alias("held_out"), found.alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with those held out from learning marked."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    return predicted_languages(docs, fit(docs.where(learned_from(docs["doc_id"]))))
