"""Exact duplicates of incoming documents against an immutable snapshot.

A snapshot keeps, for each distinct text, its SHA-256 digest, its length and
the document that stands for it, in buckets of bounded size; every bucket also
has a static binary-fuse filter of its digests.  A new batch is first grouped
by digest on its own.  Its distinct digests then meet the filters, which hold
about nine bits a text; only the ones that pass (all known texts and one in
256 others) are joined with the exact buckets on the whole digest and length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import fresh
from tessera.llm.hashing import mix
from tessera.llm.shared import row_key, staged
from tessera.sources import read_table

_U = np.uint64

#: Digests in a bucket, on average.
BUCKET = 1024


class Filter:
    """A static set of 64-bit keys that may answer yes to one key in 256 others.

    Each key has one slot in each of three neighbouring segments; the bytes in
    its slots xor to its fingerprint.
    """

    def __init__(self, segment: int, count: int, seed: int, slots: np.ndarray) -> None:
        self.segment, self.count, self.seed, self.slots = segment, count, seed, slots

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        drawn = mix(keys, self.seed)
        base = (drawn >> _U(40)) % _U(self.count) * _U(self.segment)
        inside = _U(self.segment - 1)
        own = [base + _U(k * self.segment) + (drawn >> _U(12 * k) & inside) for k in range(3)]
        return np.stack(own).astype(np.int64), (mix(drawn, 1) & _U(255)).astype(np.uint8)

    @classmethod
    def of(cls, keys: np.ndarray) -> Filter:
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = min(1 << int(math.log(n) / math.log(3.33) + 2.25), 4096)
        room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        count = max(1, math.ceil(room / segment) - 2)
        for seed in range(1000):
            self = cls(segment, count, seed, np.zeros((count + 2) * segment, np.uint8))
            if self._fill(keys):
                return self
        raise RuntimeError("no seed gives every key a slot of its own")

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel off keys that have a slot to themselves, then set slots backwards."""
        places, print_ = self._places(keys)
        users = np.bincount(places.ravel(), minlength=len(self.slots))
        names = np.zeros(len(self.slots), np.int64)
        for own in places:
            np.bitwise_xor.at(names, own, np.arange(len(keys)))
        peeled, left = [], len(keys)
        while left:
            slot = np.flatnonzero(users == 1)
            if not len(slot):
                return False
            key, first = np.unique(names[slot], return_index=True)
            peeled.append((key, slot[first]))
            left -= len(key)
            for own in places:
                np.subtract.at(users, own[key], 1)
                np.bitwise_xor.at(names, own[key], key)
        for key, slot in reversed(peeled):
            a, b, c = self.slots[places[:, key]]
            self.slots[slot] = print_[key] ^ a ^ b ^ c ^ self.slots[slot]
        return True

    def holds(self, keys: np.ndarray) -> np.ndarray:
        places, print_ = self._places(keys)
        a, b, c = self.slots[places]
        return (a ^ b ^ c) == print_


def distinct_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each text: (digest, size, keep_id, copies); null counts as empty."""
    whole = F.coalesce(docs[text], F.lit(""))
    return (docs.select(F.unhex(F.sha2(whole, 256)).alias("digest"), F.octet_length(whole).alias("size"), docs[doc_id].alias("id"))
            .groupBy("digest", "size").agg(F.max("id").alias("keep_id"), F.count("*").alias("copies")))


def _keyed(texts: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return texts.withColumn("key", key).withColumn("bucket", F.pmod(key, F.lit(buckets)).cast("int"))


class Snapshot:
    """Distinct texts of an immutable set of documents, with their filters."""

    def __init__(self, texts: DataFrame) -> None:
        """``texts`` as from :func:`distinct_texts`; writes both tables once."""
        texts = staged(texts, "distinct-texts")
        self.buckets = max(1, texts.count() // BUCKET)
        self.texts = _keyed(texts, self.buckets)
        self.filters = staged(self.texts.select("bucket", "key").groupBy("bucket").applyInArrow(
            _build, "bucket int, segment int, count int, seed int, slots binary"), "filters")

    def known(self, batch: DataFrame) -> DataFrame:
        """The rows of ``batch`` (distinct texts) whose text the snapshot holds,
        with the snapshot's ``known_id`` and ``known_copies``."""
        asked = _keyed(batch, self.buckets)
        names = [f"{c} {kind}" for c, kind in asked.dtypes]
        passed = (asked.groupBy("bucket").cogroup(self.filters.groupBy("bucket")).applyInArrow(_screen, ", ".join(names)))
        exact = self.texts.select("digest", "size", F.col("keep_id").alias("known_id"), F.col("copies").alias("known_copies"))
        return passed.join(exact, ["digest", "size"]).drop("key", "bucket")


def _build(group: pa.Table) -> pa.Table:
    made = Filter.of(group.column("key").to_numpy().view(_U))
    return pa.table({"bucket": group.column("bucket")[:1], "segment": pa.array([made.segment], pa.int32()),
                     "count": pa.array([made.count], pa.int32()), "seed": pa.array([made.seed], pa.int32()),
                     "slots": pa.array([made.slots.tobytes()], pa.binary())})


def _screen(asked: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(asked) or not len(filters):
        return asked.slice(0, 0)
    row = filters.to_pylist()[0]
    held = Filter(row["segment"], row["count"], row["seed"], np.frombuffer(row["slots"], np.uint8))
    return asked.filter(pa.array(held.holds(asked.column("key").to_numpy().view(_U))))


def exact_copies(batch: DataFrame, snapshot: Snapshot | None = None) -> DataFrame:
    """Groups of equal texts over a snapshot and a batch of distinct texts.

    Returns (digest, size, keep_id, copies) for all texts of both: the largest
    id stands for the text, null only where no copy has an id.
    """
    if snapshot is None:
        return batch
    hits = staged(snapshot.known(batch), "known")
    old = snapshot.texts.select("digest", "size", "keep_id", "copies")
    met = hits.select("digest", "size", F.greatest("keep_id", "known_id").alias("keep_id"), (F.col("copies") + F.col("known_copies")).alias("copies"))
    keys = hits.select("digest", "size")
    return (old.join(keys, ["digest", "size"], "left_anti").union(batch.join(keys, ["digest", "size"], "left_anti")
            .select("digest", "size", "keep_id", "copies")).union(met))


def grouped_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every document: (key, doc_id, keep_id, group_size, kept, text_sha256).

    Half of the documents, by hashed id, are taken as the stored snapshot and
    the others as the batch that arrives, so every text is screened once.
    Null texts equal empty ones.  Repeated rows count as copies; where the
    largest id occurs in several rows, all of them say ``kept``.
    """
    old = F.pmod(F.xxhash64(docs[doc_id]), F.lit(2)) == 0
    groups = staged(exact_copies(distinct_texts(docs.where(~old), doc_id, text), Snapshot(distinct_texts(docs.where(old), doc_id, text))), "copies")
    digest = F.unhex(F.sha2(F.coalesce(docs[text], F.lit("")), 256))
    rows = docs.select(row_key(docs[doc_id], docs[text]).alias("key"), docs[doc_id].alias("id"), digest.alias("digest"))
    return rows.join(groups, "digest").select(
        "key", F.col("id").alias(doc_id), "keep_id", F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, the one with the largest id; all columns."""
    (key,) = fresh(docs.columns, "key")
    groups = staged(grouped_copies(docs, doc_id, text).select(F.col("key").alias(key), "kept"), "kept")
    dropped = groups.where("not kept").select(key).distinct()
    left = docs.withColumn(key, row_key(docs[doc_id], docs[text])).join(dropped, key, "left_anti")
    repeated = groups.where("kept").groupBy(key).count().where("count > 1").select(key)
    if not repeated.isEmpty():
        left = left.join(repeated, key, "left_anti").unionByName(left.join(repeated, key, "left_semi").dropDuplicates([key]))
    return left.drop(key)


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each set of documents with the same text."""
    return grouped_copies(read_table(spark, root, "documents", ["doc_id", "text"])).drop("key")
