"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on integers, so codes and codebooks are the same on any
cluster.  The nearest entry is found by walking: every entry keeps a list of
the others by distance; a part walks the list of the best entry so far, moves
on to the list of a better one when it meets it, and stops where the list is
more than twice as far away as that best entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import staged
from tessera.sources import read_table

#: Steps to which a component is rounded down, for each unit.
SCALE = 4096

#: Components of this size or more would not leave room for squared distances in 64 bits.
TOO_LARGE = 16384.0


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each point to the entry beside it."""
    apart = points - entries
    return (apart * apart).sum(axis=-1)


class Walk:
    """Nearest-entry search over the entries of one codebook."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        apart = distances(entries[:, None], entries[None, :])
        self.others = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.others, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry (of equal ones the first) and its squared distance."""
        best = np.zeros(len(points), np.int64)
        far = distances(points, self.entries[:1])
        met = np.zeros((len(points), len(self.entries)), bool)
        met[:, 0] = True
        place = np.zeros(len(points), np.int64)
        walking = np.arange(len(points))
        while len(walking):
            # Twice the distance is four times its square.
            near = self.apart[best[walking], place[walking]] <= 4 * far[walking]
            walking = walking[near]
            entry = self.others[best[walking], place[walking]]
            place[walking] += 1
            new = ~met[walking, entry]
            point, entry = walking[new], entry[new]
            met[point, entry] = True
            distance = distances(points[point], self.entries[entry])
            better = (distance < far[point]) | ((distance == far[point]) & (entry < best[point]))
            point = point[better]
            best[point], far[point], place[point] = entry[better], distance[better], 0
            walking = walking[place[walking] < len(self.entries)]
        return best, far


def _cut(column: pa.Array, parts: int) -> np.ndarray:
    """Integer vectors as an array by row, part and position."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), parts, -1)


def _sums(books: np.ndarray):
    """For each entry, the number of parts assigned to it and their sum, as places in one long row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, width = books.shape
        walks = [Walk(book) for book in books]
        total = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            rows = _cut(batch.column(0), parts)
            for k, walk in enumerate(walks):
                entry, _ = walk.nearest(rows[:, k])
                np.add.at(total[k], entry, np.concatenate((np.ones((len(rows), 1), np.int64), rows[:, k]), axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], names=["place", "total"])

    return run


def _codes(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walks = [Walk(book) for book in books]
        for batch in batches:
            rows = _cut(batch.column(2), len(books))
            found = [walk.nearest(rows[:, k]) for k, walk in enumerate(walks)]
            entries = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes() for row in entries], pa.binary()),
                 pa.array(sum(far for _, far in found))], names=["id", "label", "code", "error"])

    return run


def fit_codebooks(rows: DataFrame, start: np.ndarray, rounds: int) -> np.ndarray:
    """Move the entries of each codebook to the mean of their parts, ``rounds`` times.

    ``rows`` has one column of integer vectors.  Only the sums of each entry
    come back to the driver, whose number does not depend on the input.
    """
    books = start
    for _ in range(rounds):
        total = rows.mapInArrow(_sums(books), "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        sums = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
        for place, value in total.collect():
            sums[place] = value
        sums = sums.reshape(*books.shape[:2], -1)
        count, summed = sums[:, :, :1], sums[:, :, 1:]
        books = np.where(count > 0, summed // np.maximum(count, 1), books)
    return books


def compress(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
             parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Code each vector by the nearest entry of ``parts`` codebooks with up to 256 ``entries``.

    Components are rounded down to steps of 1/4096.  The codebooks start as the
    parts of the vectors with the smallest ids; of equal ids, the smaller
    vectors come first.  Returns the id, ``code`` (two hex digits for each
    part), ``error`` (squared distance to the coded vector, in squared steps),
    ``label_error`` (its sum over equal labels, nulls together) and
    ``codebooks_sha256`` (digest of the final entries).

    Left out are vectors that are null, or hold null, non-finite or huge
    components (16,384 and more), and vectors whose length is not that of the
    first usable one, or cannot be cut into equal parts.  Repeated rows each
    get a row.  With fewer vectors than entries the codebooks are smaller; an
    empty table gives no rows.  Other columns are not read.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook holds 1 to 256 entries")
    number = F.col("vector")
    given = vectors.select(vectors[vec_id].alias("id"), vectors[label].alias("label"), vectors[embedding].alias("vector"))
    usable = given.where(F.size(number).between(1, 1 << 30) & (F.size(number) % parts == 0)
                         & F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < TOO_LARGE)))
    steps = F.transform(number, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    rows = staged(usable.select("id", "label", steps.alias("vector")), "vector-steps")
    kinds = dict(rows.dtypes)
    first = rows.orderBy("id", "vector").first()
    if first:
        rows = rows.where(F.size("vector") == len(first.vector))
        start = np.array([r.vector for r in rows.orderBy("id", "vector").limit(entries).collect()], np.int64)
        books = fit_codebooks(rows.select("vector"), start.reshape(len(start), parts, -1).swapaxes(0, 1), rounds)
    else:
        books = np.zeros((parts, 1, 1), np.int64)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    coded = staged(rows.mapInArrow(_codes(books), f"id {kinds['id']}, label {kinds['label']}, code binary, error long"), "vector-codes")
    # Written, so that the planner knows its size when it chooses the join.
    errors = staged(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(vec_id), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, eight parts with 16 entries each."""
    return compress(read_table(spark, root, "embeddings"))
