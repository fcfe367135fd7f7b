"""Near-duplicate documents by sketches of their word shingles.

Every document's set of shingles (``words`` consecutive words, A-Z in lower
case) gets a sketch of ``bands * rows`` coordinates by hashed bin placement:
in each round every shingle is thrown into one bin and the least value stays;
bins that are still empty wait for the next round, and from round
``bands * rows`` on each round serves one bin, so that every coordinate fills
and agreement is concentrated around the sets' similarity however small a set
is.  Documents that agree on a whole band are candidates; each candidate pair
is confirmed on the full sets of both texts.

With the default 50 bands of 7 rows, a pair of similarity 0.8 shares no band
with a probability of 7 in a million.

Documents with equal sets count as one node from the start.  In each band's
bucket all nodes are first compared with one of them, which joins the large
groups; after that only nodes that are still in different groups meet, so a
group of copies costs comparisons in proportion to its size.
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
from tessera.llm.shared import components, row_key, staged, text_bytes
from tessera.sources import read_table

_U = np.uint64
_EMPTY = ~_U(0)

#: Nodes of a bucket that one task compares with as many others at a time.
BLOCK = 256


def shingle_sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle names of each text; fewer words make one shingle."""
    found = Words(texts, lower=True)
    names, first = found.names(), found.first
    at = np.arange(max(len(names) - words + 1, 0))
    all_names = span_names(names, at, at + words)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            out.append(np.unique(all_names[a:b - words + 1]))
        else:
            out.append(span_names(names[a:b], np.array([0]), np.array([b - a])) if b > a else names[:0])
    return out


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each non-empty set."""
    out = np.full((len(sets), size), _EMPTY)
    flat = out.reshape(-1)
    value = np.concatenate(sets) if sets else np.zeros(0, _U)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * size):
        if not len(value):
            break
        drawn = mix(value, 1000 + turn)
        place = owner * size + ((drawn >> _U(40)) % _U(size) if turn < size else _U(turn - size)).astype(np.int64)
        free = np.flatnonzero(flat[place] == _EMPTY)
        if len(free):
            place, drawn = place[free], drawn[free] >> _U(1)
            np.minimum.at(flat, place, drawn)
        if turn < 8 or turn % 8 == 0:
            wanting = (out == _EMPTY).any(axis=1)[owner]
            if not wanting.all():
                value, owner = value[wanting], owner[wanting]
    return out


def _describe(words: int, bands: int, rows: int):
    schema = pa.schema([("key", pa.int64()), ("node", pa.int64()), ("n", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0), text_bytes(batch.column(1))
            for a, b in slices(texts):
                sets = shingle_sets(texts[a:b], words)
                size = np.array([len(s) for s in sets])
                end = np.cumsum(size)
                value = np.concatenate(sets)
                node = span_names(mix(value, 19), end - size, end, 4).view(np.int64)
                drawn = sketches(sets, bands * rows)
                at = np.arange(drawn.size // rows) * rows
                band = mix(span_names(drawn.reshape(-1), at, at + rows, 5) + np.tile(np.arange(bands, dtype=_U), len(sets)), 6)
                yield pa.RecordBatch.from_arrays(
                    [keys[a:b], pa.array(node, mask=size == 0), pa.array(size),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * bands, pa.int32()), pa.array(band.view(np.int64)))],
                    schema=schema)

    return run


@F.arrow_udf(BinaryType())
def _pack(text: pa.Array) -> pa.Array:
    """Texts compressed for the way through shuffles."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(t or b"") for t in text_bytes(text)], pa.binary())


def _confirm(words: int, percent: int):
    """Keep pairs whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for whole in batches:
            for k in range(0, len(whole), 128):
                batch = whole.slice(k, 128)
                a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                packed = dict(zip(a + b, batch.column(2).to_pylist() + batch.column(3).to_pylist(), strict=True))
                texts = [unpack(x) for x in packed.values()]
                sets = dict(zip(packed, (s for i, j in slices(texts) for s in shingle_sets(texts[i:j], words)), strict=True))
                both = [len(np.intersect1d(sets[x], sets[y], assume_unique=True)) for x, y in zip(a, b, strict=True)]
                keep = [100 * n >= percent * (len(sets[x]) + len(sets[y]) - n) for x, y, n in zip(a, b, both, strict=True)]
                yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets are similar enough to which, from the exact intersections."""
    size = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    both = np.zeros((len(sets), len(sets)), np.float32)
    shared = np.cumsum(times > 1) - 1
    of = np.flatnonzero(times[column] > 1)
    row, column = row[of], shared[column[of]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for k in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [k, k + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[a:b], column[a:b] - k] = 1
        both += held @ held.T
    return 100 * both >= percent * (size[:, None] + size[None, :] - both)


def _connect(words: int, percent: int):
    """Links that hold together the similar texts of two blocks of a bucket."""

    def run(group: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        node, texts = group.column("node").to_numpy(), [unpack(x) for x in group.column("packed").to_pylist()]
        linked = similar([s for a, b in slices(texts) for s in shingle_sets(texts[a:b], words)], percent)
        least, before = np.arange(len(node)), None
        while before is None or (least != before).any():
            before = least
            least = np.minimum(least, np.where(linked, least[None, :], len(node)).min(axis=1))
        moved = np.flatnonzero(least != np.arange(len(node)))
        return pa.table({"a": node[moved], "b": node[least[moved]]})

    return run


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
                bands: int = 50, rows: int = 7) -> DataFrame:
    """Groups of documents linked by similar word shingles.

    Two documents are linked when ``100 * intersection >= percent * union`` of
    their shingle sets.  Returns one row for each row of ``docs``:

    * ``key``: 64-bit name of the row's id and text
    * ``doc_id``: the id, under its own name
    * ``n_shingles``: size of the set
    * ``component_id``: smallest id that links reach, its own included
    * ``kept``: whether that is the row's own id

    Null texts and texts without a word have an empty set and link with
    nothing.  Rows without an id can join groups but never represent one that
    has an id.  Repeated rows are copies of each other and get equal answers.
    """
    rows_in = docs.select(row_key(docs[doc_id], docs[text]).alias("key"), docs[doc_id].alias("id"), docs[text].alias("text"))
    described = staged(rows_in.select("key", "text").mapInArrow(_describe(words, bands, rows), "key long, node long, n long, bands array<long>")
                       .dropDuplicates(["key"]), "sketches")
    nodes = described.where("node is not null").groupBy("node").agg(F.min("key").alias("key"))
    banded = described.join(nodes, ["node", "key"]).select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count("*").alias("count"), F.min("node").alias("centre")).where("count > 1")
    crowded = staged(banded.join(buckets.drop("count"), "band"), "buckets")

    members = crowded.select("node").distinct().join(nodes, "node")
    texts = staged(rows_in.dropDuplicates(["key"]).select("key", _pack("text").alias("packed")).join(members, "key").select("node", "packed"), "texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return staged(pairs.join(texts.select(F.col("node").alias("a"), F.col("packed").alias("text_a")), "a")
                      .join(texts.select(F.col("node").alias("b"), F.col("packed").alias("text_b")), "b")
                      .select("a", "b", "text_a", "text_b").mapInArrow(_confirm(words, percent), "a long, b long"), "links")

    tried = staged(crowded.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct(), "pairs")
    links = confirmed(tried)
    groups = components(links)
    labelled = staged(crowded.join(groups.withColumnRenamed("id", "node"), "node", "left")
                      .select("band", "node", F.coalesce("component", "node").alias("label")), "labelled")
    # Bands often hold the same nodes; one of such buckets is enough.
    mixed = (labelled.groupBy("band").agg((F.min("label") != F.max("label")).alias("mixed"), F.count("*").alias("count"), F.min("node").alias("least"),
                                          F.max("node").alias("most"), F.bit_xor(F.xxhash64("node")).alias("members"))
             .where("mixed").groupBy("count", "least", "most", "members").agg(F.min("band").alias("band")).select("band"))
    left = labelled.join(mixed, "band")
    # Number the nodes of a bucket by hash into blocks; every two blocks meet in one group.
    size = left.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine, other = F.col("block"), F.col("other")
    left = (left.join(size, "band").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .select("band", "node", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("band", "node", F.least(mine, other).alias("low"), F.greatest(mine, other).alias("high"))
            .join(texts, "node"))
    links = links.union(staged(left.groupBy("band", "low", "high").applyInArrow(_connect(words, percent), "a long, b long"), "links"))

    groups = components(links)
    ids = (rows_in.select("key", "id").join(described.select("key", "node", "n"), "key"))
    ids = staged(ids.join(groups.withColumnRenamed("id", "node"), "node", "left")
                 .select("key", "id", "n", F.coalesce("component", "node").alias("component")), "grouped")
    least = ids.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return (ids.join(least, "component", "left").withColumn("component_id", F.coalesce("least", "id"))
            .select("key", F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """The rows of ``docs`` that represent their group, with all columns of ``docs``."""
    (key,) = fresh(docs.columns, "key")
    dropped = near_copies(docs, doc_id, text, **settings).where("not kept").select(F.col("key").alias(key)).distinct()
    return docs.withColumn(key, row_key(docs[doc_id], docs[text])).join(dropped, key, "left_anti").drop(key)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of each document, compared on four-word shingles."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return near_copies(docs, words=4).drop("key")
