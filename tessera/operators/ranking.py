"""Row numbers and ranks over large or skewed groups.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends a whole group
to one task.  When one group can hold a large share of all rows (a popular
tag, a class label, a global order) that task becomes the job.  The helpers
here split each group into *blocks* of bounded size along the sort order,
number rows inside each block in parallel and add the number of rows in all
earlier blocks, which is a small running sum over per-block counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources import staged

_BLOCK = "_block"
_COUNT = "_block_rows"
_OFFSET = "_block_offset"


def _sort_col(name: str, ascending: bool) -> Column:
    return F.col(name).asc_nulls_first() if ascending else F.col(name).desc_nulls_last()


def numeric_block(col: str, width: int = 1 << 16, ascending: bool = True) -> Column:
    """Block of a unique integer column: runs of ``width`` consecutive values."""
    b = F.floor(F.col(col) / F.lit(width))
    return b if ascending else -b


def prefix_block(col: str, chars: int = 4) -> Column:
    """Block of a unique string column (e.g. a hex digest): its first characters."""
    return F.substring(F.col(col), 1, chars)


def row_numbers(df: DataFrame, by: Sequence[str], order: Sequence[tuple[str, bool]],
                unique: str, unique_ascending: bool = True, block: Column | None = None,
                out: str = "row_number") -> DataFrame:
    """``row_number()`` within ``by`` ordered by ``order`` then ``unique``.

    ``unique`` must be unique within each group (it breaks every tie);
    ``block`` must be monotone in ``unique`` in the direction it is sorted,
    so that blocks follow the sort order.  Each block holds at most
    ``width`` rows of a group, so no task sees more than one block per group.
    """
    by = list(by)
    order_names = [name for name, _ in order]
    if block is None:
        block = numeric_block(unique, ascending=unique_ascending)
    keyed = df.withColumn(_BLOCK, block)
    block_keys = by + order_names + [_BLOCK]

    counts = keyed.groupBy(*block_keys).agg(F.count(F.lit(1)).alias(_COUNT))
    ahead = Window.partitionBy(*by) if by else Window.partitionBy()
    ahead = ahead.orderBy(*[_sort_col(n, a) for n, a in order], F.col(_BLOCK).asc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(ahead), F.lit(0))).drop(_COUNT)

    inside = Window.partitionBy(*block_keys).orderBy(_sort_col(unique, unique_ascending))
    local = keyed.withColumn("_local", F.row_number().over(inside))
    joined = local.join(offsets, on=block_keys, how="inner")
    return joined.withColumn(out, (F.col(_OFFSET) + F.col("_local")).cast("bigint")).drop(
        _BLOCK, _OFFSET, "_local")


def sorted_positions(df: DataFrame, by: Sequence[str], order: Sequence[Column], out: str = "position") -> DataFrame:
    """``row_number()`` within ``by`` ordered by ``order``, for groups of any size.

    The whole table is range-sorted by group and order and written.  A row's
    position is its place in the table less that of its group's first row; the
    places come from the row counts of the sorted pieces, one number each.
    """
    placed = df.orderBy(*by, *order).withColumn("_id", F.monotonically_increasing_id())
    placed = staged(placed.withColumn("_piece", F.shiftright("_id", 33)), "sorted")
    ahead = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = placed.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n")).select("_piece", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_id") - F.shiftleft(F.col("_piece"), 33)
    placed = placed.join(F.broadcast(pieces), "_piece").withColumn("_place", place).drop("_id", "_piece", "_before")
    first = placed.groupBy(*by).agg(F.min("_place").alias("_first"))
    return placed.join(first, list(by)).withColumn(out, F.col("_place") - F.col("_first") + 1).drop("_place", "_first")


def _value_buckets(df: DataFrame, value: str, buckets: int, relative_error: float) -> DataFrame:
    """Add ``_block``: the range of ``value`` among approximate-quantile cut points."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(value, probs, relative_error) if buckets > 1 else []
    cuts = sorted(set(float(c) for c in cuts))
    keyed = df.withColumn("_key", F.col(value).cast("double"))
    if not cuts:
        return keyed.withColumn(_BLOCK, F.lit(0.0))
    # Binary search over the bounded list of cut points.
    splits = [float("-inf")] + cuts + [float("inf")]
    return Bucketizer(splits=splits, inputCol="_key", outputCol=_BLOCK).transform(keyed)


def cumulative_before(per_value: DataFrame, value: str, cols: Sequence[str], buckets: int = 1024,
                      relative_error: float = 1e-3) -> DataFrame:
    """Add ``<col>_before``: the sum of ``col`` over rows with a smaller ``value``.

    ``per_value`` holds one row per distinct, non-null value.  Values are
    cut into ranges at approximate quantiles (a bounded list, the only
    thing returned to the driver); each range adds the totals of all
    earlier ranges to a running sum inside itself.
    """
    keyed = _value_buckets(per_value.where(F.col(value).isNotNull()), value, buckets, relative_error)
    totals = keyed.groupBy(_BLOCK).agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    ahead = Window.orderBy(F.col(_BLOCK)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_BLOCK, *[F.coalesce(F.sum(f"_t_{c}").over(ahead), F.lit(0)).alias(f"_o_{c}")
                                      for c in cols])
    inside = Window.partitionBy(_BLOCK).orderBy(F.col("_key")).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_l_{c}") for c in cols])
    # One offset row per range: bounded by ``buckets``.
    joined = local.join(F.broadcast(offsets), _BLOCK)
    out = joined.select(*per_value.columns,
                        *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"{c}_before") for c in cols])
    return out


def value_ranks(df: DataFrame, value: str, out: str = "rank", ascending: bool = True,
                buckets: int = 1024, relative_error: float = 1e-3) -> DataFrame:
    """SQL ``rank()`` over the whole table ordered by a numeric ``value``.

    Tied values share the lowest rank.  Rows are first counted per distinct
    value (partial aggregation absorbs hot values), then ranked with
    :func:`cumulative_before`.
    """
    key = F.col(value) if ascending else -F.col(value)
    per_value = df.groupBy(key.cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    before = cumulative_before(per_value, "_v", ["_n"], buckets, relative_error)
    ranked = before.select(F.col("_v"), (F.col("_n_before") + 1).cast("bigint").alias(out))
    keyed = df.withColumn("_v", key.cast("double"))
    return keyed.join(ranked, "_v", "left").drop("_v")
