"""General-purpose relational operators used across the domain jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import parse_tags


def lookup(df: DataFrame, col: str, values: Sequence, order_by: str | None = None,
           limit: int | None = None) -> DataFrame:
    """Rows whose ``col`` is one of ``values``; optionally the first ``limit`` by ``order_by``."""
    out = df.where(F.col(col).isin(list(values)))
    if order_by:
        out = out.orderBy(order_by)
    return out.limit(limit) if limit else out


def range_filter(df: DataFrame, bounds: dict[str, tuple], limit: int | None = None,
                 order_by: str | None = None) -> DataFrame:
    """Conjunctive ranges ``{col: (low, high)}``; ``None`` leaves a side open, bounds inclusive."""
    cond = F.lit(True)
    for col, (lo, hi) in bounds.items():
        if lo is not None:
            cond = cond & (F.col(col) >= lo)
        if hi is not None:
            cond = cond & (F.col(col) <= hi)
    out = df.where(cond)
    if order_by:
        out = out.orderBy(order_by)
    return out.limit(limit) if limit else out


def with_any_tag(posts: DataFrame, tags: Sequence[str], col: str = "Tags") -> DataFrame:
    """Rows whose ``<a><b>`` tags share at least one of ``tags`` (lower-cased)."""
    wanted = F.array(*[F.lit(t.strip().lower()) for t in tags])
    return posts.where(F.arrays_overlap(parse_tags(col), wanted))


def count_tags_matching(posts: DataFrame, regex: str, col: str = "Tags") -> int:
    """Question-tag links whose whole (distinct, lower-cased) tag matches ``regex``."""
    q = posts.where(F.col("PostTypeId") == 1).select("Id", col).distinct()
    links = q.select(F.explode(F.array_distinct(parse_tags(col))).alias("tag"))
    return links.where(F.col("tag").rlike(f"^(?:{regex})$")).count()


def with_calendar(df: DataFrame, ts: str, prefix: str = "") -> DataFrame:
    """Add year, month, ``yyyy-MM`` and calendar day of ``ts``."""
    return df.withColumns({f"{prefix}year": F.year(ts), f"{prefix}month": F.month(ts),
                           f"{prefix}year_month": F.date_format(ts, "yyyy-MM"), f"{prefix}day": F.to_date(ts)})


def lookup_nested(left: DataFrame, right: DataFrame, left_key: str, right_key: str, name: str) -> DataFrame:
    """Attach the matching ``right`` rows to each ``left`` row as an array of structs.

    ``right`` is grouped by its key first, so the join sees one row per key.
    """
    cols = [c for c in right.columns]
    nested = right.groupBy(F.col(right_key).alias("_k")).agg(F.collect_list(F.struct(*cols)).alias(name))
    j = left.join(nested, left[left_key] == nested["_k"], "left").drop("_k")
    return j.withColumn(name, F.coalesce(F.col(name), F.array().cast(nested.schema[name].dataType)))


def unwind(df: DataFrame, col: str, keep_empty: bool = False) -> DataFrame:
    """One row per element of array ``col`` (``keep_empty`` keeps rows without elements)."""
    fn = F.explode_outer if keep_empty else F.explode
    return df.withColumn(col, fn(col))


def upsert(base: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite, for existing keys, only the columns ``updates`` supplies.

    A full outer join on the key; each supplied column takes the update's
    value where the key matched, the base value elsewhere.
    """
    key = list(key)
    supplied = [c for c in updates.columns if c not in key]
    u = updates.select(*key, *[F.col(c).alias(f"_u_{c}") for c in supplied], F.lit(True).alias("_matched"))
    j = base.join(u, key, "full_outer")
    cols = []
    for c in base.columns:
        if c in key:
            cols.append(F.col(c))
        elif c in supplied:
            cols.append(F.when(F.col("_matched"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    extra = [F.col(f"_u_{c}").alias(c) for c in supplied if c not in base.columns]
    return j.select(*cols, *extra)


def latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Last write wins: per key, the row with the largest ``order`` value."""
    others = [c for c in df.columns if c not in key]
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_r"))
    return latest.select(*key, "_r.*")


def paginate(df: DataFrame, sort: Sequence[Column], page: int = 1, size: int = 10) -> tuple[DataFrame, int, int]:
    """One page of rows in ``sort`` order, the total row count and the page count."""
    total = df.count()
    pages = (total + size - 1) // size
    rows = df.orderBy(*sort).offset((page - 1) * size).limit(size)
    return rows, total, pages


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null ``fk`` has no parent row."""
    keys = parent.select(F.col(pk).alias("_pk"))
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == keys["_pk"], "left_anti")


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys carried by more than one row, with their row count (a unique-constraint report)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
