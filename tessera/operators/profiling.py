"""Profiling and feature preparation on Spark: summaries, histograms, splits and scaling.

Every pass over rows is a Spark aggregate; results that are small by
construction (one row per column, class or bin) are the only things
brought back to the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import prefix_block, row_numbers


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns in schema order."""
    numeric = ("int", "bigint", "double", "float", "smallint", "tinyint", "decimal")
    return [n for n, t in df.dtypes if t.split("(")[0] in numeric and n not in exclude]


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, value)`` rows, values as doubles."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "column", "value")


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: count, nulls, distinct, mean, sample std, min, quartiles, max.

    Quartiles interpolate linearly between order statistics at (n - 1) p.
    """
    lv = long_values(df, cols)
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, pos int")
    g = lv.groupBy("column").agg(
        F.count("value").alias("count"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.countDistinct("value").alias("distinct"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.max("value").alias("max"))
    out = g.join(F.broadcast(order), "column").orderBy("pos")
    return out.select("column", "count", "nulls", "distinct", "mean", "std", "min",
                      F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` and their share."""
    total = df.count()
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "share", F.col("rows") / F.lit(float(total or 1)))


def class_histogram(df: DataFrame, feature: str, label: str, bins: int = 20) -> DataFrame:
    """Rows per (label, equal-width bin of ``feature``), empty bins as 0.

    Bins split [min, max] of the feature over all rows; each is left-closed
    and the last also right-closed.
    """
    lo, hi = df.agg(F.min(feature), F.max(feature)).first()
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins if hi > lo else 1.0
    raw = F.floor((F.col(feature).cast("double") - F.lit(lo)) / F.lit(width)) + 1
    b = F.least(F.greatest(raw, F.lit(1)), F.lit(bins)).cast("int")
    counts = df.where(F.col(feature).isNotNull()).groupBy(F.col(label).alias("label"), b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"))
    grid = df.select(F.col(label).alias("label")).distinct().select(
        "label", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["label", "bin"], "left")
    return out.select("label", "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                      (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def box_stats(df: DataFrame, feature: str, group: str) -> DataFrame:
    """Quartiles, whisker ends (1.5 IQR rule) and outlier count per group."""
    v = df.select(F.col(group).cast("string").alias("group"), F.col(feature).cast("double").alias("x")).where(
        F.col("x").isNotNull())
    q = v.groupBy("group").agg(F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")).select(
        "group", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    j = v.join(q, "group")
    w = j.groupBy("group").agg(
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < lo) | (F.col("x") > hi)).alias("outliers"))
    return q.join(w, "group").select("group", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def correlations(df: DataFrame, cols: Sequence[str], target: str | None = None) -> DataFrame:
    """Pearson r for every ordered pair of ``cols``: 1 for a column with itself, null with a constant one.

    With ``target``, predictors (columns other than the target) are ranked
    by |r| with it, ties by name; those without r have no rank.
    """
    varies = df.agg(*[(F.min(c) < F.max(c)).alias(c) for c in cols]).first()
    pairs = list(itertools.combinations([c for c in cols if varies[c]], 2))
    row = df.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{i}") for i, (a, b) in
                   enumerate(pairs)]).first() if pairs else None
    r = {c: {**dict.fromkeys(cols), c: 1.0} for c in cols}
    for i, (a, b) in enumerate(pairs):
        r[a][b] = r[b][a] = row[f"{i}"]
    ranks: dict[str, int] = {}
    if target:
        preds = sorted((c for c in cols if c != target and r[c][target] is not None), key=lambda c: (-abs(r[c][target]), c))
        ranks = {c: i + 1 for i, c in enumerate(preds)}
    rows = [(a, b, r[a][b], ranks.get(a) if b == target else None) for a in cols for b in cols]
    return df.sparkSession.createDataFrame(rows, "a string, b string, r double, rank_to_target int")


def class_covariances(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Sample covariance matrix per class and the Frobenius distance between two classes."""
    pairs = [(a, b) for a in cols for b in cols]
    g = df.groupBy(F.col(label).cast("string").alias("class")).agg(
        *[F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}|{b}") for a, b in pairs])
    rows = g.collect()
    mats = {r["class"]: np.array([[r[f"{a}|{b}"] for b in cols] for a in cols], dtype=float) for r in rows}
    names = sorted(mats)
    dist = float(np.linalg.norm(mats[names[0]] - mats[names[1]])) if len(names) == 2 else None
    out = [(c, a, b, float(mats[c][i][j]), dist) for c in names for i, a in enumerate(cols)
           for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(out, "class string, a string, b string, cov double, distance double")


def target_rate_by_level(df: DataFrame, feature: str, label: str, levels: Sequence[float]) -> DataFrame:
    """Rows, positives, negatives and positive rate per listed level (absent levels 0)."""
    lv = df.sparkSession.createDataFrame([(float(x),) for x in levels], "level double")
    g = df.groupBy(F.col(feature).cast("double").alias("level")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"))
    out = F.broadcast(lv).join(g, "level", "left").fillna(0, ["rows", "positives", "negatives"])
    return out.select("level", F.col("rows").cast("bigint"), F.col("positives").cast("bigint"),
                      F.col("negatives").cast("bigint"),
                      F.when(F.col("rows") > 0, F.col("positives") / F.col("rows")).otherwise(0.0).alias("rate"))


def seeded_hash(key: str, seed: int | None) -> F.Column:
    """MD5 hex of ``"<seed>-<key>"``, or of the key alone without a seed: a
    reproducible random order shared by any engine."""
    if seed is None:
        return F.md5(F.col(key).cast("string"))
    return F.md5(F.concat(F.lit(f"{seed}-"), F.col(key).cast("string")))


def stratified_split(df: DataFrame, key: str, label: str | None, fractions: Sequence[float] = (0.6, 0.2, 0.2),
                     names: Sequence[str] = ("train", "validation", "test"), seed: int | None = 42) -> DataFrame:
    """``(key, split)``: per class, rows in seeded-hash order cut into shares.

    Every share but the first has ``floor(f x class size)`` rows; the first
    (train) takes the remainder.  Numbering is block-wise, so a class that
    holds half the table is still spread over many tasks.
    """
    by = [label] if label else []
    h = df.select(key, *by, seeded_hash(key, seed).alias("_h"))
    ranked = row_numbers(h, by, [], "_h", block=prefix_block("_h", 4), out="_i")
    if by:
        # One row per class: a table bounded by the number of classes.
        sizes = h.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
        ranked = ranked.join(F.broadcast(sizes), by)
    else:
        ranked = ranked.withColumn("_n", F.lit(h.count()))
    tails = [F.floor(F.col("_n") * F.lit(float(f))) for f in fractions[1:]]
    bound = F.col("_n")
    for t in tails:
        bound = bound - t
    split = F.when(F.col("_i") <= bound, names[0])
    for t, name in zip(tails, names[1:]):
        bound = bound + t
        split = split.when(F.col("_i") <= bound, name)
    return ranked.select(key, split.alias("split"))


def assign_folds(df: DataFrame, key: str, label: str | None, k: int = 5, seed: int = 42) -> DataFrame:
    """``(key, fold)``: per class, the i-th row in seeded-hash order (from 0) gets fold i mod k."""
    by = [label] if label else []
    h = df.select(key, *by, seeded_hash(key, seed).alias("_h"))
    ranked = row_numbers(h, by, [], "_h", block=prefix_block("_h", 4), out="_i")
    return ranked.select(key, ((F.col("_i") - 1) % k).cast("int").alias("fold"))


def standardize(df: DataFrame, train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Z-score ``cols`` of ``df`` with means and population stds of ``train`` (std 0 gives 0)."""
    stats = train.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                      *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    out = df
    for i, c in enumerate(cols):
        m, s = stats[f"m_{i}"], stats[f"s_{i}"]
        out = out.withColumn(c, F.lit(0.0) if not s else (F.col(c).cast("double") - F.lit(m)) / F.lit(s))
    return out


def window_rank(df: DataFrame, col: str, ascending: bool = False) -> DataFrame:
    """Small-table rank (1..n) by ``col`` then by the first column's name."""
    first = df.columns[0]
    w = Window.orderBy(F.col(col).asc() if ascending else F.col(col).desc(), F.col(first))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
