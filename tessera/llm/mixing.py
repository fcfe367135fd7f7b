"""Mixing the sources of a corpus to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of characters to
its target.  A document's count is the Poisson quantile of a number drawn by
hashing the seed and the row, so any re-run, on any cluster, repeats the same
documents equally often.  Copies are dealt to partitions and ordered there by
another hash, which shuffles the corpus as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import fresh
from tessera.llm.shared import staged
from tessera.sources import read_table

#: Rates of at most this many sources are broadcast; more are joined by source and salt.
BROADCAST_SOURCES = 100_000
SALTS = 64


def poisson_count(rate: Column, uniform: Column) -> Column:
    """The quantile at ``uniform`` (0 to 1) of a Poisson distribution with mean ``rate``.

    Adds up the probabilities of 0, 1, 2 ... copies far into the tail (ten
    standard deviations and 20 more) and counts the sums that are not above
    ``uniform``.  A null or zero rate gives 0.  Above a rate of 500, where the
    probability of 0 is too small for a double, the sum begins as far below the
    mean as it ends above it.
    """
    reach = 10 * F.sqrt(rate) + 20
    first = F.when(rate > 500, (rate - reach).cast("int")).otherwise(0)
    # The logarithm of the probability of ``first`` copies, with Stirling's series for the factorial.
    log = first - rate + first * F.log(rate / first) - F.log(2 * math.pi * first) / 2 - 1 / (12 * first) + 1 / (360 * F.pow(first, F.lit(3)))
    least = F.exp(F.when(rate > 500, log).otherwise(-rate))
    steps = F.sequence(first + 1, (rate + reach).cast("int"))
    start = F.struct(least.alias("p"), least.alias("sum"), first.alias("count"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        return F.struct(p.alias("p"), (state["sum"] + p).alias("sum"),
                        (state["count"] + (state["sum"] <= uniform).cast("int")).alias("count"))

    return F.when(rate > 0, F.aggregate(steps, start, step, lambda state: state["count"])).otherwise(0)


def source_rates(docs: DataFrame, weights: dict[str, float] | None, source: str, text: str, size: float) -> DataFrame:
    """Mean repetition rate of each source: (name, rate), the null source included.

    ``weights`` maps sources to relative weights, others get 0; without it all
    sources weigh the same.  Rates keep the corpus at ``size`` times its
    characters.
    """
    sizes = docs.groupBy(docs[source].alias("name")).agg(F.sum(F.length(docs[text])).alias("chars"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        table = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighted = sizes.join(F.broadcast(table), "name", "left").fillna(0.0, ["weight"])
    weighted = staged(weighted.where("chars > 0"), "source-sizes")
    total = weighted.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    if not total["weight"]:
        return weighted.select("name", F.lit(0.0).alias("rate"))
    return weighted.select("name", (F.lit(size * total["chars"] / total["weight"]) * F.col("weight") / F.col("chars")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", text: str = "text",
                size: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    Returns the columns of ``docs`` in a shuffled order, each row as often as
    its Poisson count says (often 0 for sources above their target).  The null
    source is a source like any other without ``weights`` and has weight 0
    with them.  Sources without any character are left out.  Repeated rows are
    drawn alike.  An empty table stays empty.
    """
    name, rate, salt, copy, drawn, order = fresh(docs.columns, "name", "rate", "salt", "copy", "drawn", "order")
    rates = source_rates(docs, weights, source, text, size)
    few = rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    rates = rates.select(F.struct(F.col("name").isNull(), F.coalesce("name", F.lit(""))).alias(name), F.col("rate").alias(rate))
    keyed = docs.withColumn(drawn, F.xxhash64(F.lit(seed), *[docs[c] for c, kind in docs.dtypes if "map" not in kind]))
    own = F.struct(docs[source].isNull(), F.coalesce(docs[source], F.lit("")))
    if few:
        joined = keyed.join(F.broadcast(rates), own == rates[name])
    else:
        salted = rates.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = keyed.join(salted, (own == salted[name]) & (F.pmod(drawn, F.lit(SALTS)) == salted[salt]))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit("count"), drawn), 11) / F.lit(float(1 << 53))
    count = poisson_count(F.col(rate), uniform)
    copies = (joined.withColumn(copy, count).where(F.col(copy) > 0)
              .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
              .withColumn(order, F.xxhash64(F.lit("order"), drawn, copy)))
    return copies.repartition(F.col(order)).sortWithinPartitions(order).select(*docs.columns)


def balanced_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents with every source brought to an equal share of characters."""
    return mix_sources(read_table(spark, root, "documents"))
