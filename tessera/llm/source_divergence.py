"""How far the word use of a language's sources lies apart.

Every source of a language gives each term a probability, which depends only on
how often the term occurs there.  The terms of a source with equal counts are
therefore kept together, as bits of 64-bit numbers.  For two sources, the bits
that two counts share tell how many terms have just these counts, and that
number multiplies the distance of the two probabilities.  Terms that a source
lacks have no bits; what they add follows from the counts of all others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.hashing import slices
from tessera.llm.shared import staged, text_bytes
from tessera.sources import read_table

#: Terms: runs of letters A to Z and of all characters beyond ASCII.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")

#: Probabilities are counted in billionths.
WHOLE = 1_000_000_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document and term of it, with the number of occurrences."""
    for batch in batches:
        texts = text_bytes(batch.column(2))
        for start, end in slices(texts):
            row, terms, counts = [], [], []
            for i in range(start, end):
                # Lower-casing bytes leaves letters beyond ASCII alone.
                found = Counter(TERM.findall((texts[i] or b"").lower()))
                row += [i] * len(found)
                terms += found.keys()
                counts += found.values()
            of = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(of), batch.column(1).take(of), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                names=["lang", "source", "term", "n"])


def _share(n: str) -> Column:
    """Smoothed probability of a term with ``n`` occurrences among ``total``, in billionths."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20, 0)) * {WHOLE}) div greatest(total + 2 * v, 1)")


def _distance(p: str, q: str) -> Column:
    """Squared difference of two probabilities over their sum, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def divergences(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                least_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by the terms in ``least_documents`` or more of its documents.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has every
    other source of the language as ``item`` and the summed distance over all
    terms as ``value``.  Part ``term`` has the ``top`` terms that the source
    uses more than the language as a whole.  Ranks start at 1 for the largest
    value; ties go to the item that comes first.

    Null texts, languages and sources count as empty strings.  Repeated rows
    are documents of their own.  A language without common terms has pairs with
    value 0 and no terms.  An empty table gives no rows; other columns are not
    read.  A text is counted in one task, however long it is.
    """
    given = docs.select(F.coalesce(docs[lang], F.lit("")).alias("lang"), F.coalesce(docs[source], F.lit("")).alias("source"), docs[text].alias("text"))
    counts = staged(given.mapInArrow(_count_terms, "lang string, source string, term string, n long")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.count("*").alias("documents")), "term-counts")
    common = (counts.groupBy("lang", "term").agg(F.sum("n").alias("of_lang"), F.sum("documents").alias("documents"))
              .where(F.col("documents") >= least_documents))
    # Numbered by frequency, so that terms that share a 64-bit number have similar counts.
    common = staged(common.orderBy("lang", F.desc("of_lang"), "term").select("lang", "term", "of_lang", F.monotonically_increasing_id().alias("number")), "common-terms")
    held = staged(counts.join(common, ["lang", "term"]).select("lang", "source", "term", "n", "of_lang", "number"), "source-terms")

    langs = common.groupBy("lang").agg(F.count("*").alias("v"), F.sum("of_lang").alias("lang_total"))
    sources = (given.select("lang", "source").distinct()
               .join(held.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
               .join(langs, "lang", "left").na.fill(0, ["total", "v", "lang_total"]))
    # Written, so that the planner knows its size when it chooses joins.
    sources = staged(sources.withColumn("p0", _share("0")), "sources")
    known = held.join(sources, ["lang", "source"]).withColumn("p", _share("n"))

    bits = F.expr("bit_or(shiftleft(1L, cast(number & 63 as int)))")
    levels = staged(known.groupBy("lang", F.shiftright("number", 6).alias("block"), "source", "n", "p", "p0").agg(bits.alias("terms")), "levels")
    a, b = levels.alias("a"), levels.alias("b")
    # Both terms present: their distance, less what the sums over single sources below count for them.
    more = _distance("a.p", "b.p") - _distance("a.p", "b.p0") - _distance("a.p0", "b.p") + _distance("a.p0", "b.p0")
    joint = (a.join(b, F.expr("a.lang = b.lang and a.block = b.block and a.source < b.source and (a.terms & b.terms) <> 0"))
             .groupBy("a.lang", F.col("a.source").alias("one"), F.col("b.source").alias("two"))
             .agg(F.sum(F.expr("bit_count(a.terms & b.terms)") * more).alias("joint")))
    sizes = levels.groupBy("lang", "source", "p", "p0").agg(F.sum(F.expr("bit_count(terms)")).alias("terms"))
    others = sources.select("lang", F.col("source").alias("other"), F.col("p0").alias("other_p0"))
    alone = (sizes.join(others, "lang").where("source <> other").groupBy("lang", "source", "other")
             .agg(F.sum(F.col("terms") * (_distance("p", "other_p0") - _distance("p0", "other_p0"))).alias("alone")))
    both = staged(alone.select("lang", F.least("source", "other").alias("one"), F.greatest("source", "other").alias("two"), F.col("alone").alias("value"))
                  .unionByName(joint.withColumnRenamed("joint", "value")).groupBy("lang", "one", "two").agg(F.sum("value").alias("value")), "source-pairs")
    pairs = (sources.join(others, "lang").where("source <> other")
             .withColumns({"one": F.least("source", "other"), "two": F.greatest("source", "other")})
             .join(both, ["lang", "one", "two"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"),
                     (F.coalesce("value", F.lit(0)) + F.col("v") * _distance("p0", "other_p0")).alias("value")))
    ordered = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(ordered))

    whole = F.expr(f"1 + (cast(of_lang + 2 as decimal(20, 0)) * {WHOLE}) div (lang_total + 2 * v)")
    typical = (known.withColumn("q", whole).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))
               .withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= top))
    return pairs.unionByName(typical)


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return divergences(read_table(spark, root, "documents"))
