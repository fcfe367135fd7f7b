"""From raw documents to token ids, in stages that each leave a written table.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; ``run``
writes it as Parquet below the shared work folder and gives the re-read table
to the next stage, so a lost executor or a restart costs one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.byte_pairs import encode_texts, ranks_file
from tessera.llm.exact_copies import drop_exact_copies
from tessera.llm.languages import known_languages
from tessera.llm.mixing import mix_sources
from tessera.llm.near_copies import drop_near_copies
from tessera.llm.shared import staged
from tessera.sources import read_table


def recognised(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language the models recognise."""
    return known_languages(docs)


def distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each text."""
    return drop_exact_copies(docs)


def dissimilar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each group of near copies (five-word shingles, similarity 0.8)."""
    return drop_near_copies(docs)


def balanced(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources have equal shares, shuffled."""
    return mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with packed token ids."""
    return encode_texts(docs, ranks_file())


STAGES = [
    ("languages", recognised),
    ("exact copies", distinct),
    ("near copies", dissimilar),
    ("source mix", balanced),
    ("token ids", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
