"""From raw documents to packed training sequences, one written table after the other.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps,
the last one their places in the sequences.  Each result is written as Parquet
and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm import exact_copies, language, near_copies, queries, repeats
from estate_analytics.sources.tables import read_table
from estate_analytics.workspace import materialize

PASSAGE_BYTES, PASSAGE_WORDS = 240, 51


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without text in any language."""
    return language.in_known_language(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of over 50 words that occur more than once out of every text.

    Such passages are found by runs of 240 bytes, which 51 words hardly ever fall short of.
    """
    cut = repeats.cut_repeats(docs, length=PASSAGE_BYTES, least_words=PASSAGE_WORDS)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences of equal length."""
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
