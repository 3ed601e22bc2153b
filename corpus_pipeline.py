"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written and read again as the next stage's documents:

1. quality rules drop documents that the rules learned from labels reject;
2. exact deduplication leaves one row of each text;
3. near deduplication leaves one document of each SimHash group;
4. the source mix repeats or skips documents so that sources reach their target weights;
5. packing cuts the documents into pieces of at most 1024 token ids and places them in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from margin_engine.llm import decision_list, exact_dedup, packing, simhash, source_mix, tokens
from margin_engine.llm.texts import read_table
from margin_engine.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decision_list.keep_good(docs, read_table(spark, data_dir, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return source_mix.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(tokens.tokenized_pieces(docs)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents; returns the placed pieces with their token ids."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
