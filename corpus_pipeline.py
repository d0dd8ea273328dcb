"""From raw documents to token counts: the steps that prepare a training corpus.

``STAGES`` are applied in order.  Each takes the documents its predecessor
kept, written as Parquet and read again, and returns those it keeps in turn;
the last one returns the tokenised corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm import bpe_codec, decontaminate, line_dedup, near_duplicates, quality
from aisle.llm.text import read_table, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules or look unlike good ones."""
    judged = quality.judge_documents(docs, read_table(spark, data_dir, "labels"))
    return judged.filter("kept").select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines that ten or more sources share out of the texts.

    A document that consists mostly of such lines stays whole for the next
    stage if it is one of many near copies.
    """
    cleaned = line_dedup.remove_shared_lines(docs, max_share=0.5, copies_only=True)
    changed = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    found = decontaminate.find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.filter("n_hit = 0").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes the documents, with digests that show the round trip was exact."""
    return bpe_codec.encode_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
