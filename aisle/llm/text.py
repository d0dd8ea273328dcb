"""Helpers that several corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.session import work_path

# Maps the bytes of A-Z to a-z and leaves all others, so UTF-8 text stays valid.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written once to the shared work folder and read again.

    Later steps start from the files, so a lost executor costs no more than its own task.
    """
    path = work_path(frame.sparkSession, "corpus")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8 bytes with A-Z in lower case."""
    return (text or "").encode().translate(LOWER_ASCII).split()


def marked_items(found: DataFrame, marked: DataFrame) -> DataFrame:
    """For each ``_text`` key of ``found``, the set ``_marked`` of its ``item``s that ``marked`` lists.

    Both frames have one long ``item`` a row.  Keys without such items are absent.
    """
    return (found.select("_text", "item").join(marked.select("item"), "item", "left_semi")
            .groupBy("_text").agg(F.collect_set("item").alias("_marked")))
