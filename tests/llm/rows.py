"""Small document tables, invented for the tests, with rows that break careless code."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                     StructField("source", StringType()), StructField("shard", StringType())])
COMMON = "All rights reserved by the example site."
BODY = " ".join(f"word{i} is here" for i in range(60))
ODD = [
    (1, BODY, "s1", "x"), (2, BODY, "s2", "x"), (3, BODY + " end", "s3", None), (3, BODY + " end", "s3", None),
    (4, None, "s1", "x"), (5, "", None, "x"), (6, " \n\t ", "s4", "x"), (None, "no id at all here", "s5", "x"),
    (7, "One", "s1", "x"), (7, "Two", "s2", "x"), (8, "é ü 漢字 😀 naïve " * 3, "s6", "x"),
    (9, "a" * 3000 + " b" * 3000, "s7", "x"), (10, BODY.replace("word7 ", "other "), "s8", "x"),
    *[(20 + i, f"Text number {i} of its own kind\n{COMMON}\n  {COMMON}", f"site{i}", "x") for i in range(12)]]


def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
