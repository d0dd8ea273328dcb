"""Relational database sink: insert the rows whose key the database lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_keys(spark: SparkSession, url: str, table: str, key: str, properties: dict,
              num_partitions: int = 8) -> DataFrame | None:
    """The key column of ``table``, read in ``num_partitions`` ranges; None if absent."""
    try:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
            properties=properties).first()
    except Exception as exc:  # the table does not exist yet
        if "exist" in str(exc).lower() or "not found" in str(exc).lower():
            return None
        raise
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], f"{key} bigint")
    return spark.read.jdbc(url, f"(SELECT {key} FROM {table}) k", column=key,
                           lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=num_partitions, properties=properties)


def insert_new_keys(df: DataFrame, url: str, table: str, key: str, properties: dict,
                    num_partitions: int = 8, batch_size: int = 1000) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` the database table does not hold.

    Existing keys are read first (in parallel ranges) and removed with an
    anti join; the rest is written with ``num_partitions`` connections in
    batches of ``batch_size`` rows.  Each partition commits on its own, so a
    failed export is completed by running it again.  Credentials come only
    from ``properties``.
    """
    spark = df.sparkSession
    keys = read_keys(spark, url, table, key, properties, num_partitions)
    new = df if keys is None else df.join(keys, key, "left_anti")
    (new.repartition(num_partitions, F.col(key)).write
     .option("batchsize", str(batch_size))
     .jdbc(url, table, mode="append", properties=properties))
    return new
