"""Export the loaded category and product tables to a relational database."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aisle.plans.loading import load_dim_category, load_product_folder, refreshed_folder
from aisle.plans.crawl import taxonomy_nodes
from aisle.session import work_path
from aisle.sources import jdbc
from aisle.sources import tables as T


def export_catalog_to_database(spark: SparkSession, data_dir: str, url: str, properties: dict,
                               num_partitions: int = 8) -> DataFrame:
    """Load both tables from the captures, then insert their new keys into the database.

    ``url`` and ``properties`` (user, password, driver) come from the
    caller; there is no default credential.  Returns the database's product
    table read back.
    """
    run = work_path(spark, "export_catalog_to_database")
    nodes = taxonomy_nodes(spark, data_dir)
    categories = load_dim_category(spark, data_dir, os.path.join(run, "dim_category"), nodes)
    products = load_product_folder(spark, refreshed_folder(spark, data_dir, nodes),
                                   os.path.join(run, "products"), T.stored_products(spark, data_dir),
                                   os.path.join(run, "logs"))
    jdbc.insert_new_keys(categories, url, "dim_category", "category_id", properties, num_partitions)
    jdbc.insert_new_keys(products, url, "products", "id", properties, num_partitions)
    return spark.read.jdbc(url, "products", properties=properties)
