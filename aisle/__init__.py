"""aisle: a Spark-native catalog ingestion engine.

It turns captured shop web pages and API responses into clean catalog
tables: it finds root categories in home-page links, expands them into the
category tree, picks leaf categories, flattens their product listings,
reports what it had to skip, and loads category and product tables where the
first row per key wins and reloading changes nothing.

Packages:
  sources    readers for capture tables, product folders, snapshots and feeds
  functions  column expressions: JSON values, URL keys, HTML links, text
  operators  DataFrame -> DataFrame building blocks
  plans      end-to-end jobs, each ``job(spark, data_dir)``
  streaming  Structured Streaming versions of the capture jobs
"""

__all__ = ["session"]
