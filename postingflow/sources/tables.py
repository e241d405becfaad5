"""The stored tables of a dataset folder, read as Parquet.

Only the columns a plan uses are read: Catalyst prunes the rest at the scan
and pushes filters such as ``topic = 'test'`` into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_MESSAGES = "feed_messages"
DROP_FILES = "drop_files"
LEXICON = "lexicon"
CONSUMER_COMMITS = "consumer_commits"
POSTING_CURRENT = "posting_current"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
