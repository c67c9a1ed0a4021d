"""Loading the lake's source tables from a data folder.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Known
tables are read with their explicit schema so that column pruning and
filter pushdown reach the Parquet scan and no inference pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglake.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table; known tables get their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def bronze_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_listings")


def result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_pages")


def search_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_targets")


def labelled_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_titles")
