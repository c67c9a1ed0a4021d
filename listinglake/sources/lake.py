"""Reads and writes of the bronze / silver / gold lake.

* Bronze: UTF-8 JSON Lines, partitioned by ``listing_type`` and
  ``scrape_date``.
* Silver: Parquet, partitioned the same way.
* Gold: small Parquet tables, replaced whole, plus one-file CSV exports.

Day-level writes replace whole days: rerunning a day never appends it twice,
and rows that are gone from its input are gone from the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listinglake.sources.schemas import BRONZE, SILVER
from listinglake.sources.workspace import checkpointed, new_dir

PARTITION_COLUMNS = ["listing_type", "scrape_date"]

# Microsecond timestamps with an explicit offset, so JSON round trips are exact.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_or_none(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """A Parquet table, or None if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_days(spark: SparkSession, path: str, start: dt.date | str | None = None, end: dt.date | str | None = None) -> list[dt.date]:
    """Days of an inclusive range that a partitioned Parquet table has rows of."""
    table = read_or_none(spark, path, "scrape_date date")
    if table is None:
        return []
    return sorted(r["scrape_date"] for r in in_range(table, start, end).select("scrape_date").distinct().collect())


def in_range(df: DataFrame, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """Rows of an inclusive range of days; None leaves an end open."""
    if start is not None:
        df = df.filter(F.col("scrape_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col("scrape_date") <= F.lit(end).cast("date"))
    return df


def _partitions_of_days(spark: SparkSession, path: str, file_format: str, days: set[str]) -> set[tuple]:
    """The (listing_type, scrape_date) values of some days that a table has rows of; other days are not listed."""
    folders = f"{path}/listing_type=*/scrape_date={{{','.join(sorted(days))}}}"
    reader = spark.read.schema("listing_type string, scrape_date date").option("basePath", path)
    try:
        table = reader.format(file_format).load(folders)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {tuple(r) for r in table.select(*PARTITION_COLUMNS).distinct().collect()}


def _exists(spark: SparkSession, path: str, file_format: str) -> bool:
    try:
        spark.read.schema("listing_type string").format(file_format).load(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def replace_days(df: DataFrame, path: str, file_format: str, days: Sequence[dt.date | str] | None = None, **options) -> None:
    """Replace whole days of a table partitioned by type and day: those of ``df`` and ``days``.

    A dynamic overwrite touches only partitions that the new rows have.  A
    partition of a replaced day that has no rows any more is therefore
    overwritten with an empty one.  Once the table exists the rows are staged
    first, so that they are computed once.
    """
    spark = df.sparkSession
    before = set()
    if _exists(spark, path, file_format):
        stage = new_dir(spark, "stage")
        df.write.parquet(stage)
        df = spark.read.schema(df.schema).parquet(stage)
        new = {tuple(r) for r in df.select(*PARTITION_COLUMNS).distinct().collect()}
        replaced = {str(day) for _, day in new} | {str(day) for day in days or ()}
        before = _partitions_of_days(spark, path, file_format, replaced) - new if replaced else set()
    write_partitions(df, path, file_format, **options)
    empty = df.drop(*PARTITION_COLUMNS).limit(0)
    for listing_type, day in sorted(before, key=str):
        folder = f"{path}/listing_type={quote(str(listing_type))}/scrape_date={day}"
        empty.write.mode("overwrite").format(file_format).save(folder)


def write_partitions(df: DataFrame, path: str, file_format: str, **options) -> None:
    """Replace exactly the partitions that ``df`` has rows of."""
    (
        _cluster_by_partition(df)
        .write.partitionBy(*PARTITION_COLUMNS)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .format(file_format)
        .save(path)
    )


def _cluster_by_partition(df: DataFrame) -> DataFrame:
    """Give each write task the rows of few (listing_type, scrape_date) values.

    Without this, rows arrive hash-partitioned by some other key and every
    task writes a small file into every partition.  The rebalance hint
    shuffles by the partition columns and lets adaptive execution split a
    partition that is too large (a very big day) and merge small ones, so
    files stay few and of a reasonable size without a sampling pass.
    """
    return df.hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(*PARTITION_COLUMNS)


def write_bronze(df: DataFrame, path: str, days: Sequence[dt.date | str] | None = None) -> None:
    """Land bronze rows as JSON Lines per listing type and day (see ``replace_days``).

    Non-ASCII text is written as is; NULL fields are omitted and read back as
    NULL.
    """
    replace_days(df, path, "json", days, timestampFormat=JSON_TIMESTAMP_FORMAT, encoding="UTF-8")


def read_bronze(spark: SparkSession, path: str, schema: StructType = BRONZE) -> DataFrame:
    """Read landed bronze with its explicit schema (no inference pass).

    The library wrote these files, so a damaged line is an error; see
    ``read_bronze_day`` for a way to skip and report such lines.
    """
    return (
        spark.read.schema(schema)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
        .select(*schema.fieldNames())
    )


def read_bronze_day(spark: SparkSession, path: str, day: dt.date | str, schema: StructType = BRONZE) -> tuple[DataFrame, DataFrame]:
    """One day's landed rows, and the damaged lines among its files."""
    rows = (
        spark.read.schema(StructType([*schema.fields]).add("_damaged", "string"))
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("columnNameOfCorruptRecord", "_damaged")
        .json(path)
        .filter(F.col("scrape_date") == F.lit(day).cast("date"))
    )
    rows = checkpointed(rows)  # parsed once for both
    good = rows.filter(F.col("_damaged").isNull()).select(*schema.fieldNames())
    return good, rows.filter(F.col("_damaged").isNotNull()).select(*PARTITION_COLUMNS, "_damaged")


def write_silver(df: DataFrame, path: str, days: Sequence[dt.date | str] | None = None) -> None:
    """Write cleaned rows into the date-partitioned silver table (see ``replace_days``)."""
    replace_days(df, path, "parquet", days)


def _check_stored_types(
    spark: SparkSession, path: str, listing_type: str | None, start: dt.date | str | None, end: dt.date | str | None, schema: StructType
) -> None:
    """Raise TypeError if a file in range stores a column with another type than declared.

    Parquet scans widen numbers silently, so the types come from the files'
    footers, which Spark reads in parallel.
    """
    days = "*"
    if start is not None or end is not None:
        days = "{" + ",".join(map(str, stored_days(spark, path, start, end) or ["none"])) + "}"
    kind = "*" if listing_type is None else quote(listing_type)
    try:
        stored = spark.read.option("mergeSchema", True).parquet(f"{path}/listing_type={kind}/scrape_date={days}").schema
    except AnalysisException as problem:
        if problem.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return  # nothing stored in range
    declared = {field.name: field.dataType for field in schema}
    changed = [f"{f.name} {f.dataType.simpleString()}" for f in stored if declared.get(f.name, f.dataType) != f.dataType]
    if changed:
        raise TypeError(f"{path} stores columns with other types than declared: {', '.join(changed)}")


def read_silver(
    spark: SparkSession,
    path: str,
    listing_type: str | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    schema: StructType = SILVER,
) -> DataFrame:
    """Scan silver for one listing type and an inclusive date range.

    The filters are on partition columns, so only the partitions in range are
    listed and read.  Days written before a column was added read it as NULL
    (the declared schema is the union); a column whose stored type differs
    from the declared one is an error, also where Spark could widen it.
    """
    _check_stored_types(spark, path, listing_type, start_date, end_date, schema)
    df = spark.read.schema(schema).parquet(path)
    if listing_type is not None:
        df = df.filter(F.col("listing_type") == listing_type)
    return in_range(df, start_date, end_date).select(*schema.fieldNames())


def write_gold(df: DataFrame, path: str) -> None:
    """Replace a gold table."""
    df.write.mode("overwrite").parquet(path)


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Replace a CSV export with a header row.

    With ``single_file`` the rows pass through one writer task: meant for
    per-area gold tables, whose size is bounded by the number of areas, read
    by dashboards as one file.  Tables that grow with the listings are
    exported as a folder of part files, each with its header.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .csv(path)
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export back with its schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )
