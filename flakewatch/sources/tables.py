"""Readers for the stored tables, always against an explicit schema.

Each reader takes a path; nothing here knows where data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flakewatch.schemas import ARCHIVES, HISTORY, LISTING_PAGES, REPORT_REQUESTS
from flakewatch.session import path_exists


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table read with a fixed schema; columns come back in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history; a missing table reads as an empty one with the same columns."""
    if not path_exists(spark, path):
        return empty(spark, HISTORY)
    return read_parquet(spark, path, HISTORY)


def history_scan(history: DataFrame, owner: str, repo: str) -> DataFrame:
    """One project's history, every column but ``id``; runs stored twice are kept twice.

    On a table partitioned by owner and repo the filter prunes partitions.
    """
    project = (F.col("owner") == F.lit(owner)) & (F.col("repo") == F.lit(repo))
    return history.where(project).drop("id")


def read_listing_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed listing pages as a table: path, owner, repo, seq, landed_at, body."""
    return read_parquet(spark, path, LISTING_PAGES)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Landed archives as a table in the binary-file reader's shape."""
    return read_parquet(spark, path, ARCHIVES)


def read_report_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, REPORT_REQUESTS)


_LANDED_PAGE = r"owner=([^/]+)/repo=([^/]+)/([0-9]+)\.json$"


def landed_pages_from_files(raw: DataFrame) -> DataFrame:
    """Shape raw landed JSON files (text source, whole file per row) into listing pages.

    ``raw`` must come from ``spark.read.format("text").option("wholetext", True)`` (or
    the streaming equivalent) and carry ``_metadata``. Owner, repo and sequence number
    come from the ``listings/owner=<o>/repo=<r>/<seq>.json`` layout, the landing time
    from the file's modification time.
    """
    file_path = F.col("_metadata.file_path")
    rel = F.regexp_extract(file_path, r"(listings/.*)$", 1)
    return raw.select(
        F.when(rel == "", file_path).otherwise(rel).alias("path"),
        F.regexp_extract(file_path, _LANDED_PAGE, 1).alias("owner"),
        F.regexp_extract(file_path, _LANDED_PAGE, 2).alias("repo"),
        F.regexp_extract(file_path, _LANDED_PAGE, 3).cast("int").alias("seq"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_landed_page_files(spark: SparkSession, listings_dir: str) -> DataFrame:
    """Listing pages read straight from landed JSON files under ``listings_dir``."""
    raw = (
        spark.read.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .load(listings_dir)
        .select("value", "_metadata")
    )
    return landed_pages_from_files(raw)


def read_landed_archive_files(spark: SparkSession, archives_dir: str) -> DataFrame:
    """Archives read straight from landed ZIP files with the binary-file source."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", True)
        .load(archives_dir)
        .select(*ARCHIVES.fieldNames())
    )
