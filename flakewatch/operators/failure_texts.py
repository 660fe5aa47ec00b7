"""Failures grouped by what their error texts have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flakewatch.functions.columns import archive_key_from_path
from flakewatch.operators.ingest import size_checked_broadcast
from flakewatch.sources.archives import case_failures


def signature(text: str | Column) -> Column:
    """An error text with each number as ``#`` and each run of white space as one space, none at the ends."""
    numbers = F.regexp_replace(text, "[0-9]+", "#")
    return F.trim(F.regexp_replace(numbers, "[ \t\r\n]+", " "))


def failure_signatures(archives: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per project and error text: its failures, tests and archives, and when the first and last of them landed.

    An archive counts for every project that lists it, once however often it is listed. Failures are added
    up per archive, text and test before they meet the listing, and long texts travel as their hash.
    """
    failures = case_failures(archives).withColumn("signature", signature("failure"))
    failures = failures.withColumn("text", F.sha2("signature", 256)).groupBy("artifact_key", "text", "test_name")
    failures = failures.agg(F.count(F.lit(1)).alias("n"), F.first("signature").alias("signature")).checkpoint()
    landed = archives.groupBy(archive_key_from_path("path").alias("artifact_key")).agg(
        F.min("modificationTime").alias("first_landed"), F.max("modificationTime").alias("last_landed")
    )
    listed = listing.where(F.col("artifact_key").isNotNull()).select("owner", "repo", "artifact_key").distinct()
    entries = size_checked_broadcast(listed.join(landed, "artifact_key"))
    groups = failures.drop("signature").join(entries, "artifact_key").groupBy("owner", "repo", "text").agg(
        F.sum("n").alias("failures"),
        F.count_distinct("test_name").alias("tests"),
        F.count_distinct("artifact_key").alias("archives"),
        F.min("first_landed").alias("first_landed_at"),
        F.max("last_landed").alias("last_landed_at"),
    )
    texts = failures.groupBy("text").agg(F.first("signature").alias("signature"))
    return groups.join(texts, "text").select(
        "owner", "repo", "signature", "failures", "tests", "archives", "first_landed_at", "last_landed_at"
    )
