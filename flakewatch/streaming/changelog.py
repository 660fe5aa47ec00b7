"""Keyed result tables kept current by appending changed rows, one folder per micro-batch.

Each micro-batch writes the rows it changed to ``<path>/batch_id=<n>`` with overwrite,
so a replayed batch (after a restart from the checkpoint) rewrites the same folder
and never duplicates rows. The current table holds, per key, the row of the latest
batch that wrote it; it is read with a mergeable ``max_by`` aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flakewatch.session import path_exists


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_changes(df: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Write one batch's changed rows; returns them read back from storage."""
    folder = batch_folder(path, batch_id)
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def current(spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """The latest row of every key. An absent table reads as empty when ``schema`` is given."""
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in (*key, "batch_id")]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("row"))
    return latest.select(*key, *[F.col(f"row.{c}").alias(c) for c in values])


def current_groups(spark: SparkSession, path: str, group: Sequence[str]) -> DataFrame:
    """All rows written for each group by the latest batch that wrote the group (whole-group replacement)."""
    changes = spark.read.parquet(path)
    newest = F.max("batch_id").over(Window.partitionBy(*group))
    return changes.withColumn("newest", newest).where(F.col("batch_id") == F.col("newest")).drop("newest", "batch_id")
