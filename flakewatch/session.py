"""Session helpers: recommended settings and the shared scratch folder.

Jobs that must cut lineage or stage intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all executors,
so lost executors never take staged data with them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Rows with a whole text each that Python functions get at a time.
TEXTS_IN_BATCH = 1000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def build_session(master: str | None = None, app_name: str = "flakewatch", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; an error if none is set."""
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder shared by all executors"
        )
    return directory


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one job's staged tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/flakewatch/{name}-{uuid.uuid4().hex[:12]}"


def small_batches(spark: SparkSession, rows: int = TEXTS_IN_BATCH) -> None:
    """From now on, hand Python functions at most so many rows at a time; a smaller limit of the session stays.

    Both the executor and its Python workers hold a batch several times over, outside the heap. With whole
    texts, the 10,000 rows that Spark takes by default are tens of megabytes each time.
    """
    limit = int(spark.conf.get(_BATCH_ROWS))
    if not 0 < limit <= rows:
        spark.conf.set(_BATCH_ROWS, str(rows))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
