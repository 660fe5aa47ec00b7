"""Per-test statistics kept current while history rows arrive, in any order.

The source is a file stream over a history table folder (new Parquet files are new
rows). Each statistic is a Structured Streaming query whose progress and state live
in its checkpoint, writing its changes to a changelog table (see
:mod:`flakewatch.streaming.changelog`) inside ``foreachBatch``; a restart resumes
from the checkpoint, and a replayed batch rewrites its own changelog folder.

* Order-free statistics (run stats, failure hours, duration and time scores) are
  native streaming aggregations in update mode.
* Order-dependent statistics (flips, last status and streak, the ranked report)
  keep a summary per test and segment of time: a late row only
  re-summarises its own segment, and the touched tests are re-stitched from the
  stored segment summaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flakewatch.functions.columns import failed_flag, passed_flag, utc_hour
from flakewatch.operators.history_checks import same_commit_flips
from flakewatch.operators.ingest import size_checked_broadcast
from flakewatch.operators.scoring import (
    MIN_FAILURES,
    MIN_RUNS,
    SATURATION_MS,
    duration_score_expr,
    flip_score_expr,
    score_totals,
    time_score_expr,
)
from flakewatch.plans.report import _project_rank
from flakewatch.session import path_exists
from flakewatch.operators.sequence import (
    LONG_SEGMENT,
    SEGMENT_COLUMNS,
    join_segments,
    last_status,
    ordered_rows,
    stitch_segments,
    summarize_segments,
    test_totals,
    with_segments,
)
from flakewatch.schemas import HISTORY, REPORT_COLUMNS, TEST_KEY
from flakewatch.streaming import changelog

DEFAULT_TRIGGER = {"availableNow": True}


def history_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """New history rows as a stream: every Parquet file matching ``file_glob`` landing in ``folder``."""
    reader = spark.readStream.schema(HISTORY).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(
    frame: DataFrame, on_batch: Callable, checkpoint: str, output_mode: str = "update", trigger: dict | None = None
) -> StreamingQuery:
    return (
        frame.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(on_batch)
        .start()
    )


def _named(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("test_name").isNotNull())


# Order-free statistics -----------------------------------------------------------------------


def run_stats_stream(stream: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep executions, passes and pass rate per test current."""
    totals = _named(stream).groupBy(*TEST_KEY).agg(
        F.count(F.lit(1)).alias("total_runs"), F.count(F.when(passed_flag(), 1)).alias("passes")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changelog.write_changes(batch.withColumn("pass_rate", F.col("passes") / F.col("total_runs")), batch_id, result_path)

    return _start(totals, on_batch, checkpoint, trigger=trigger)


def failure_hours_stream(stream: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep failures per test and UTC hour of day current; late rows simply add to their hour."""
    counts = (
        _named(stream)
        .where(failed_flag())
        .groupBy(*TEST_KEY, utc_hour("run_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changelog.write_changes(batch, batch_id, result_path)

    return _start(counts, on_batch, checkpoint, trigger=trigger)


def duration_score_stream(
    stream: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None, saturation_ms: float = SATURATION_MS
) -> StreamingQuery:
    """Keep each test's slow-failure score current from running sums per status."""
    sums = _named(stream).groupBy(*TEST_KEY).agg(
        F.count(F.when(passed_flag(), F.col("duration_ms"))).alias("timed_passes"),
        F.sum(F.when(passed_flag(), F.col("duration_ms"))).alias("pass_ms"),
        F.count(F.when(failed_flag(), F.col("duration_ms"))).alias("timed_failures"),
        F.sum(F.when(failed_flag(), F.col("duration_ms"))).alias("fail_ms"),
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        scored = batch.select(*TEST_KEY, duration_score_expr(saturation_ms=saturation_ms).alias("duration_score"))
        changelog.write_changes(scored, batch_id, result_path)

    return _start(sums, on_batch, checkpoint, trigger=trigger)


def time_score_stream(
    stream: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None, min_failures: int = MIN_FAILURES
) -> StreamingQuery:
    """Keep each test's failure-hour clustering current: 24 hourly failure counters per test."""
    hour = utc_hour("run_at")
    failed = failed_flag()
    hourly = [F.count(F.when(failed & (hour == h), 1)).alias(f"h{h:02d}") for h in range(24)]
    counters = _named(stream).groupBy(*TEST_KEY).agg(F.count(F.when(failed, 1)).alias("failures"), *hourly)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        busiest = F.greatest(*[F.col(f"h{h:02d}") for h in range(24)])
        scored = batch.withColumn("max_hour_failures", F.when(busiest > 0, busiest)).select(
            *TEST_KEY, "failures", time_score_expr(min_failures=min_failures).alias("time_score")
        )
        changelog.write_changes(scored, batch_id, result_path)

    return _start(counters, on_batch, checkpoint, trigger=trigger)


# Order-dependent statistics: segment summaries ------------------------------------------------


def segment_stream(
    stream: DataFrame,
    work_path: str,
    checkpoint: str,
    derive: Callable[[SparkSession, DataFrame, DataFrame, int], None],
    trigger: dict | None = None,
    hours: int = 1,
) -> StreamingQuery:
    """Maintain per-segment summaries under ``work_path`` and call ``derive`` for the touched tests.

    Each batch appends its rows to the stream's row store (one folder per batch),
    re-summarises only the segments it touched from all stored rows of those
    segments, writes the new summaries to the segment changelog and finally calls
    ``derive(spark, stitched, touched, batch_id)`` with the stitched current segments
    of every touched test. All of it is native Spark; no per-group Python runs.
    A segment spans ``hours`` hours, which must stay the same over restarts.
    """
    rows_path = f"{work_path.rstrip('/')}/rows"
    segments_path = f"{work_path.rstrip('/')}/segments"
    seg_key = [*TEST_KEY, *SEGMENT_COLUMNS]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        written = changelog.write_changes(with_segments(_named(batch), hours=hours), batch_id, rows_path)
        # Batch ids start at 0, so the first batch (also when replayed) finds no earlier
        # rows or summaries: everything stored is its own, and every segment is touched.
        first = batch_id == 0
        if first:
            affected = written.drop("batch_id")
        else:
            touched_segments = size_checked_broadcast(written.select(*seg_key).distinct())
            stored = spark.read.schema(written.schema).parquet(rows_path).drop("batch_id")
            affected = join_segments(stored, touched_segments, TEST_KEY, "left_semi")
        tiebreak = ("id",)
        rows = ordered_rows(affected.drop(*SEGMENT_COLUMNS), TEST_KEY, tiebreak, hours=hours)
        summaries = changelog.write_changes(summarize_segments(rows, TEST_KEY), batch_id, segments_path)
        touched = summaries.select(*TEST_KEY).distinct()
        if first:
            mine = summaries.drop("batch_id")
        else:
            current = changelog.current(spark, segments_path, seg_key)
            mine = current.join(size_checked_broadcast(touched), list(TEST_KEY), "left_semi")
        derive(spark, stitch_segments(mine, TEST_KEY), touched, batch_id)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(on_batch)
        .start()
    )


def flip_score_stream(stream: DataFrame, result_path: str, work_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each test's flip score current; a late row changes the flips on both sides of it."""

    def derive(spark, stitched, touched, batch_id):
        totals = test_totals(stitched, TEST_KEY)
        scored = totals.select(*TEST_KEY, "total_runs", "flips", flip_score_expr().alias("flip_score"))
        changelog.write_changes(scored, batch_id, result_path)

    return segment_stream(stream, work_path, checkpoint, derive, trigger, LONG_SEGMENT)


def last_status_stream(stream: DataFrame, result_path: str, work_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each test's latest status and streak current, late runs included."""

    def derive(spark, stitched, touched, batch_id):
        changelog.write_changes(last_status(stitched, TEST_KEY), batch_id, result_path)

    return segment_stream(stream, work_path, checkpoint, derive, trigger, LONG_SEGMENT)


def flakiness_report_stream(
    stream: DataFrame,
    result_path: str,
    work_path: str,
    checkpoint: str,
    top: int = 5,
    min_runs: int = MIN_RUNS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep every project's ``top`` flakiest tests current.

    Each batch rescores the touched tests, then re-ranks only the touched projects
    and replaces those projects' rows in the report changelog.
    """
    scores_path = f"{work_path.rstrip('/')}/scores"

    def derive(spark, stitched, touched, batch_id):
        scored = score_totals(test_totals(stitched, TEST_KEY))
        changelog.write_changes(scored, batch_id, scores_path)
        projects = touched.select("owner", "repo").distinct()
        every = changelog.current(spark, scores_path, list(TEST_KEY))
        mine = every.join(size_checked_broadcast(projects), ["owner", "repo"], "left_semi")
        qualified = mine.where(F.col("total_runs") >= F.lit(min_runs))
        ranked = qualified.withColumn("rank", _project_rank()).where(F.col("rank") <= F.lit(top))
        changelog.write_changes(ranked.select(*REPORT_COLUMNS), batch_id, result_path)

    return segment_stream(stream, work_path, checkpoint, derive, trigger)


# Results -----------------------------------------------------------------------------------------


def current_report(spark: SparkSession, result_path: str) -> DataFrame:
    """The report as of the latest batch that touched each project."""
    if not path_exists(spark, result_path):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return changelog.current_groups(spark, result_path, ["owner", "repo"]).select(*REPORT_COLUMNS)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("owner", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("total_runs", T.LongType()),
        T.StructField("pass_rate", T.DoubleType()),
        T.StructField("flip_score", T.DoubleType()),
        T.StructField("duration_score", T.DoubleType()),
        T.StructField("time_score", T.DoubleType()),
        T.StructField("composite_score", T.DoubleType()),
    ]
)


def same_commit_flips_stream(stream: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the tests that both passed and failed on one commit current.

    Each batch stores its rows and counts anew the (commit, test) groups it touched, from all their
    stored rows. Only groups with both results are kept; the others are counted again when rows come.
    """
    key = ("owner", "repo", "commit_hash", "test_name")
    rows_path = f"{result_path.rstrip('/')}_rows"
    rows = stream.where(F.col("test_name").isNotNull() & F.col("commit_hash").isNotNull()).select(*key, "run_id", "status", "run_at")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        written = changelog.write_changes(batch, batch_id, rows_path)
        # Batch ids start at 0: the first batch, also when replayed, finds no earlier rows.
        if batch_id > 0:
            touched = size_checked_broadcast(written.select(*key).distinct())
            stored = batch.sparkSession.read.schema(written.schema).parquet(rows_path).drop("batch_id")
            written = stored.join(touched, list(key), "left_semi")
        changelog.write_changes(same_commit_flips(written), batch_id, result_path)

    return _start(rows, on_batch, checkpoint, "append", trigger)


def current_same_commit_flips(spark: SparkSession, result_path: str) -> DataFrame:
    key = ["owner", "repo", "commit_hash", "test_name"]
    rows = changelog.current(spark, result_path, key)
    return rows.where((F.col("passes") > 0) & (F.col("failures") > 0)).select(
        *key, "runs", "passes", "failures", "first_run_at", "last_run_at"
    )
