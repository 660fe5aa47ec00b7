"""Segmented ordered scans over each test's executions.

Flip counting, streaks and status strings need every test's executions in time
order. A window partitioned by the test alone would put a test's whole history in
one task, and one test may hold a large share of all rows. Instead each test's
history is cut into *segments* that are contiguous in time order: one per UTC hour
of ``run_at`` or, for fewer summaries, per :data:`LONG_SEGMENT` hours, and, for rows
without ``run_at`` (which sort last), one per block of run ids. A window runs inside each segment; a second window, over one small summary
row per segment, stitches neighbouring segments together.

The summaries carry everything the scores need. The failures per hour of day come from
the segment's hour or, in longer segments, from a count per hour, so the whole flakiness plan needs one shuffle of the
history and one of the much smaller summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flakewatch.functions.columns import epoch_hour, failed_flag, passed_flag

SEGMENT_COLUMNS = ("seg_hour", "seg_block")
# The hour of rows without run_at, which come last. A value, not a null, so that segments join by plain equality.
NO_HOUR = 1 << 40
# The block of rows without run_at and run_id, which come after all others. As no segment column is ever null, a
# join needs no filter on one side only, and both sides read the same shuffled history.
NO_BLOCK = 1 << 60

# Hours per segment where no summary of a single hour is needed. Most tests run about once an hour, so summaries of
# single hours are as many as the rows; those of a week are few.
LONG_SEGMENT = 24 * 7

# Rows without run_at are ordered by run id; this many consecutive run ids form a segment.
DEFAULT_RUN_BLOCK = 1024


def time_order(tiebreak: Sequence[str] = ("id",)) -> list[Column]:
    """Execution order: run_at ascending with nulls last, run id, position, then tie-breakers."""
    cols = ["run_at", "run_id", "position", *tiebreak]
    return [F.col(c).asc_nulls_last() for c in cols]


def join_segments(left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the test key, which must not be null, and the segment columns; it reuses their partitioning."""
    return left.join(right, [*key, *SEGMENT_COLUMNS], how)


def segment_order() -> list[Column]:
    return [F.col(c).asc() for c in SEGMENT_COLUMNS]


def with_segments(df: DataFrame, run_block: int = DEFAULT_RUN_BLOCK, hours: int = 1) -> DataFrame:
    """Add the segment columns: the first UTC epoch hour of the segment of ``hours`` hours that holds run_at,
    or :data:`NO_HOUR` and a run-id block when it is null."""
    hour = epoch_hour("run_at")
    start = hour - F.pmod(hour, F.lit(hours)) if hours > 1 else hour
    return df.withColumn("seg_hour", F.coalesce(start, F.lit(NO_HOUR))).withColumn(
        "seg_block",
        F.when(F.col("run_at").isNull(), F.coalesce(F.floor(F.col("run_id") / F.lit(run_block)), F.lit(NO_BLOCK))).otherwise(F.lit(0)).cast("bigint"),
    )


def ordered_rows(
    df: DataFrame,
    key: Sequence[str],
    tiebreak: Sequence[str] = ("id",),
    run_block: int = DEFAULT_RUN_BLOCK,
    hours: int = 1,
) -> DataFrame:
    """Rows with their segment, rank ``rn`` inside it and the previous row's flag inside it.

    Adds ``passed`` (status exactly Passed), ``failed`` (status exactly Failed),
    ``rn`` and ``prev_passed_in_seg`` (null on a segment's first row).
    """
    seg = [*key, *SEGMENT_COLUMNS]
    w = Window.partitionBy(*seg).orderBy(*time_order(tiebreak))
    # Also without the windows, which a caller may not need, rows are dealt out before they are summed up: most
    # segments have few rows, and summing them up in each part of the input would only fill memory.
    return (
        with_segments(df, run_block, hours)
        .repartition(*seg)
        .withColumn("passed", passed_flag())
        .withColumn("failed", failed_flag())
        .withColumn("rn", F.row_number().over(w))
        .withColumn("prev_passed_in_seg", F.lag("passed").over(w))
    )


SUMMARY_FIELDS = (
    "n",
    "passes",
    "failures",
    "pass_ms",
    "fail_ms",
    "timed_passes",
    "timed_failures",
    "inner_flips",
    "first_passed",
    "last_passed",
    "trail",
    "last_run_id",
    "last_run_at",
    "last_status",
)
HOURLY_FAILURES = tuple(f"failures_{hour}" for hour in range(24))


def hourly_failures() -> list[Column]:
    """One count of failures per UTC hour of day."""
    hour = F.pmod(epoch_hour("run_at"), F.lit(24))
    return [F.count(F.when(F.col("failed") & (hour == h), 1)).alias(name) for h, name in enumerate(HOURLY_FAILURES)]


def summarize_segments(rows: DataFrame, key: Sequence[str], by_hour: bool = False) -> DataFrame:
    """One summary row per segment of :func:`ordered_rows` output (see :data:`SUMMARY_FIELDS`).

    ``trail`` counts the rows at the segment's end that share its last status. With ``by_hour``
    the failures are also counted per hour of day (:data:`HOURLY_FAILURES`), for segments longer than an hour.
    """
    seg = [*key, *SEGMENT_COLUMNS]
    pass_rn = F.coalesce(F.max(F.when(F.col("passed"), F.col("rn"))), F.lit(0))
    fail_rn = F.coalesce(F.max(F.when(~F.col("passed"), F.col("rn"))), F.lit(0))
    summary = rows.groupBy(*seg).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("passed"), 1)).alias("passes"),
        F.count(F.when(F.col("failed"), 1)).alias("failures"),
        F.sum(F.when(F.col("passed"), F.col("duration_ms"))).alias("pass_ms"),
        F.sum(F.when(F.col("failed"), F.col("duration_ms"))).alias("fail_ms"),
        F.count(F.when(F.col("passed"), F.col("duration_ms"))).alias("timed_passes"),
        F.count(F.when(F.col("failed"), F.col("duration_ms"))).alias("timed_failures"),
        F.count(F.when(F.col("prev_passed_in_seg") != F.col("passed"), 1)).alias("inner_flips"),
        F.min_by("passed", "rn").alias("first_passed"),
        F.max_by("passed", "rn").alias("last_passed"),
        pass_rn.alias("last_pass_rn"),
        fail_rn.alias("last_fail_rn"),
        F.max_by("run_id", "rn").alias("last_run_id"),
        F.max_by("run_at", "rn").alias("last_run_at"),
        F.max_by("status", "rn").alias("last_status"),
        *(hourly_failures() if by_hour else []),
    )
    trail = F.col("n") - F.when(F.col("last_passed"), F.col("last_fail_rn")).otherwise(F.col("last_pass_rn"))
    return summary.withColumn("trail", trail).select(*seg, *SUMMARY_FIELDS, *(HOURLY_FAILURES if by_hour else ()))


def stitch_segments(summary: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join each segment summary to its predecessor in the test's order.

    Adds ``prev_last_passed`` and ``prev_last_run_id`` (the previous segment's last
    row, null for the first segment), ``offset`` (rows of the test before this
    segment) and ``flips`` (changes inside the segment plus the one at its start).
    """
    w = Window.partitionBy(*key).orderBy(*segment_order())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return (
        summary.withColumn("prev_last_passed", F.lag("last_passed").over(w))
        .withColumn("prev_last_run_id", F.lag("last_run_id").over(w))
        .withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("bigint"))
        .withColumn(
            "flips",
            F.col("inner_flips")
            + F.when(F.col("prev_last_passed") != F.col("first_passed"), F.lit(1)).otherwise(F.lit(0)),
        )
    )


def segment_summaries(rows: DataFrame, key: Sequence[str], by_hour: bool = False) -> DataFrame:
    """Summaries of every segment, stitched to their predecessors."""
    return stitch_segments(summarize_segments(rows, key, by_hour), key)


def last_status(stitched: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key: the final row's status, run and time, and the streak of rows ending with that status."""
    ordered = Window.partitionBy(*key).orderBy(*segment_order())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    later = ordered.rowsBetween(1, Window.unboundedFollowing)
    s = stitched.withColumn("final_passed", F.last("last_passed").over(whole))
    breaks = (F.col("last_passed") != F.col("final_passed")) | (F.col("trail") < F.col("n"))
    s = s.withColumn("breaks", breaks).withColumn("later_break", F.coalesce(F.max("breaks").over(later), F.lit(False)))
    contribution = (
        F.when(F.col("later_break"), F.lit(0))
        .when(~F.col("breaks"), F.col("n"))
        .when(F.col("last_passed") == F.col("final_passed"), F.col("trail"))
        .otherwise(F.lit(0))
    )
    position = F.struct(*SEGMENT_COLUMNS)
    return s.groupBy(*key).agg(
        F.max_by("last_status", position).alias("last_status"),
        F.max_by("last_run_id", position).alias("last_run_id"),
        F.max_by("last_run_at", position).alias("last_run_at"),
        F.sum(contribution).cast("bigint").alias("streak"),
    )


def streak_borders(df: DataFrame, key: Sequence[str], tiebreak: Sequence[str] = ("id",)) -> DataFrame:
    """Rows without those whose neighbours in their segment both have the same status.

    Between the rows left, each test's status changes at the same places and between the same runs as before.
    """
    w = Window.partitionBy(*key, *SEGMENT_COLUMNS).orderBy(*time_order(tiebreak))
    status = F.col("status")
    inside = (F.lag("status").over(w) == status) & (F.lead("status").over(w) == status)
    rows = with_segments(df, hours=LONG_SEGMENT).withColumn("inside", inside)
    return rows.where(~F.coalesce("inside", F.lit(False))).select(*df.columns)


def row_transitions(
    df: DataFrame,
    key: Sequence[str],
    tiebreak: Sequence[str] = ("id",),
    run_block: int = DEFAULT_RUN_BLOCK,
) -> DataFrame:
    """Every row with its rank ``seq`` in its test and the previous row's ``prev_passed``/``prev_run_id``."""
    rows = ordered_rows(df, key, tiebreak, run_block, LONG_SEGMENT).withColumn(
        "prev_run_id_in_seg", F.lag("run_id").over(Window.partitionBy(*key, *SEGMENT_COLUMNS).orderBy(*time_order(tiebreak)))
    )
    stitch = segment_summaries(rows, key).select(
        *key, *SEGMENT_COLUMNS, "offset", "prev_last_passed", "prev_last_run_id"
    )
    joined = join_segments(rows, stitch, key, "inner")
    first = F.col("rn") == F.lit(1)
    return joined.select(
        *[c for c in rows.columns if c not in ("prev_passed_in_seg", "prev_run_id_in_seg")],
        (F.col("offset") + F.col("rn")).cast("bigint").alias("seq"),
        F.when(first, F.col("prev_last_passed")).otherwise(F.col("prev_passed_in_seg")).alias("prev_passed"),
        F.when(first, F.col("prev_last_run_id")).otherwise(F.col("prev_run_id_in_seg")).alias("prev_run_id"),
    )


def test_totals(summaries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per test: sums over its segments plus the busiest UTC hour of day for failures.

    Columns: the key, ``total_runs``, ``passes``, ``failures``, ``flips``,
    ``pass_ms``, ``fail_ms``, ``timed_passes``, ``timed_failures`` (executions with a
    known duration), ``max_hour_failures`` (null when no failure has a run_at).
    """
    sums = ("n", "passes", "failures", "flips", "pass_ms", "fail_ms", "timed_passes", "timed_failures")
    if HOURLY_FAILURES[0] in summaries.columns:
        busiest = F.greatest(*[F.sum(c) for c in HOURLY_FAILURES])
        busiest = F.when(busiest > 0, busiest)
    else:
        hour = F.when(F.col("seg_hour") < NO_HOUR, F.pmod(F.col("seg_hour"), F.lit(24)))
        summaries = summaries.groupBy(*key, hour.alias("hour")).agg(*[F.sum(c).alias(c) for c in sums])
        busiest = F.max(F.when(F.col("hour").isNotNull() & (F.col("failures") > 0), F.col("failures")))
    return summaries.groupBy(*key).agg(
        F.sum("n").cast("bigint").alias("total_runs"),
        F.sum("passes").cast("bigint").alias("passes"),
        F.sum("failures").cast("bigint").alias("failures"),
        F.sum("flips").cast("bigint").alias("flips"),
        F.sum("pass_ms").alias("pass_ms"),
        F.sum("fail_ms").alias("fail_ms"),
        F.sum("timed_passes").cast("bigint").alias("timed_passes"),
        F.sum("timed_failures").cast("bigint").alias("timed_failures"),
        busiest.alias("max_hour_failures"),
    )
