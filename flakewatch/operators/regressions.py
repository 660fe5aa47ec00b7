"""Regressions: a test passed for a while, then failed for a while.

Both stretches can run over many segments of a test's history (see :mod:`flakewatch.operators.sequence`).
Inside a segment, windows find for each first failure the last row before it that did not pass
and the first row after it that did not fail. Most first failures are decided by that. Only those that can
still count go on, beside each segment's last row, which sums up the segment: where a segment ends
before a streak does, running extremes over the last rows supply the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flakewatch.functions.columns import failed_flag, passed_flag
from flakewatch.operators.scoring import named
from flakewatch.operators.sequence import LONG_SEGMENT, SEGMENT_COLUMNS, time_order, with_segments
from flakewatch.schemas import TEST_KEY

MIN_STREAK = 3

_SEGMENT = [*TEST_KEY, *SEGMENT_COLUMNS]


def _reversed(order: list[str]) -> list:
    return [F.col(c).desc_nulls_first() for c in order]


def _marked_rows(history: DataFrame) -> DataFrame:
    """Rows that begin or end a streak of failures or end their segment, with the nearest such rows in the segment.

    ``rn`` is the place in the segment. All other rows only count, and their number shows in the places of those kept.
    """
    in_project = named(history).dropna(subset=["owner", "repo"])
    rows = with_segments(in_project, hours=LONG_SEGMENT).withColumns({"passed": passed_flag(), "failed": failed_flag()})
    ahead = Window.partitionBy(*_SEGMENT).orderBy(*time_order())
    back = Window.partitionBy(*_SEGMENT).orderBy(*_reversed(["run_at", "run_id", "position", "id"]))
    rows = rows.withColumn("rn", F.row_number().over(ahead)).withColumns(
        {
            "is_last": F.lead(F.lit(True)).over(ahead).isNull(),
            "previous_failed": F.lag("failed").over(ahead),
            "previous_commit": F.lag("commit_hash").over(ahead),
            "last_not_passed": F.max(F.when(~F.col("passed"), F.col("rn"))).over(ahead.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    rows = rows.where((F.col("rn") == 1) | F.col("is_last") | ~F.col("failed").eqNullSafe(F.col("previous_failed")))
    end = F.when(~F.col("failed"), F.struct(F.col("rn").cast("long").alias("seq"), "run_id", "commit_hash"))
    rows = rows.withColumn("end", end).withColumn("first_end", F.min("end").over(ahead.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.withColumn("next_end", F.min("end").over(back.rowsBetween(Window.unboundedPreceding, -1)))


def _moved(end: str) -> Column:
    """A streak's end with its place in the test instead of the segment."""
    return F.when(F.col(end).isNotNull(), F.struct((F.col(f"{end}.seq") + F.col("offset")).alias("seq"), f"{end}.run_id", f"{end}.commit_hash"))


def _segments(rows: DataFrame, min_streak: int = MIN_STREAK) -> DataFrame:
    """The last row of each segment and the first failures that can still count, with what lies outside their segment.

    That is the number of the test's rows before the segment and in all, and the nearest streak ends outside it.
    """
    starts = F.col("failed") & ((F.col("rn") == 1) | ~F.col("previous_failed"))
    passes, failures = F.col("rn") - 1 - F.col("last_not_passed"), F.col("next_end.seq") - F.col("rn")
    enough = F.coalesce(passes >= min_streak, F.lit(True)) & F.coalesce(failures >= min_streak, F.lit(True))
    rows = rows.withColumn("starts", F.coalesce(starts & enough, F.lit(False))).where("starts OR is_last")
    # What is decided inside its segment needs no other row, so a test with many regressions is not gathered in one task.
    decided = ~F.col("is_last") & passes.isNotNull() & failures.isNotNull()
    whole = Window.partitionBy(*TEST_KEY, "decided_in")
    # In either direction a segment's last row comes after its other rows, which so see other segments only.
    earlier = whole.orderBy(*SEGMENT_COLUMNS, "rn")
    later = whole.orderBy(*(F.desc(c) for c in SEGMENT_COLUMNS), "rn")
    earlier_rows, later_rows = (w.rowsBetween(Window.unboundedPreceding, -1) for w in (earlier, later))
    last = F.col("is_last")
    not_passed = F.greatest("last_not_passed", F.when(~F.col("passed"), F.col("rn")))
    placed = rows.withColumn("decided_in", F.when(decided, F.struct(*SEGMENT_COLUMNS))).withColumns(
        {"offset": F.coalesce(F.sum(F.when(last, F.col("rn"))).over(earlier_rows), F.lit(0)), "total": F.sum(F.when(last, F.col("rn"))).over(whole)}
    )
    return placed.withColumns(
        {
            "earlier_not_passed": F.max(F.when(last, not_passed + F.col("offset"))).over(earlier_rows),
            "later_end": F.min(F.when(last, _moved("first_end"))).over(later_rows),
            "earlier_commit": F.last(F.when(last, F.struct("commit_hash")), ignorenulls=True).over(earlier_rows)["commit_hash"],
        }
    )


def regressions(history: DataFrame, min_streak: int = MIN_STREAK) -> DataFrame:
    """One row per streak of at least ``min_streak`` failures right after one of at least ``min_streak`` passes.

    It names the run and commit that broke the test, the last good commit, and the run and commit that
    repaired it (null while the test still fails). Rows stored twice count twice; rows without a name or a project are ignored.
    """
    found = _segments(_marked_rows(history), min_streak).where("starts")
    seq = F.col("offset") + F.col("rn")
    last_not_passed = F.coalesce(F.col("last_not_passed") + F.col("offset"), "earlier_not_passed", F.lit(0))
    found = found.withColumn("end", F.coalesce(_moved("next_end"), "later_end"))
    found = found.withColumns(
        {"passes": seq - 1 - last_not_passed, "failures": (F.coalesce("end.seq", F.col("total") + 1) - seq).cast("bigint")}
    )
    return found.where((F.col("passes") >= min_streak) & (F.col("failures") >= min_streak)).select(
        "id",
        *TEST_KEY,
        F.col("run_id").alias("broke_run_id"),
        F.col("run_at").alias("broke_at"),
        F.col("commit_hash").alias("suspect_commit"),
        F.when(F.col("rn") == 1, F.col("earlier_commit")).otherwise(F.col("previous_commit")).alias("last_good_commit"),
        "failures",
        F.col("end.run_id").alias("fixed_run_id"),
        F.col("end.commit_hash").alias("fixed_commit"),
    )


REGRESSIONS_SQL = f"""
WITH ordered AS (
    SELECT *, row_number() OVER w AS seq, lag(commit_hash) OVER w AS before,
           coalesce(lag(status) OVER w <> status, TRUE) AS starts
    FROM test_runs WHERE test_name IS NOT NULL
    WINDOW w AS (PARTITION BY owner, repo, test_name ORDER BY run_at NULLS LAST, run_id, position, id)
), streaks AS (
    SELECT *, lead(seq) OVER w - seq AS length, lag(seq) OVER w AS previous, lead(run_id) OVER w AS next_run, lead(commit_hash) OVER w AS next_commit,
           lag(status) OVER w AS previous_status
    FROM ordered WHERE starts
    WINDOW w AS (PARTITION BY owner, repo, test_name ORDER BY seq)
), sizes AS (
    SELECT owner, repo, test_name, count(*) AS total FROM ordered GROUP BY ALL
)
SELECT id, owner, repo, test_name, run_id AS broke_run_id, timezone('UTC', run_at) AS broke_at, commit_hash AS suspect_commit,
       before AS last_good_commit, coalesce(length, total - seq + 1) AS failures, next_run AS fixed_run_id, next_commit AS fixed_commit
FROM streaks JOIN sizes USING (owner, repo, test_name)
WHERE status = 'Failed' AND previous_status = 'Passed' AND seq - previous >= {MIN_STREAK} AND coalesce(length, total - seq + 1) >= {MIN_STREAK}
"""
