"""Per-test statistics and the three flakiness scores.

A test is ``(owner, repo, test_name)`` with the name compared exactly; rows without
a name are stored but never scored. All functions take a history DataFrame with the
columns of :data:`flakewatch.schemas.HISTORY` and return a new DataFrame.

* flip score: status changes between consecutive executions in time order, divided
  by the number of consecutive pairs (0 for a single execution). Changes in either
  direction count, so a plain regression ``PPPFFF`` scores 1/5.
* duration score: how much slower the mean failure is than the mean pass, in
  seconds, capped at 1; 0 when failures are not slower or only one status occurs.
* time score: the share of failures that fall into the test's busiest UTC hour of
  day, pooled over all days; 0 below three failures. Failures without ``run_at``
  count in the divisor only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flakewatch.functions.columns import (
    DEFAULT_WEIGHTS,
    composite_score,
    failed_flag,
    passed_flag,
    utc_hour,
)
from flakewatch.operators.sequence import (
    DEFAULT_RUN_BLOCK,
    LONG_SEGMENT,
    ordered_rows,
    row_transitions,
    segment_summaries,
    test_totals,
)
from flakewatch.schemas import TEST_KEY

MIN_RUNS = 5
MIN_FAILURES = 3
SATURATION_MS = 1000.0


def named(history: DataFrame) -> DataFrame:
    """Rows that belong to a test: those with a name."""
    return history.where(F.col("test_name").isNotNull())


def default_tiebreak(history: DataFrame) -> tuple[str, ...]:
    return ("id",) if "id" in history.columns else ()


# Score expressions over per-test totals -------------------------------------------------


def flip_score_expr(flips: str = "flips", total: str = "total_runs") -> Column:
    return F.when(F.col(total) > 1, F.col(flips) / (F.col(total) - F.lit(1))).otherwise(F.lit(0.0))


def duration_score_expr(
    pass_ms: str = "pass_ms",
    passes: str = "timed_passes",
    fail_ms: str = "fail_ms",
    failures: str = "timed_failures",
    saturation_ms: float = SATURATION_MS,
) -> Column:
    mean_pass = F.col(pass_ms) / F.col(passes)
    mean_fail = F.col(fail_ms) / F.col(failures)
    slower = (F.col(passes) > 0) & (F.col(failures) > 0) & (mean_fail > mean_pass)
    return F.when(slower, F.least((mean_fail - mean_pass) / F.lit(float(saturation_ms)), F.lit(1.0))).otherwise(F.lit(0.0))


def time_score_expr(
    max_hour: str = "max_hour_failures", failures: str = "failures", min_failures: int = MIN_FAILURES
) -> Column:
    share = F.coalesce(F.col(max_hour), F.lit(0)) / F.col(failures)
    return F.when(F.col(failures) >= F.lit(min_failures), share).otherwise(F.lit(0.0))


# Simple aggregates ------------------------------------------------------------------------


def run_stats(history: DataFrame) -> DataFrame:
    """Executions, passes and pass rate per test, repeats included."""
    return (
        named(history)
        .groupBy(*TEST_KEY)
        .agg(F.count(F.lit(1)).alias("total_runs"), F.count(F.when(passed_flag(), 1)).alias("passes"))
        .withColumn("pass_rate", F.col("passes") / F.col("total_runs"))
    )


def failed_runs(history: DataFrame) -> DataFrame:
    """Failed executions, every column unchanged, nameless rows included."""
    return history.where(failed_flag())


def significant_tests(history: DataFrame, min_runs: int = MIN_RUNS) -> DataFrame:
    """The rows of tests with at least ``min_runs`` rows, unchanged."""
    rows = named(history)
    qualified = rows.groupBy(*TEST_KEY).count().where(F.col("count") >= F.lit(min_runs)).select(*TEST_KEY)
    return rows.join(qualified, list(TEST_KEY), "left_semi").select(*history.columns)


def duration_by_status(history: DataFrame) -> DataFrame:
    """Mean duration of passed and failed executions, side by side."""
    return named(history).groupBy(*TEST_KEY).agg(
        F.count(F.when(passed_flag(), 1)).alias("passed_rows"),
        F.avg(F.when(passed_flag(), F.col("duration_ms"))).alias("mean_passed_ms"),
        F.count(F.when(failed_flag(), 1)).alias("failed_rows"),
        F.avg(F.when(failed_flag(), F.col("duration_ms"))).alias("mean_failed_ms"),
    )


def duration_score(history: DataFrame, saturation_ms: float = SATURATION_MS) -> DataFrame:
    """How much slower failures are than passes, saturating at ``saturation_ms``."""
    sums = named(history).groupBy(*TEST_KEY).agg(
        F.count(F.when(passed_flag(), F.col("duration_ms"))).alias("timed_passes"),
        F.sum(F.when(passed_flag(), F.col("duration_ms"))).alias("pass_ms"),
        F.count(F.when(failed_flag(), F.col("duration_ms"))).alias("timed_failures"),
        F.sum(F.when(failed_flag(), F.col("duration_ms"))).alias("fail_ms"),
    )
    return sums.select(*TEST_KEY, duration_score_expr(saturation_ms=saturation_ms).alias("duration_score"))


def failure_hours(history: DataFrame) -> DataFrame:
    """Failures per test and UTC hour of day; failures without run_at form a null hour."""
    return (
        named(history)
        .where(failed_flag())
        .groupBy(*TEST_KEY, utc_hour("run_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def time_score(history: DataFrame, min_failures: int = MIN_FAILURES) -> DataFrame:
    """Share of failures in the busiest UTC hour of day, for every named test."""
    hourly = (
        named(history)
        .groupBy(*TEST_KEY, utc_hour("run_at").alias("hour"))
        .agg(F.count(F.when(failed_flag(), 1)).alias("failures"))
    )
    totals = hourly.groupBy(*TEST_KEY).agg(
        F.sum("failures").cast("bigint").alias("failures"),
        F.max(F.when(F.col("hour").isNotNull() & (F.col("failures") > 0), F.col("failures"))).alias("max_hour_failures"),
    )
    return totals.select(*TEST_KEY, "failures", time_score_expr(min_failures=min_failures).alias("time_score"))


def distinct_tests(history: DataFrame, min_runs: int = MIN_RUNS) -> DataFrame:
    """Exact number of distinct test names per project, and how many qualify for scoring."""
    per_test = history.groupBy("owner", "repo", "test_name").agg(F.count(F.lit(1)).alias("rows"))
    return per_test.groupBy("owner", "repo").agg(
        F.count("test_name").alias("tests"),
        F.count(F.when(F.col("test_name").isNotNull() & (F.col("rows") >= min_runs), 1)).alias("qualifying"),
    )


def approx_distinct_tests(history: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Estimated distinct test names per project with HyperLogLog++, one pass, no shuffle of names."""
    return history.groupBy("owner", "repo").agg(
        F.approx_count_distinct("test_name", rsd=relative_sd).cast("bigint").alias("approx_tests")
    )


# Ordered statistics -------------------------------------------------------------------


def status_transitions(history: DataFrame, tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Each named row with its rank in its test's time order and whether its status changed."""
    tb = default_tiebreak(history) if tiebreak is None else tuple(tiebreak)
    rows = row_transitions(named(history), TEST_KEY, tb)
    return rows.select(
        "id",
        *TEST_KEY,
        "seq",
        "passed",
        "prev_passed",
        F.coalesce(F.col("prev_passed") != F.col("passed"), F.lit(False)).alias("is_flip"),
    )


def test_summaries(
    history: DataFrame, tiebreak: Sequence[str] | None = None, run_block: int = DEFAULT_RUN_BLOCK
) -> DataFrame:
    """Per-test totals of the segmented scan (see :func:`flakewatch.operators.sequence.test_totals`)."""
    tb = default_tiebreak(history) if tiebreak is None else tuple(tiebreak)
    # Summaries of single hours would be almost as many as the rows.
    rows = ordered_rows(named(history), TEST_KEY, tb, run_block, LONG_SEGMENT)
    return test_totals(segment_summaries(rows, TEST_KEY, by_hour=True), TEST_KEY)


def flip_score(history: DataFrame, tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Flips and flip score of every named test."""
    totals = test_summaries(history, tiebreak)
    return totals.select(*TEST_KEY, "total_runs", "flips", flip_score_expr().alias("flip_score"))


def score_totals(
    totals: DataFrame,
    saturation_ms: float = SATURATION_MS,
    min_failures: int = MIN_FAILURES,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """All scores from per-test totals."""
    return (
        totals.withColumn("pass_rate", F.col("passes") / F.col("total_runs"))
        .withColumn("flip_score", flip_score_expr())
        .withColumn("duration_score", duration_score_expr(saturation_ms=saturation_ms))
        .withColumn("time_score", time_score_expr(min_failures=min_failures))
        .withColumn("composite_score", composite_score("flip_score", "duration_score", "time_score", weights))
    )


def merge_scores(
    history: DataFrame,
    tiebreak: Sequence[str] | None = None,
    saturation_ms: float = SATURATION_MS,
    min_failures: int = MIN_FAILURES,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """All three scores and the composite for every named test, with no minimum of executions."""
    scored = score_totals(test_summaries(history, tiebreak), saturation_ms, min_failures, weights)
    return scored.select(*TEST_KEY, "total_runs", "flip_score", "duration_score", "time_score", "composite_score")


def flagged_rows(history: DataFrame) -> DataFrame:
    """Every row with ``passed`` and ``failed``: case-sensitive tests of the status text."""
    return history.withColumn("passed", passed_flag()).withColumn("failed", failed_flag())


def run_hours(history: DataFrame) -> DataFrame:
    """Every row with the UTC hour of day (0-23) of its run time; null without one."""
    return history.withColumn("hour", utc_hour("run_at"))


def fill_missing_scores(history: DataFrame, min_runs: int = MIN_RUNS, min_failures: int = MIN_FAILURES) -> DataFrame:
    """Time scores of every qualifying test, 0.0 for tests that never failed.

    Scores are computed from failed rows only, so tests without failures are absent
    from them; a left join from the qualifying tests fills those in with zero. Both
    sides are one row per test.
    """
    tests = named(history).groupBy(*TEST_KEY).agg(F.count(F.lit(1)).alias("total_runs"))
    tests = tests.where(F.col("total_runs") >= F.lit(min_runs))
    hourly = (
        named(history)
        .where(failed_flag())
        .groupBy(*TEST_KEY, utc_hour("run_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_test = hourly.groupBy(*TEST_KEY).agg(
        F.sum("n").cast("bigint").alias("failures"),
        F.max(F.when(F.col("hour").isNotNull(), F.col("n"))).alias("max_hour_failures"),
    )
    scores = per_test.select(*TEST_KEY, "failures", time_score_expr(min_failures=min_failures).alias("time_score"))
    return tests.join(scores, list(TEST_KEY), "left").select(
        *TEST_KEY,
        "total_runs",
        F.coalesce(F.col("failures"), F.lit(0).cast("bigint")).alias("failures"),
        F.coalesce(F.col("time_score"), F.lit(0.0)).alias("time_score"),
    )


def composite_scores(history: DataFrame, tiebreak: Sequence[str] | None = None) -> DataFrame:
    """The weighted composite of the three scores for every named test."""
    return merge_scores(history, tiebreak).select(*TEST_KEY, "composite_score")


# DuckDB statements of the per-test statistics over a ``test_runs`` view, used to
# check the Spark plans on real tables.
_NAMED_SQL = "SELECT * FROM test_runs WHERE test_name IS NOT NULL"

RUN_STATS_SQL = f"""
SELECT owner, repo, test_name, count(*) AS total_runs,
       count(*) FILTER (WHERE status = 'Passed') AS passes,
       count(*) FILTER (WHERE status = 'Passed') / CAST(count(*) AS DOUBLE) AS pass_rate
FROM ({_NAMED_SQL}) GROUP BY owner, repo, test_name
"""

FAILED_RUNS_SQL = """
SELECT id, owner, repo, run_id, commit_hash, test_name, status, timezone('UTC', run_at) AS run_at, duration_ms, position
FROM test_runs WHERE status = 'Failed'
"""

SIGNIFICANT_TESTS_SQL = f"""
WITH qualified AS (
    SELECT owner, repo, test_name FROM ({_NAMED_SQL}) GROUP BY owner, repo, test_name HAVING count(*) >= 5
)
SELECT t.id, t.owner, t.repo, t.run_id, t.commit_hash, t.test_name, t.status, timezone('UTC', t.run_at) AS run_at,
       t.duration_ms, t.position
FROM ({_NAMED_SQL}) t SEMI JOIN qualified q ON t.owner = q.owner AND t.repo = q.repo AND t.test_name = q.test_name
"""

DURATION_BY_STATUS_SQL = f"""
SELECT owner, repo, test_name,
       count(*) FILTER (WHERE status = 'Passed') AS passed_rows,
       avg(duration_ms) FILTER (WHERE status = 'Passed') AS mean_passed_ms,
       count(*) FILTER (WHERE status = 'Failed') AS failed_rows,
       avg(duration_ms) FILTER (WHERE status = 'Failed') AS mean_failed_ms
FROM ({_NAMED_SQL}) GROUP BY owner, repo, test_name
"""

DURATION_SCORE_SQL = f"""
SELECT owner, repo, test_name,
       CASE WHEN mean_passed_ms IS NOT NULL AND mean_failed_ms IS NOT NULL AND mean_failed_ms > mean_passed_ms
            THEN least((mean_failed_ms - mean_passed_ms) / 1000.0::DOUBLE, 1.0::DOUBLE) ELSE 0.0 END AS duration_score
FROM ({DURATION_BY_STATUS_SQL})
"""

FAILURE_HOURS_SQL = f"""
SELECT owner, repo, test_name, CAST(hour(timezone('UTC', run_at)) AS INTEGER) AS hour, count(*) AS failures
FROM ({_NAMED_SQL}) WHERE status = 'Failed' GROUP BY ALL
"""

TIME_SCORE_SQL = f"""
WITH hourly AS ({FAILURE_HOURS_SQL}),
per_test AS (
    SELECT owner, repo, test_name, count(*) FILTER (WHERE status = 'Failed') AS failures
    FROM ({_NAMED_SQL}) GROUP BY owner, repo, test_name
), busiest AS (
    SELECT owner, repo, test_name, max(failures) AS top FROM hourly WHERE hour IS NOT NULL GROUP BY ALL
)
SELECT p.owner, p.repo, p.test_name, p.failures,
       CASE WHEN p.failures >= 3 THEN coalesce(b.top, 0) / CAST(p.failures AS DOUBLE) ELSE 0.0 END AS time_score
FROM per_test p LEFT JOIN busiest b USING (owner, repo, test_name)
"""

STATUS_TRANSITIONS_SQL = f"""
WITH o AS (
    SELECT id, owner, repo, test_name, status = 'Passed' AS passed,
           row_number() OVER w AS seq, lag(status = 'Passed') OVER w AS prev_passed
    FROM ({_NAMED_SQL})
    WINDOW w AS (PARTITION BY owner, repo, test_name ORDER BY run_at ASC NULLS LAST, run_id, position, id)
)
SELECT id, owner, repo, test_name, CAST(seq AS BIGINT) AS seq, passed, prev_passed,
       coalesce(prev_passed <> passed, false) AS is_flip
FROM o
"""

FLIP_SCORE_SQL = f"""
SELECT owner, repo, test_name, count(*) AS total_runs, count(*) FILTER (WHERE is_flip) AS flips,
       CASE WHEN count(*) > 1 THEN count(*) FILTER (WHERE is_flip) / CAST(count(*) - 1 AS DOUBLE) ELSE 0.0 END AS flip_score
FROM ({STATUS_TRANSITIONS_SQL}) GROUP BY owner, repo, test_name
"""

MERGE_SCORES_SQL = f"""
SELECT f.owner, f.repo, f.test_name, f.total_runs, f.flip_score, d.duration_score, t.time_score,
       f.flip_score * 0.6::DOUBLE + d.duration_score * 0.2::DOUBLE + t.time_score * 0.2::DOUBLE AS composite_score
FROM ({FLIP_SCORE_SQL}) f
JOIN ({DURATION_SCORE_SQL}) d USING (owner, repo, test_name)
JOIN ({TIME_SCORE_SQL}) t USING (owner, repo, test_name)
"""

DISTINCT_TESTS_SQL = """
WITH per_test AS (SELECT owner, repo, test_name, count(*) AS n FROM test_runs GROUP BY ALL)
SELECT owner, repo, count(test_name) AS tests,
       count(*) FILTER (WHERE test_name IS NOT NULL AND n >= 5) AS qualifying
FROM per_test GROUP BY owner, repo
"""

FLAGGED_ROWS_SQL = """
SELECT id, owner, repo, run_id, commit_hash, test_name, status, timezone('UTC', run_at) AS run_at, duration_ms, position,
       status = 'Passed' AS passed, status = 'Failed' AS failed
FROM test_runs
"""

RUN_HOURS_SQL = """
SELECT id, owner, repo, run_id, commit_hash, test_name, status, timezone('UTC', run_at) AS run_at, duration_ms, position,
       CAST(hour(timezone('UTC', run_at)) AS INTEGER) AS hour
FROM test_runs
"""

FILL_MISSING_SCORES_SQL = f"""
WITH tests AS (
    SELECT owner, repo, test_name, count(*) AS total_runs FROM ({_NAMED_SQL}) GROUP BY ALL HAVING count(*) >= 5
), scores AS ({TIME_SCORE_SQL})
SELECT t.owner, t.repo, t.test_name, t.total_runs, coalesce(s.failures, 0) AS failures, coalesce(s.time_score, 0.0) AS time_score
FROM tests t LEFT JOIN scores s USING (owner, repo, test_name)
"""

COMPOSITE_SCORE_SQL = f"SELECT owner, repo, test_name, composite_score FROM ({MERGE_SCORES_SQL})"
