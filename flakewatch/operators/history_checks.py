"""Triage and health checks over the stored history.

Everything here is a grouping or a segmented ordered scan (see
:mod:`flakewatch.operators.sequence`); no step gathers a whole test, run or project
into one task unless the result is itself one value per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flakewatch.functions.columns import (
    PASSED,
    failed_flag,
    passed_flag,
    utc_hour,
    utc_week_start,
    whole_seconds_between,
)
from flakewatch.operators.scoring import MIN_RUNS, default_tiebreak, flip_score_expr, named
from flakewatch.operators.sequence import (
    LONG_SEGMENT,
    SEGMENT_COLUMNS,
    last_status,
    ordered_rows,
    row_transitions,
    segment_summaries,
    streak_borders,
    test_totals,
)
from flakewatch.schemas import HISTORY, RUN_KEY, TEST_KEY


def flip_events(history: DataFrame, tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Every execution whose status differs from the test's previous execution."""
    tb = default_tiebreak(history) if tiebreak is None else tuple(tiebreak)
    borders = streak_borders(named(history), TEST_KEY, tb)
    # Ordered by commit last, the segments' summaries need the same columns as the rows, so one shuffle serves both.
    rows = row_transitions(borders, TEST_KEY, (*tb, "commit_hash"))
    flips = rows.where(F.col("prev_passed").isNotNull() & (F.col("prev_passed") != F.col("passed")))
    return flips.select(
        "id",
        *TEST_KEY,
        "run_id",
        "run_at",
        "commit_hash",
        "prev_run_id",
        F.when(F.col("status") == "Failed", F.lit("to_failed")).otherwise(F.lit("to_passed")).alias("direction"),
    )


def broken_tests(history: DataFrame, min_runs: int = MIN_RUNS) -> DataFrame:
    """Tests with at least ``min_runs`` executions that failed every time."""
    per_test = named(history).groupBy(*TEST_KEY).agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count(F.when(failed_flag(), 1)).alias("failures"),
        F.max("run_at").alias("last_run_at"),
    )
    broken = (F.col("total_runs") >= F.lit(min_runs)) & (F.col("failures") == F.col("total_runs"))
    return per_test.where(broken).select(*TEST_KEY, "total_runs", "last_run_at")


def _ordered_segments(history: DataFrame, key: Sequence[str], tiebreak: Sequence[str] | None):
    tb = default_tiebreak(history) if tiebreak is None else tuple(tiebreak)
    return segment_summaries(ordered_rows(history, key, tb, hours=LONG_SEGMENT), key)


def status_sequence(history: DataFrame, tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Each test's executions as one string of ``P`` (Passed) and ``F`` (anything else) in time order.

    Each segment's piece is built inside the segment; only the pieces, one per
    segment, meet in the test's final concatenation.
    """
    letter = F.when(F.col("passed"), F.lit("P")).otherwise(F.lit("F"))
    piece = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rn", "letter"))), lambda x: x["letter"]), "")
    tb = default_tiebreak(history) if tiebreak is None else tuple(tiebreak)
    rows = ordered_rows(named(history), TEST_KEY, tb).withColumn("letter", letter)
    pieces = rows.groupBy(*TEST_KEY, *SEGMENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"), piece.alias("piece"))
    order_key = F.struct(
        F.col("seg_hour").isNull().alias("late"),
        F.coalesce("seg_hour", F.lit(0)).alias("hour"),
        F.col("seg_block").alias("block"),
        F.col("piece"),
    )
    return pieces.groupBy(*TEST_KEY).agg(
        F.sum("n").cast("bigint").alias("total_runs"),
        F.array_join(F.transform(F.sort_array(F.collect_list(order_key)), lambda x: x["piece"]), "").alias("sequence"),
    )


def test_last_status(history: DataFrame, tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Each test's most recent status, run and time, and how many executions in a row ended so."""
    return last_status(_ordered_segments(named(history), TEST_KEY, tiebreak), TEST_KEY)


def flakiness_by_week(history: DataFrame, tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Each test's executions, failures and flip score per UTC week (Monday start)."""
    rows = named(history).where(F.col("run_at").isNotNull()).withColumn("week_start", utc_week_start("run_at"))
    key = (*TEST_KEY, "week_start")
    totals = test_totals(_ordered_segments(rows, key, tiebreak), key)
    return totals.select(*key, "total_runs", "failures", flip_score_expr().alias("flip_score"))


def same_commit_flips(history: DataFrame) -> DataFrame:
    """Tests that both passed and failed on one commit."""
    rows = history.where(F.col("test_name").isNotNull() & F.col("commit_hash").isNotNull())
    key = ("owner", "repo", "commit_hash", "test_name")
    # Most groups have one row or one result. Runs are counted only for the few groups that have both.
    group = Window.partitionBy(*key)
    mixed = rows.withColumn("mixed", F.max(passed_flag()).over(group) & F.max(failed_flag()).over(group)).where("mixed")
    return mixed.groupBy(*key).agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.when(passed_flag(), 1)).alias("passes"),
        F.count(F.when(failed_flag(), 1)).alias("failures"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
    )


def commit_summary(history: DataFrame) -> DataFrame:
    """One row per tested commit: runs, executions, failures and failing tests."""
    rows = history.where(F.col("commit_hash").isNotNull())
    return rows.groupBy("owner", "repo", "commit_hash").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("executions"),
        F.count(F.when(failed_flag(), 1)).alias("failures"),
        F.count_distinct(F.when(failed_flag(), F.col("test_name"))).alias("failing_tests"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
    )


def run_summary(history: DataFrame) -> DataFrame:
    """One row per stored run: size, failures, nameless cases and total test time."""
    # The smallest of several texts is found by sorting, so each commit of a run is summed up by hashing first.
    per_commit = history.groupBy(*RUN_KEY, "commit_hash").agg(
        F.min("run_at").alias("run_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(failed_flag(), 1)).alias("failures"),
        F.count(F.when(F.col("test_name").isNull(), 1)).alias("nameless"),
        F.sum("duration_ms").alias("total_ms"),
    )
    return per_commit.groupBy(*RUN_KEY).agg(
        F.min("run_at").alias("run_at"),
        F.min("commit_hash").alias("commit_hash"),
        *(F.sum(c).cast("bigint").alias(c) for c in ("rows", "failures", "nameless", "total_ms")),
    )


def repeated_names_in_run(history: DataFrame) -> DataFrame:
    """Names that occupy more than one position of a single run."""
    per = named(history).groupBy(*RUN_KEY, "test_name", "position").agg(F.max(failed_flag().cast("int")).alias("failed"))
    grouped = per.groupBy(*RUN_KEY, "test_name").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("failed").cast("bigint").alias("failures")
    )
    return grouped.where(F.col("positions") >= 2)


# Leading and trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def name_variants(history: DataFrame) -> DataFrame:
    """Stored names of a project that collide once trimmed and lower-cased."""
    per_name = named(history).groupBy("owner", "repo", "test_name").agg(F.count(F.lit(1)).alias("rows"))
    # Lower-casing whole strings maps a final sigma and a dotted capital I by context; here each letter has one form.
    normalized = F.lower(F.translate(F.regexp_replace("test_name", _EDGE_SPACE, ""), "\u0130\u03a3", "i\u03c3"))
    per_name = per_name.withColumn("normalized", normalized)
    group = Window.partitionBy("owner", "repo", "normalized")
    return (
        per_name.withColumn("variants", F.count(F.lit(1)).over(group))
        .where(F.col("variants") >= 2)
        .select("owner", "repo", "normalized", "test_name", "rows")
    )


# Consecutive run ids per block when scanning runs in id order.
RUN_ID_BLOCK = 4096


def late_runs(history: DataFrame, run_block: int = RUN_ID_BLOCK) -> DataFrame:
    """Runs whose run_at lies before that of some run of the project with a smaller id.

    Runs are scanned in id order in blocks of ``run_block`` ids: a running maximum
    inside each block plus the maximum of all earlier blocks, so no project's runs
    have to meet in one task.
    """
    runs = (
        history.where(F.col("run_at").isNotNull())
        .groupBy(*RUN_KEY)
        .agg(F.min("run_at").alias("run_at"))
        .withColumn("block", F.floor(F.col("run_id") / F.lit(run_block)).cast("bigint"))
    )
    blocks = runs.groupBy("owner", "repo", "block").agg(F.max("run_at").alias("block_max"))
    earlier_blocks = Window.partitionBy("owner", "repo").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("owner", "repo", "block", F.max("block_max").over(earlier_blocks).alias("before_block"))
    in_block = Window.partitionBy("owner", "repo", "block").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before_in_block", F.max("run_at").over(in_block))
    joined = runs.join(blocks, ["owner", "repo", "block"], "left")
    latest_before = F.greatest("before_in_block", "before_block")
    return joined.where(F.col("run_at") < latest_before).select(
        *RUN_KEY, "run_at", whole_seconds_between(latest_before, "run_at").alias("lead_seconds")
    )


def position_by_status(history: DataFrame) -> DataFrame:
    """Mean position of each test in passing and failing executions."""
    per = named(history).groupBy(*TEST_KEY).agg(
        F.count(F.when(passed_flag(), 1)).alias("passed_runs"),
        F.count(F.when(failed_flag(), 1)).alias("failed_runs"),
        F.avg(F.when(passed_flag(), F.col("position"))).alias("passed_position"),
        F.avg(F.when(failed_flag(), F.col("position"))).alias("failed_position"),
    )
    return per.withColumn("position_gap", F.col("failed_position") - F.col("passed_position"))


def slowest_tests(history: DataFrame, top: int = 10) -> DataFrame:
    """Per project, the ``top`` tests by total execution time, with their share of it."""
    if top < 0:
        raise ValueError(f"top must not be negative, got {top}")
    per = named(history).groupBy(*TEST_KEY).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("duration_ms").cast("bigint").alias("total_ms")
    )
    project = Window.partitionBy("owner", "repo")
    ranked = (
        per.withColumn("project_ms", F.sum("total_ms").over(project))
        .withColumn(
            "rank",
            F.row_number().over(project.orderBy(F.col("total_ms").desc(), F.col("test_name").asc())),
        )
        .where(F.col("rank") <= F.lit(top))
    )
    return ranked.select(
        "owner",
        "repo",
        "rank",
        "test_name",
        "runs",
        "total_ms",
        (F.col("total_ms") / F.col("runs")).alias("mean_ms"),
        F.when(F.col("project_ms") != 0, F.col("total_ms") / F.col("project_ms")).alias("share"),
    )


def project_failure_hours(history: DataFrame) -> DataFrame:
    """Executions and failures per project and UTC hour of day."""
    per = (
        history.where(F.col("run_at").isNotNull())
        .groupBy("owner", "repo", utc_hour("run_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("executions"), F.count(F.when(failed_flag(), 1)).alias("failures"))
    )
    return per.withColumn("failure_share", F.col("failures") / F.col("executions"))


def approx_duration_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile duration per test, from mergeable sketches."""
    per = named(history).groupBy(*TEST_KEY).agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("duration_ms", [0.5, 0.95], accuracy).alias("q"),
    )
    return per.select(*TEST_KEY, "runs", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"))


def _distinct_with_null(c: str):
    """More than one distinct value among a group's rows, a null counting as a value."""
    has_null = F.count(F.lit(1)) > F.count(c)
    return (F.min(c) != F.max(c)) | (has_null & (F.count(c) > 0))


def history_validation(history: DataFrame) -> DataFrame:
    """Per project: size, nulls, repeated (run, position) keys, unknown statuses and split runs."""
    per_run = history.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("position").alias("positions"),
        F.count(F.when(F.col("test_name").isNull(), 1)).alias("null_names"),
        F.count(F.when(F.col("run_at").isNull(), 1)).alias("null_run_at"),
        F.count(F.when(~F.col("status").isin("Passed", "Failed") | F.col("status").isNull(), 1)).alias("bad_status"),
        (_distinct_with_null("run_at") | _distinct_with_null("commit_hash")).alias("split"),
    )
    per_project = per_run.groupBy("owner", "repo").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("runs"),
        F.sum("null_names").cast("bigint").alias("null_names"),
        F.sum("null_run_at").cast("bigint").alias("null_run_at"),
        F.sum(F.col("rows") - F.col("positions")).cast("bigint").alias("repeated_keys"),
        F.sum("bad_status").cast("bigint").alias("bad_status"),
        F.count(F.when(F.col("split"), 1)).alias("split_runs"),
    )
    tests = (
        named(history).groupBy("owner", "repo", "test_name").agg(F.lit(1).alias("one"))
        .groupBy("owner", "repo").agg(F.count(F.lit(1)).alias("tests"))
    )
    joined = per_project.join(tests, ["owner", "repo"], "left")
    return joined.select(
        "owner",
        "repo",
        "rows",
        "runs",
        F.coalesce("tests", F.lit(0).cast("bigint")).alias("tests"),
        "null_names",
        "null_run_at",
        "repeated_keys",
        "bad_status",
        "split_runs",
    )


def history_dedup(history: DataFrame) -> DataFrame:
    """One row per (owner, repo, run_id, position): the copy with the smallest id.

    Rows are dealt out by key before they are compared: few have a copy, so looking for copies in each
    part of the input would sort all of it for nothing.
    """
    others = [c for c in HISTORY.fieldNames() if c not in ("owner", "repo", "run_id", "position")]
    best = F.min_by(F.struct(*others), "id")
    deduped = history.repartition("owner", "repo", "run_id", "position").groupBy("owner", "repo", "run_id", "position").agg(best.alias("row"))
    return deduped.select(*[F.col(c) if c in ("owner", "repo", "run_id", "position") else F.col(f"row.{c}") for c in HISTORY.fieldNames()])


# DuckDB statements of the checks over a ``test_runs`` view, used to test the Spark plans.
_NAMED_SQL = "SELECT * FROM test_runs WHERE test_name IS NOT NULL"
_ORDER_SQL = "ORDER BY run_at ASC NULLS LAST, run_id, position, id"

FLIP_EVENTS_SQL = f"""
WITH o AS (
    SELECT *, lag(status = 'Passed') OVER w AS prev_passed, lag(run_id) OVER w AS prev_run_id
    FROM ({_NAMED_SQL}) WINDOW w AS (PARTITION BY owner, repo, test_name {_ORDER_SQL})
)
SELECT id, owner, repo, test_name, run_id, timezone('UTC', run_at) AS run_at, commit_hash, prev_run_id,
       CASE WHEN status = 'Failed' THEN 'to_failed' ELSE 'to_passed' END AS direction
FROM o WHERE prev_passed IS NOT NULL AND prev_passed <> (status = 'Passed')
"""

BROKEN_TESTS_SQL = f"""
SELECT owner, repo, test_name, count(*) AS total_runs, timezone('UTC', max(run_at)) AS last_run_at
FROM ({_NAMED_SQL}) GROUP BY owner, repo, test_name
HAVING count(*) >= 5 AND count(*) = count(*) FILTER (WHERE status = 'Failed')
"""

STATUS_SEQUENCE_SQL = f"""
SELECT owner, repo, test_name, count(*) AS total_runs,
       string_agg(CASE WHEN status = 'Passed' THEN 'P' ELSE 'F' END, '' {_ORDER_SQL}) AS sequence
FROM ({_NAMED_SQL}) GROUP BY owner, repo, test_name
"""

TEST_LAST_STATUS_SQL = f"""
WITH o AS (
    SELECT *, row_number() OVER (PARTITION BY owner, repo, test_name
                                 ORDER BY run_at DESC NULLS FIRST, run_id DESC, position DESC, id DESC) AS back
    FROM ({_NAMED_SQL})
), final AS (
    SELECT owner, repo, test_name, status AS last_status, run_id AS last_run_id, run_at AS last_run_at
    FROM o WHERE back = 1
), brk AS (
    SELECT o.owner, o.repo, o.test_name, count(*) AS n, min(back) FILTER (WHERE o.status <> f.last_status) AS first_other
    FROM o JOIN final f USING (owner, repo, test_name) GROUP BY ALL
)
SELECT f.owner, f.repo, f.test_name, f.last_status, f.last_run_id, timezone('UTC', f.last_run_at) AS last_run_at,
       CAST(coalesce(b.first_other - 1, b.n) AS BIGINT) AS streak
FROM final f JOIN brk b USING (owner, repo, test_name)
"""

FLAKINESS_BY_WEEK_SQL = f"""
WITH w AS (
    SELECT *, CAST(date_trunc('week', timezone('UTC', run_at)) AS DATE) AS week_start
    FROM ({_NAMED_SQL}) WHERE run_at IS NOT NULL
), o AS (
    SELECT *, lag(status = 'Passed') OVER (PARTITION BY owner, repo, test_name, week_start {_ORDER_SQL}) AS prev_passed
    FROM w
)
SELECT owner, repo, test_name, week_start, count(*) AS total_runs,
       count(*) FILTER (WHERE status = 'Failed') AS failures,
       CASE WHEN count(*) > 1
            THEN count(*) FILTER (WHERE prev_passed IS NOT NULL AND prev_passed <> (status = 'Passed'))
                 / CAST(count(*) - 1 AS DOUBLE)
            ELSE 0.0 END AS flip_score
FROM o GROUP BY owner, repo, test_name, week_start
"""

SAME_COMMIT_FLIPS_SQL = """
SELECT owner, repo, commit_hash, test_name, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE status = 'Passed') AS passes, count(*) FILTER (WHERE status = 'Failed') AS failures,
       timezone('UTC', min(run_at)) AS first_run_at, timezone('UTC', max(run_at)) AS last_run_at
FROM test_runs WHERE test_name IS NOT NULL AND commit_hash IS NOT NULL
GROUP BY owner, repo, commit_hash, test_name
HAVING count(*) FILTER (WHERE status = 'Passed') > 0 AND count(*) FILTER (WHERE status = 'Failed') > 0
"""

COMMIT_SUMMARY_SQL = """
SELECT owner, repo, commit_hash, count(DISTINCT run_id) AS runs, count(*) AS executions,
       count(*) FILTER (WHERE status = 'Failed') AS failures,
       count(DISTINCT test_name) FILTER (WHERE status = 'Failed') AS failing_tests,
       timezone('UTC', min(run_at)) AS first_run_at, timezone('UTC', max(run_at)) AS last_run_at
FROM test_runs WHERE commit_hash IS NOT NULL GROUP BY owner, repo, commit_hash
"""

RUN_SUMMARY_SQL = """
SELECT owner, repo, run_id, timezone('UTC', min(run_at)) AS run_at, min(commit_hash) AS commit_hash,
       count(*) AS rows, count(*) FILTER (WHERE status = 'Failed') AS failures,
       count(*) FILTER (WHERE test_name IS NULL) AS nameless, CAST(sum(duration_ms) AS BIGINT) AS total_ms
FROM test_runs GROUP BY owner, repo, run_id
"""

REPEATED_NAMES_IN_RUN_SQL = f"""
SELECT owner, repo, run_id, test_name, count(DISTINCT position) AS positions,
       count(DISTINCT position) FILTER (WHERE status = 'Failed') AS failures
FROM ({_NAMED_SQL}) GROUP BY owner, repo, run_id, test_name HAVING count(DISTINCT position) >= 2
"""

NAME_VARIANTS_SQL = f"""
WITH names AS (
    SELECT owner, repo, test_name, count(*) AS rows,
           lower(regexp_replace(test_name, '^\\s+|\\s+$', '', 'g')) AS normalized
    FROM ({_NAMED_SQL}) GROUP BY owner, repo, test_name
)
SELECT owner, repo, normalized, test_name, rows FROM (
    SELECT *, count(*) OVER (PARTITION BY owner, repo, normalized) AS variants FROM names)
WHERE variants >= 2
"""

LATE_RUNS_SQL = """
WITH runs AS (
    SELECT owner, repo, run_id, min(run_at) AS run_at FROM test_runs WHERE run_at IS NOT NULL GROUP BY ALL
), scan AS (
    SELECT *, max(run_at) OVER (PARTITION BY owner, repo ORDER BY run_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM runs
)
SELECT owner, repo, run_id, timezone('UTC', run_at) AS run_at,
       CAST((epoch_us(before) - epoch_us(run_at)) // 1000000 AS BIGINT) AS lead_seconds
FROM scan WHERE run_at < before
"""

POSITION_BY_STATUS_SQL = f"""
SELECT owner, repo, test_name,
       count(*) FILTER (WHERE status = 'Passed') AS passed_runs, count(*) FILTER (WHERE status = 'Failed') AS failed_runs,
       avg(position) FILTER (WHERE status = 'Passed') AS passed_position,
       avg(position) FILTER (WHERE status = 'Failed') AS failed_position,
       avg(position) FILTER (WHERE status = 'Failed') - avg(position) FILTER (WHERE status = 'Passed') AS position_gap
FROM ({_NAMED_SQL}) GROUP BY owner, repo, test_name
"""

SLOWEST_TESTS_SQL = f"""
WITH per AS (
    SELECT owner, repo, test_name, count(*) AS runs, CAST(sum(duration_ms) AS BIGINT) AS total_ms
    FROM ({_NAMED_SQL}) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY owner, repo ORDER BY total_ms DESC, test_name) AS rank,
           sum(total_ms) OVER (PARTITION BY owner, repo) AS project_ms
    FROM per
)
SELECT owner, repo, CAST(rank AS INTEGER) AS rank, test_name, runs, total_ms, total_ms / CAST(runs AS DOUBLE) AS mean_ms,
       CASE WHEN project_ms <> 0 THEN total_ms / CAST(project_ms AS DOUBLE) END AS share
FROM ranked WHERE rank <= 10
"""

PROJECT_FAILURE_HOURS_SQL = """
SELECT owner, repo, CAST(hour(timezone('UTC', run_at)) AS INTEGER) AS hour, count(*) AS executions,
       count(*) FILTER (WHERE status = 'Failed') AS failures,
       count(*) FILTER (WHERE status = 'Failed') / CAST(count(*) AS DOUBLE) AS failure_share
FROM test_runs WHERE run_at IS NOT NULL GROUP BY ALL
"""

HISTORY_VALIDATION_SQL = """
WITH runs AS (
    SELECT owner, repo, run_id, count(*) AS rows, count(DISTINCT position) AS positions,
           count(DISTINCT coalesce(CAST(run_at AS VARCHAR), '<null>')) > 1
           OR count(DISTINCT coalesce(commit_hash, '<null>')) > 1 AS split
    FROM test_runs GROUP BY ALL
), projects AS (
    SELECT owner, repo, count(*) AS rows, count(DISTINCT run_id) AS runs, count(DISTINCT test_name) AS tests,
           count(*) FILTER (WHERE test_name IS NULL) AS null_names, count(*) FILTER (WHERE run_at IS NULL) AS null_run_at,
           count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Passed', 'Failed')) AS bad_status
    FROM test_runs GROUP BY ALL
), run_totals AS (
    SELECT owner, repo, CAST(sum(rows - positions) AS BIGINT) AS repeated_keys, count(*) FILTER (WHERE split) AS split_runs
    FROM runs GROUP BY ALL
)
SELECT p.owner, p.repo, p.rows, p.runs, p.tests, p.null_names, p.null_run_at, r.repeated_keys, p.bad_status, r.split_runs
FROM projects p JOIN run_totals r USING (owner, repo)
"""

HISTORY_DEDUP_SQL = """
SELECT id, owner, repo, run_id, commit_hash, test_name, status, timezone('UTC', run_at) AS run_at, duration_ms, position
FROM test_runs
QUALIFY row_number() OVER (PARTITION BY owner, repo, run_id, position ORDER BY id) = 1
"""

HISTORY_SCAN_SQL = """
SELECT owner, repo, run_id, commit_hash, test_name, status, timezone('UTC', run_at) AS run_at, duration_ms, position
FROM test_runs WHERE owner = 'northwind-labs' AND repo = 'core-platform'
"""
