"""The flakiness report: qualifying tests scored, ranked per project and cut to the top N.

Plan shape: one scan of the history (only the seven columns the scores need), one
shuffle of the rows on (test, week), one shuffle of the per-segment summaries
on the test, and a per-project top-N that Spark evaluates with a partial group limit
before its shuffle. No joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flakewatch.functions.columns import DEFAULT_WEIGHTS, percent_text, score_text, severity_band
from flakewatch.operators.scoring import MIN_FAILURES, MIN_RUNS, SATURATION_MS, score_totals, test_summaries
from flakewatch.schemas import REPORT_COLUMNS

DEFAULT_TOP = 5
SCORE_COLUMNS = ("composite_score", "flip_score", "duration_score", "time_score")


def _check_top(top: int) -> int:
    if top is None:
        return DEFAULT_TOP
    if top < 0:
        raise ValueError(f"top must not be negative, got {top}")
    return int(top)


def _scored(
    history: DataFrame,
    min_runs: int,
    tiebreak: Sequence[str] | None,
    saturation_ms: float,
    min_failures: int,
    weights: tuple[float, float, float],
) -> DataFrame:
    totals = test_summaries(history, tiebreak).where(F.col("total_runs") >= F.lit(min_runs))
    return score_totals(totals, saturation_ms, min_failures, weights)


def _project_rank():
    return F.row_number().over(
        Window.partitionBy("owner", "repo").orderBy(F.col("composite_score").desc(), F.col("test_name").asc())
    )


def flakiness_scores(
    history: DataFrame,
    min_runs: int = MIN_RUNS,
    tiebreak: Sequence[str] | None = None,
    saturation_ms: float = SATURATION_MS,
    min_failures: int = MIN_FAILURES,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Every qualifying test (at least ``min_runs`` named rows) scored and ranked within its project."""
    scored = _scored(history, min_runs, tiebreak, saturation_ms, min_failures, weights)
    return scored.withColumn("rank", _project_rank()).select(*REPORT_COLUMNS)


def flakiness_report(
    history: DataFrame,
    top: int = DEFAULT_TOP,
    min_runs: int = MIN_RUNS,
    tiebreak: Sequence[str] | None = None,
    saturation_ms: float = SATURATION_MS,
    min_failures: int = MIN_FAILURES,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Per project, the ``top`` flakiest qualifying tests; ties broken by name."""
    top = _check_top(top)
    scored = _scored(history, min_runs, tiebreak, saturation_ms, min_failures, weights)
    return scored.withColumn("rank", _project_rank()).where(F.col("rank") <= F.lit(top)).select(*REPORT_COLUMNS)


def top_flaky(history: DataFrame, owner: str, repo: str, top: int = DEFAULT_TOP, **kwargs) -> DataFrame:
    """One project's ``top`` flakiest qualifying tests, highest composite first, ties by name.

    The project filter reaches the scan, so only that project's rows are read.
    """
    top = _check_top(top)
    project = history.where((F.col("owner") == F.lit(owner)) & (F.col("repo") == F.lit(repo)))
    return flakiness_report(project, top=top, **kwargs)


def flakiness_as_of(history: DataFrame, cutoff, top: int | None = None, **kwargs) -> DataFrame:
    """The scores as they stood at ``cutoff``: only executions with run_at at or before it."""
    past = history.where(F.col("run_at") <= F.lit(cutoff).cast("timestamp"))
    if top is None:
        return flakiness_scores(past, **kwargs)
    return flakiness_report(past, top=top, **kwargs)


def top_flaky_overall(history: DataFrame, top: int = DEFAULT_TOP, **kwargs) -> DataFrame:
    """The ``top`` flakiest qualifying tests of all projects together.

    Evaluated as a global top-N (``TakeOrderedAndProject``): each partition keeps its
    best ``top`` rows and only those reach the final task.
    """
    top = _check_top(top)
    min_runs = kwargs.pop("min_runs", MIN_RUNS)
    tiebreak = kwargs.pop("tiebreak", None)
    scored = _scored(
        history,
        min_runs,
        tiebreak,
        kwargs.pop("saturation_ms", SATURATION_MS),
        kwargs.pop("min_failures", MIN_FAILURES),
        kwargs.pop("weights", DEFAULT_WEIGHTS),
    )
    order = [F.col("composite_score").desc(), F.col("owner"), F.col("repo"), F.col("test_name")]
    best = scored.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *[c for c in REPORT_COLUMNS if c != "rank"])


def severity_bands(report: DataFrame) -> DataFrame:
    """Red/yellow/green band of each score of a report, on the unrounded value."""
    return report.select(
        "owner",
        "repo",
        "rank",
        "test_name",
        *[severity_band(c).alias(c.replace("_score", "_band")) for c in SCORE_COLUMNS],
    )


def formatted_report(report: DataFrame) -> DataFrame:
    """Display text: scores with two decimals and the pass rate as a whole percent."""
    return report.select(
        "owner",
        "repo",
        "rank",
        "test_name",
        *[score_text(c).alias(c.replace("_score", "")) for c in SCORE_COLUMNS],
        percent_text("pass_rate").alias("pass_rate"),
    )


def terminal_report(history: DataFrame, owner: str, repo: str, top: int = DEFAULT_TOP, **kwargs) -> DataFrame:
    """One project's report as the terminal table shows it: rounded text plus a band per score."""
    project = history.where((F.col("owner") == F.lit(owner)) & (F.col("repo") == F.lit(repo)))
    report = flakiness_report(project, top=top, **kwargs)
    return report.select(
        "rank",
        "test_name",
        *[score_text(c).alias(c.replace("_score", "")) for c in SCORE_COLUMNS],
        percent_text("pass_rate").alias("pass_rate"),
        *[severity_band(c).alias(c.replace("_score", "_band")) for c in SCORE_COLUMNS],
    )


RECORD_FIELDS = (
    "rank",
    "test_name",
    "total_runs",
    "pass_rate",
    "flip_score",
    "duration_score",
    "time_score",
    "composite_score",
)


def report_records(report: DataFrame) -> DataFrame:
    """Each report row as one JSON object, nulls written as JSON null."""
    record = F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})
    return report.select("owner", "repo", "rank", record.alias("record"))


def write_report_json(report: DataFrame, path: str) -> DataFrame:
    """Write a report as JSON lines, one folder per project; returns the records written."""
    records = report_records(report).checkpoint()
    records.select("owner", "repo", "record").write.partitionBy("owner", "repo").text(path)
    return records


def project_summary(history: DataFrame, min_runs: int = MIN_RUNS, **kwargs) -> DataFrame:
    """One overview row per project: history size, tests and qualifying tests per severity band."""
    projects = history.groupBy("owner", "repo").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("executions"),
        F.count_distinct("test_name").alias("tests"),
        (F.count(F.when(F.col("status") == "Passed", 1)) / F.count(F.lit(1))).alias("pass_rate"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
    )
    scored = _scored(
        history,
        min_runs,
        kwargs.pop("tiebreak", None),
        kwargs.pop("saturation_ms", SATURATION_MS),
        kwargs.pop("min_failures", MIN_FAILURES),
        kwargs.pop("weights", DEFAULT_WEIGHTS),
    )
    band = severity_band("composite_score")
    bands = scored.groupBy("owner", "repo").agg(
        F.count(F.lit(1)).alias("qualifying"),
        F.count(F.when(band == "red", 1)).alias("red"),
        F.count(F.when(band == "yellow", 1)).alias("yellow"),
        F.count(F.when(band == "green", 1)).alias("green"),
    )
    joined = projects.join(bands, ["owner", "repo"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "owner",
        "repo",
        "runs",
        "executions",
        "tests",
        F.coalesce("qualifying", zero).alias("qualifying"),
        "pass_rate",
        F.coalesce("red", zero).alias("red"),
        F.coalesce("yellow", zero).alias("yellow"),
        F.coalesce("green", zero).alias("green"),
        "first_run_at",
        "last_run_at",
    )


# DuckDB statements of the scores, used to check the Spark plans on real tables.
FLAKINESS_SCORES_SQL = """
WITH named AS (
    SELECT *, status = 'Passed' AS passed FROM test_runs WHERE test_name IS NOT NULL
), ordered AS (
    SELECT *, lag(passed) OVER (
        PARTITION BY owner, repo, test_name
        ORDER BY run_at ASC NULLS LAST, run_id, position, id) AS prev_passed
    FROM named
), per_test AS (
    SELECT owner, repo, test_name,
           count(*) AS total_runs,
           count(*) FILTER (WHERE passed) AS passes,
           count(*) FILTER (WHERE prev_passed IS NOT NULL AND prev_passed <> passed) AS flips,
           avg(duration_ms) FILTER (WHERE status = 'Passed') AS mean_pass,
           avg(duration_ms) FILTER (WHERE status = 'Failed') AS mean_fail,
           count(*) FILTER (WHERE status = 'Failed') AS failures
    FROM ordered GROUP BY owner, repo, test_name
), busiest_hour AS (
    SELECT owner, repo, test_name, max(n) AS max_hour_failures FROM (
        SELECT owner, repo, test_name, hour(timezone('UTC', run_at)) AS h, count(*) AS n
        FROM named WHERE status = 'Failed' AND run_at IS NOT NULL
        GROUP BY owner, repo, test_name, h)
    GROUP BY owner, repo, test_name
), scored AS (
    SELECT p.owner, p.repo, p.test_name, p.total_runs,
           CAST(p.passes AS DOUBLE) / p.total_runs AS pass_rate,
           CASE WHEN p.total_runs > 1 THEN CAST(p.flips AS DOUBLE) / (p.total_runs - 1) ELSE 0.0 END AS flip_score,
           CASE WHEN p.mean_pass IS NOT NULL AND p.mean_fail IS NOT NULL AND p.mean_fail > p.mean_pass
                THEN least((p.mean_fail - p.mean_pass) / 1000.0::DOUBLE, 1.0::DOUBLE) ELSE 0.0 END AS duration_score,
           CASE WHEN p.failures >= 3 THEN coalesce(h.max_hour_failures, 0) / CAST(p.failures AS DOUBLE)
                ELSE 0.0 END AS time_score
    FROM per_test p LEFT JOIN busiest_hour h USING (owner, repo, test_name)
    WHERE p.total_runs >= 5
), composite AS (
    SELECT *, flip_score * 0.6::DOUBLE + duration_score * 0.2::DOUBLE + time_score * 0.2::DOUBLE AS composite_score
    FROM scored
)
SELECT owner, repo,
       CAST(row_number() OVER (PARTITION BY owner, repo ORDER BY composite_score DESC, test_name) AS INTEGER) AS rank,
       test_name, CAST(total_runs AS BIGINT) AS total_runs, pass_rate, flip_score, duration_score, time_score,
       composite_score
FROM composite
"""

FLAKINESS_REPORT_SQL = f"SELECT * FROM ({FLAKINESS_SCORES_SQL}) WHERE rank <= 5"

FLAKINESS_AS_OF_SQL = FLAKINESS_SCORES_SQL.replace(
    "FROM test_runs WHERE test_name IS NOT NULL",
    "FROM test_runs WHERE test_name IS NOT NULL AND run_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'",
)

TOP_FLAKY_OVERALL_SQL = f"""
SELECT overall_rank AS rank, owner, repo, test_name, total_runs, pass_rate, flip_score, duration_score, time_score,
       composite_score
FROM (
    SELECT CAST(row_number() OVER (ORDER BY composite_score DESC, owner, repo, test_name) AS INTEGER) AS overall_rank,
           owner, repo, test_name, total_runs, pass_rate, flip_score, duration_score, time_score, composite_score
    FROM ({FLAKINESS_SCORES_SQL})
) WHERE overall_rank <= 5
"""

TOP_FLAKY_SQL = f"""
SELECT * FROM ({FLAKINESS_SCORES_SQL})
WHERE owner = 'northwind-labs' AND repo = 'core-platform' AND rank <= 5
"""

SEVERITY_BANDS_SQL = f"""
SELECT owner, repo, rank, test_name,
       CASE WHEN composite_score > 0.40 THEN 'red' WHEN composite_score > 0.15 THEN 'yellow' ELSE 'green' END AS composite_band,
       CASE WHEN flip_score > 0.40 THEN 'red' WHEN flip_score > 0.15 THEN 'yellow' ELSE 'green' END AS flip_band,
       CASE WHEN duration_score > 0.40 THEN 'red' WHEN duration_score > 0.15 THEN 'yellow' ELSE 'green' END AS duration_band,
       CASE WHEN time_score > 0.40 THEN 'red' WHEN time_score > 0.15 THEN 'yellow' ELSE 'green' END AS time_band
FROM ({FLAKINESS_REPORT_SQL})
"""

PROJECT_SUMMARY_SQL = f"""
WITH projects AS (
    SELECT owner, repo, count(DISTINCT run_id) AS runs, count(*) AS executions, count(DISTINCT test_name) AS tests,
           count(*) FILTER (WHERE status = 'Passed') / CAST(count(*) AS DOUBLE) AS pass_rate,
           timezone('UTC', min(run_at)) AS first_run_at, timezone('UTC', max(run_at)) AS last_run_at
    FROM test_runs GROUP BY owner, repo
), bands AS (
    SELECT owner, repo, count(*) AS qualifying,
           count(*) FILTER (WHERE composite_score > 0.40) AS red,
           count(*) FILTER (WHERE composite_score > 0.15 AND composite_score <= 0.40) AS yellow,
           count(*) FILTER (WHERE composite_score <= 0.15) AS green
    FROM ({FLAKINESS_SCORES_SQL}) GROUP BY owner, repo
)
SELECT p.owner, p.repo, p.runs, p.executions, p.tests, coalesce(b.qualifying, 0) AS qualifying, p.pass_rate,
       coalesce(b.red, 0) AS red, coalesce(b.yellow, 0) AS yellow, coalesce(b.green, 0) AS green,
       p.first_run_at, p.last_run_at
FROM projects p LEFT JOIN bands b USING (owner, repo)
"""
