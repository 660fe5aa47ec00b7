"""Report requests: answering them, and spotting retries and unanswerable asks.

Projects are matched exactly as typed, with no trimming or case folding, just as a
report for an unknown project name finds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flakewatch.functions.columns import utc_date
from flakewatch.plans.report import DEFAULT_TOP

RETRY_WINDOW_SECONDS = 60


def _effective_top(default_top: int = DEFAULT_TOP):
    return F.coalesce(F.col("top"), F.lit(default_top))


def answer_report_requests(requests: DataFrame, scores: DataFrame, default_top: int = DEFAULT_TOP) -> DataFrame:
    """The ranked tests answering each request (ranks 1..top of the requested project).

    ``scores`` is a ranked score table (one row per qualifying test with its per-project
    rank). Each request is expanded to the ranks it asks for, capped by the number of
    tests its project has, and joined on (owner, repo, rank): no request is paired with
    tests it does not receive.
    """
    sizes = scores.groupBy("owner", "repo").agg(F.max("rank").alias("tests"))
    wanted = requests.select("request_id", "owner", "repo", _effective_top(default_top).alias("top")).where(
        F.col("top") > 0
    )
    sized = wanted.join(sizes, ["owner", "repo"], "inner")
    ranks = sized.select(
        "request_id", "owner", "repo", F.explode(F.sequence(F.lit(1), F.least("top", "tests"))).alias("rank")
    )
    answered = ranks.join(scores, ["owner", "repo", "rank"], "inner")
    return answered.select(
        "request_id",
        "owner",
        "repo",
        "rank",
        "test_name",
        "total_runs",
        "pass_rate",
        "flip_score",
        "duration_score",
        "time_score",
        "composite_score",
    )


def unanswered_requests(requests: DataFrame, scores: DataFrame, default_top: int = DEFAULT_TOP) -> DataFrame:
    """Requests that get an error instead of rows: invalid_top, no_data or empty_top, in that order."""
    projects = scores.select("owner", "repo").distinct().withColumn("has_data", F.lit(True))
    flagged = requests.join(projects, ["owner", "repo"], "left")
    top = _effective_top(default_top)
    reason = (
        F.when(top < 0, F.lit("invalid_top"))
        .when(F.col("has_data").isNull(), F.lit("no_data"))
        .when(top == 0, F.lit("empty_top"))
    )
    return flagged.select("request_id", "owner", "repo", reason.alias("reason")).where(F.col("reason").isNotNull())


def request_retries(requests: DataFrame, window_seconds: float = RETRY_WINDOW_SECONDS) -> DataFrame:
    """Requests that repeat an identical earlier request within ``window_seconds``.

    Identical means same owner, repo, top (null equal to null) and source. A chain of
    retries is traced back to the request that started it.
    """
    match = Window.partitionBy("owner", "repo", "top", "source").orderBy("requested_at", "request_id")
    micros = F.unix_micros("requested_at")
    gap = (micros - F.lag(micros).over(match)) / F.lit(1_000_000.0)
    flagged = requests.withColumn("gap_seconds", gap).withColumn(
        "retry", F.coalesce(F.col("gap_seconds") <= F.lit(float(window_seconds)), F.lit(False))
    )
    start_id = F.when(~F.col("retry"), F.col("request_id"))
    running = match.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    traced = flagged.withColumn("original_id", F.last(start_id, ignorenulls=True).over(running))
    return traced.where(F.col("retry")).select("request_id", "original_id", "owner", "repo", "gap_seconds")


def request_volume(requests: DataFrame, unanswered: DataFrame) -> DataFrame:
    """Requests per project, UTC day and channel, and how many of them go unanswered."""
    missed = unanswered.select("request_id").withColumn("missed", F.lit(1))
    flagged = requests.join(missed, "request_id", "left")
    return flagged.groupBy("owner", "repo", utc_date("requested_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("requests"), F.count("missed").alias("unanswered")
    )


def requests_sql(scores_sql: str) -> dict[str, str]:
    """DuckDB statements of the request queries over a ``report_requests`` view, given the ranked scores' SQL."""
    answer = f"""
SELECT r.request_id, r.owner, r.repo, s.rank, s.test_name, s.total_runs, s.pass_rate, s.flip_score, s.duration_score,
       s.time_score, s.composite_score
FROM report_requests r JOIN ({scores_sql}) s ON r.owner = s.owner AND r.repo = s.repo
WHERE coalesce(r.top, 5) > 0 AND s.rank <= coalesce(r.top, 5)
"""
    unanswered = f"""
SELECT request_id, owner, repo,
       CASE WHEN coalesce(top, 5) < 0 THEN 'invalid_top'
            WHEN NOT EXISTS (SELECT 1 FROM ({scores_sql}) s WHERE s.owner = r.owner AND s.repo = r.repo) THEN 'no_data'
            ELSE 'empty_top' END AS reason
FROM report_requests r
WHERE coalesce(top, 5) < 0 OR coalesce(top, 5) = 0
   OR NOT EXISTS (SELECT 1 FROM ({scores_sql}) s WHERE s.owner = r.owner AND s.repo = r.repo)
"""
    retries = """
WITH o AS (
    SELECT *, lag(requested_at) OVER w AS prev_at FROM report_requests
    WINDOW w AS (PARTITION BY owner, repo, top, source ORDER BY requested_at, request_id)
), flagged AS (
    SELECT *, (epoch_us(requested_at) - epoch_us(prev_at)) / 1000000.0 AS gap_seconds,
           coalesce((epoch_us(requested_at) - epoch_us(prev_at)) <= 60000000, false) AS retry
    FROM o
), chained AS (
    SELECT *, last_value(CASE WHEN NOT retry THEN request_id END IGNORE NULLS) OVER (
        PARTITION BY owner, repo, top, source ORDER BY requested_at, request_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS original_id
    FROM flagged
)
SELECT request_id, original_id, owner, repo, gap_seconds FROM chained WHERE retry
"""
    volume = f"""
WITH missed AS ({unanswered})
SELECT r.owner, r.repo, CAST(timezone('UTC', r.requested_at) AS DATE) AS day, r.source, count(*) AS requests,
       count(m.request_id) AS unanswered
FROM report_requests r LEFT JOIN missed m USING (request_id)
GROUP BY r.owner, r.repo, day, r.source
"""
    return {
        "answer_report_requests": answer,
        "unanswered_requests": unanswered,
        "request_retries": retries,
        "request_volume": volume,
    }
