"""Runs held against other runs: the one before in the project, and reruns of the same commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flakewatch.functions.columns import failed_flag, passed_flag
from flakewatch.operators.ingest import size_checked_broadcast
from flakewatch.operators.scoring import named
from flakewatch.operators.sequence import with_segments
from flakewatch.schemas import RUN_KEY

CHANGES = ("newly_failing", "fixed", "still_failing", "added", "removed")


def previous_runs(runs: DataFrame) -> DataFrame:
    """``runs`` (one row per run, with ``run_at``) with ``prev_run_id``, the project's run before it in time.

    Runs without a time come last. They are ordered within each hour, then hours follow each other, so no
    task sorts all runs of a project.
    """
    runs = with_segments(runs)
    segment = ["owner", "repo", "seg_hour", "seg_block"]
    inside = Window.partitionBy(*segment).orderBy("run_at", "run_id")
    last = runs.groupBy(*segment).agg(F.max(F.struct("run_at", "run_id")).getField("run_id").alias("last"))
    before = F.lag("last").over(Window.partitionBy("owner", "repo").orderBy("seg_hour", "seg_block"))
    joined = runs.withColumn("inside", F.lag("run_id").over(inside)).join(last.withColumn("before", before), segment)
    return joined.withColumn("prev_run_id", F.coalesce("inside", "before")).select(*RUN_KEY, "run_at", "prev_run_id")


def changed_tests(history: DataFrame) -> DataFrame:
    """One row per run and test that changed or keeps failing, against the project's previous run.

    ``change`` is one of :data:`CHANGES`. All tests of a project's first run are ``added``. Each run's
    tests are regrouped under the run that follows, so two runs meet test by test.
    """
    rows = named(history)
    order = previous_runs(rows.groupBy(*RUN_KEY).agg(F.min("run_at").alias("run_at")))
    # Repeated rows of a test need no grouping of their own: the greatest flag per run and test is the same.
    tests = rows.select(*RUN_KEY, "test_name", failed_flag().alias("failed"))
    following = order.where("prev_run_id IS NOT NULL").select("owner", "repo", F.col("prev_run_id").alias("run_id"), F.col("run_id").alias("next"))
    moved = tests.join(size_checked_broadcast(following), list(RUN_KEY))
    missing = F.lit(None).cast("boolean")
    here = tests.select(*RUN_KEY, "test_name", F.col("failed").alias("now"), missing.alias("before"))
    there = moved.select("owner", "repo", F.col("next").alias("run_id"), "test_name", missing.alias("now"), F.col("failed").alias("before"))
    both = here.unionByName(there).groupBy(*RUN_KEY, "test_name").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    now, before = F.col("now"), F.col("before")
    change = (
        F.when(now.isNull(), "removed")
        .when(before.isNull(), "added")
        .when(now & before, "still_failing")
        .when(now, "newly_failing")
        .when(before, "fixed")
    )
    return both.select(*RUN_KEY, "test_name", change.alias("change")).where(F.col("change").isNotNull())


def run_diff(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Every run with its previous run and how many tests changed in each way.

    ``changes`` is :func:`changed_tests` output, best read back from where it was written.
    """
    runs = previous_runs(named(history).groupBy(*RUN_KEY).agg(F.min("run_at").alias("run_at")))
    counts = changes.groupBy(*RUN_KEY).agg(*(F.count_if(F.col("change") == c).alias(c) for c in CHANGES))
    return runs.join(counts, list(RUN_KEY), "left").select(
        *RUN_KEY, "run_at", "prev_run_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in CHANGES)
    )


def failed_run_triage(history: DataFrame) -> DataFrame:
    """Whether the failures of each failed run were false alarms: tests that passed in another run of its commit.

    ``verdict`` is ``not_rerun`` if the commit has no other run, else ``false_alarm``, ``mixed`` or
    ``confirmed`` as all, some or none of the failed tests passed elsewhere. Per commit and test, the
    smallest and the greatest run that passed tell whether there is another one.
    """
    commit = ["owner", "repo", "commit_hash"]
    rows = named(history).where(F.col("commit_hash").isNotNull())
    # Dealt out by commit and test, rows stay where they are for both comparisons. A run's first row tells if the test failed in it.
    rows = rows.select(*commit, "test_name", "run_id", failed_flag().alias("failed"), passed_flag().alias("passed")).repartition(*commit, "test_name")
    same_test = Window.partitionBy(*commit, "test_name")
    place = F.row_number().over(Window.partitionBy(*commit, "test_name", "run_id").orderBy(F.desc("failed")))
    passing = F.when(F.col("passed"), F.col("run_id"))
    tests = rows.withColumn("place", place).withColumns({"first_pass": F.min(passing).over(same_test), "last_pass": F.max(passing).over(same_test)})
    tests = tests.where("place = 1")
    flaky = (F.col("first_pass") != F.col("run_id")) | (F.col("last_pass") != F.col("run_id"))
    runs = tests.groupBy(*commit, "run_id").agg(
        F.count_if("failed").alias("failed_tests"), F.count_if(F.col("failed") & flaky).alias("flaky_tests")
    )
    runs = runs.withColumn("other_runs", F.count(F.lit(1)).over(Window.partitionBy(*commit)) - 1)
    verdict = (
        F.when(F.col("other_runs") == 0, "not_rerun")
        .when(F.col("flaky_tests") == F.col("failed_tests"), "false_alarm")
        .when(F.col("flaky_tests") > 0, "mixed")
        .otherwise("confirmed")
    )
    return runs.where("failed_tests > 0").withColumn("verdict", verdict)


RUN_DIFF_SQL = """
WITH tests AS (
    SELECT owner, repo, run_id, test_name, bool_or(status = 'Failed') AS failed FROM test_runs WHERE test_name IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT owner, repo, run_id, min(run_at) AS run_at FROM test_runs WHERE test_name IS NOT NULL GROUP BY ALL
), ordered AS (
    SELECT *, lag(run_id) OVER (PARTITION BY owner, repo ORDER BY run_at NULLS LAST, run_id) AS prev_run_id FROM runs
), here AS (
    SELECT o.owner, o.repo, o.run_id, t.test_name, t.failed FROM ordered o JOIN tests t USING (owner, repo, run_id)
), there AS (
    SELECT o.owner, o.repo, o.run_id, t.test_name, t.failed
    FROM ordered o JOIN tests t ON t.owner = o.owner AND t.repo = o.repo AND t.run_id = o.prev_run_id
), counts AS (
    SELECT owner, repo, run_id,
           count(*) FILTER (h.failed AND NOT t.failed) AS newly_failing, count(*) FILTER (NOT h.failed AND t.failed) AS fixed,
           count(*) FILTER (h.failed AND t.failed) AS still_failing,
           count(*) FILTER (t.failed IS NULL) AS added, count(*) FILTER (h.failed IS NULL) AS removed
    FROM here h FULL JOIN there t USING (owner, repo, run_id, test_name)
    GROUP BY ALL
)
SELECT owner, repo, run_id, timezone('UTC', run_at) AS run_at, prev_run_id, newly_failing, fixed, still_failing, added, removed
FROM ordered JOIN counts USING (owner, repo, run_id)
"""

FAILED_RUN_TRIAGE_SQL = """
WITH rows AS (
    SELECT * FROM test_runs WHERE test_name IS NOT NULL AND commit_hash IS NOT NULL
), failed AS (
    SELECT DISTINCT owner, repo, commit_hash, run_id, test_name FROM rows WHERE status = 'Failed'
), judged AS (
    SELECT f.*, EXISTS (
        SELECT 1 FROM rows r
        WHERE r.owner = f.owner AND r.repo = f.repo AND r.commit_hash = f.commit_hash AND r.test_name = f.test_name
          AND r.run_id <> f.run_id AND r.status = 'Passed') AS flaky
    FROM failed f
), runs AS (
    SELECT owner, repo, commit_hash, count(DISTINCT run_id) - 1 AS other_runs FROM rows GROUP BY ALL
), counts AS (
    SELECT owner, repo, commit_hash, run_id, count(*) AS failed_tests, count(*) FILTER (flaky) AS flaky_tests FROM judged GROUP BY ALL
)
SELECT owner, repo, commit_hash, run_id, failed_tests, flaky_tests, other_runs,
       CASE WHEN other_runs = 0 THEN 'not_rerun' WHEN flaky_tests = failed_tests THEN 'false_alarm'
            WHEN flaky_tests > 0 THEN 'mixed' ELSE 'confirmed' END AS verdict
FROM counts JOIN runs USING (owner, repo, commit_hash)
"""
