"""Streaming jobs equal their batch counterparts when the history lands in several batches.

The history of a table folder is landed as four Parquet files, split by a hash of
the run so that each file holds runs from the whole time span; with one file per
trigger, every batch brings rows that sort before rows already seen.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import oracle
from flakewatch import jobs
from flakewatch.operators import history_checks, scoring
from flakewatch.plans import report
from flakewatch.schemas import TEST_KEY
from flakewatch.streaming import changelog, history_streams

ONE_FILE = 1


@pytest.fixture(scope="module", params=["odd"])
def landed(request, spark, data_root, tmp_path_factory):
    tables = os.path.join(data_root, request.param)
    folder = str(tmp_path_factory.mktemp("landed"))
    history = jobs.history(spark, tables)
    history.repartition(4, F.xxhash64("owner", "repo", "run_id")).write.parquet(f"{folder}/history")
    return tables, f"{folder}/history", str(tmp_path_factory.mktemp("work"))


def _source(spark, folder):
    return history_streams.history_stream(spark, folder, max_files_per_trigger=ONE_FILE)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None
    assert query.lastProgress is not None


def _same(actual, expected):
    oracle.assert_same(actual.toPandas(), expected.select(*actual.columns).toPandas())


def test_report_stream(spark, landed):
    tables, folder, work = landed
    out = f"{work}/report"
    _run(history_streams.flakiness_report_stream(_source(spark, folder), f"{out}/result", f"{out}/work", f"{out}/cp"))
    _same(history_streams.current_report(spark, f"{out}/result"), report.flakiness_report(jobs.history(spark, tables)))


def test_flip_and_last_status_streams(spark, landed):
    tables, folder, work = landed
    flips, last = f"{work}/flips", f"{work}/last"
    _run(history_streams.flip_score_stream(_source(spark, folder), f"{flips}/result", f"{flips}/work", f"{flips}/cp"))
    _run(history_streams.last_status_stream(_source(spark, folder), f"{last}/result", f"{last}/work", f"{last}/cp"))
    history = jobs.history(spark, tables)
    got = changelog.current(spark, f"{flips}/result", list(TEST_KEY)).select(*TEST_KEY, "total_runs", "flips", "flip_score")
    _same(got, scoring.flip_score(history))
    got = changelog.current(spark, f"{last}/result", list(TEST_KEY)).select(
        *TEST_KEY, "last_status", "last_run_id", "last_run_at", "streak"
    )
    _same(got, history_checks.test_last_status(history))


def test_order_free_streams(spark, landed):
    tables, folder, work = landed
    history = jobs.history(spark, tables)
    cases = [
        (history_streams.run_stats_stream, list(TEST_KEY), ["total_runs", "passes", "pass_rate"], jobs.run_stats),
        (history_streams.duration_score_stream, list(TEST_KEY), ["duration_score"], jobs.duration_score),
        (history_streams.time_score_stream, list(TEST_KEY), ["failures", "time_score"], jobs.time_score),
        (history_streams.failure_hours_stream, [*TEST_KEY, "hour"], ["failures"], jobs.failure_hours),
    ]
    for i, (start, key, cols, batch_job) in enumerate(cases):
        out = f"{work}/order-free-{i}"
        _run(start(_source(spark, folder), f"{out}/result", f"{out}/cp"))
        got = changelog.current(spark, f"{out}/result", key).select(*key, *cols)
        _same(got, batch_job(spark, tables))
    assert history.count() > 0


def test_same_commit_stream(spark, landed):
    tables, folder, work = landed
    out = f"{work}/same-commit"
    _run(history_streams.same_commit_flips_stream(_source(spark, folder), f"{out}/result", f"{out}/cp"))
    _same(history_streams.current_same_commit_flips(spark, f"{out}/result"), jobs.same_commit_flips(spark, tables))
