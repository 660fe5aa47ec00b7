"""What the history checks move and hold: figures that must not grow faster than the history."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from flakewatch.operators import cofailures, forecast, history_checks, regressions, requests, run_comparison, scoring, sequence
from flakewatch.plans import report
from flakewatch.schemas import HISTORY, REPORT_REQUESTS
from flakewatch.streaming import history_streams

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def hourly(spark):
    """Made-up history: two tests that run every hour for four days and take turns to fail."""
    runs = [(2 * h + t, "o", "r", h, f"c{h // 2}", f"t{t}", "Failed" if (h + t) % 2 else "Passed", START + dt.timedelta(hours=h), 5, t) for h in range(96) for t in (0, 1)]
    return spark.createDataFrame(runs, HISTORY)


def _plan(df) -> list[str]:
    """The plan's operators, from the result down to the input."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue().splitlines()


def _dealt_out_first(df) -> bool:
    """Whether no rows are grouped before they are shuffled."""
    plan = _plan(df)
    last = {kind: max(i for i, line in enumerate(plan) if kind in line) for kind in ("Aggregate", "Exchange")}
    return last["Aggregate"] < last["Exchange"]


def test_same_commit_stream_keeps_no_state_and_only_mixed_groups(spark, hourly, scratch):
    for part in (0, 1):  # a commit's two runs arrive apart
        hourly.where(f"run_id % 2 = {part}").coalesce(1).write.mode("append").parquet(f"{scratch}/history")
    source = history_streams.history_stream(spark, f"{scratch}/history", max_files_per_trigger=1)
    history_streams.same_commit_flips_stream(source, f"{scratch}/result", f"{scratch}/cp").awaitTermination()
    stored = spark.read.parquet(f"{scratch}/result")
    assert stored.where("passes = 0 OR failures = 0").count() == 0
    assert not os.path.exists(f"{scratch}/cp/state")
    got = history_streams.current_same_commit_flips(spark, f"{scratch}/result")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, history_checks.same_commit_flips(hourly).collect()))
    assert got.count() == 96


def test_failure_classes_are_numbers(spark, hourly):
    classes = cofailures.failure_classes(cofailures.failed_tests(hourly), 3)
    assert dict(classes.dtypes)["class"] == "bigint"
    assert classes.select("class").distinct().count() == 2


def test_failure_groups_of_classes(spark, hourly):
    twins = hourly.selectExpr("id + 1000 AS id", "owner", "repo", "run_id", "commit_hash", "test_name || 'x' AS test_name", "status", "run_at", "duration_ms", "position")
    groups = cofailures.failure_groups(hourly.union(twins)).select("test_name", "group_name", "group_size", "links").collect()
    assert sorted(map(tuple, groups)) == [("t0", "t0", 2, 1), ("t0x", "t0", 2, 1), ("t1", "t1", 2, 1), ("t1x", "t1", 2, 1)]
    pairs = cofailures.class_pairs(cofailures.failed_tests(hourly), cofailures.failure_classes(cofailures.failed_tests(hourly), 3), 3)
    assert dict(pairs.dtypes)["a"] == "bigint"


def test_pairs_of_classes_are_never_shuffled(hourly):
    failures = cofailures.failed_tests(hourly)
    plan = _plan(cofailures.class_pairs(failures, cofailures.failure_classes(failures, 3), 3))
    assert not [line for line in plan if "Exchange hashpartitioning(a#" in line]


def test_transitions_shuffle_the_history_once_and_keep_rows_without_run(spark, hourly):
    lost = spark.createDataFrame([(1000, "o", "r", None, None, "t0", "Passed", None, 5, 0)], hourly.schema.simpleString()[7:-1])
    found = scoring.status_transitions(hourly.unionByName(lost))
    assert {r.id: r.seq for r in found.collect()}[1000] == 97
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    assert ["ReusedExchange" in line for line in plan if "REPARTITION_BY_COL" in line].count(False) == 1


def test_flips_shuffle_the_history_once(hourly):
    found = history_checks.flip_events(hourly)
    assert found.count() == 190
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    assert ["ReusedExchange" in line for line in plan if "REPARTITION_BY_COL" in line] == [False, True]
    assert len([line for line in plan if "Scan" in line]) == 1


def test_streak_borders_leave_out_rows_between_equal_ones(spark, hourly):
    steady = hourly.withColumn("status", F.expr("CASE WHEN run_id BETWEEN 10 AND 19 THEN 'Failed' WHEN run_id = 50 THEN NULL ELSE 'Passed' END"))
    left = sequence.streak_borders(steady.where("test_name = 't0'"), ("owner", "repo", "test_name"))
    # A new segment begins after 72 hours.
    assert sorted(r.run_id for r in left.collect()) == [0, 9, 10, 19, 20, 49, 50, 51, 71, 72, 95]


def test_dedup_sorts_no_part_of_the_input(hourly):
    assert _dealt_out_first(history_checks.history_dedup(hourly))


def test_regressions_sum_up_few_segments(hourly):
    assert regressions._segments(regressions._marked_rows(hourly)).count() <= 4


def test_regressions_read_the_shuffled_history_once(hourly):
    plan = _plan(regressions.regressions(hourly))
    assert not [line for line in plan if "Join" in line or "ReusedExchange" in line]
    assert len([line for line in plan if "Exchange hashpartitioning" in line and "seg_hour" in line]) == 1


def test_triage_groups_no_rows_by_test(hourly):
    plan = _plan(run_comparison.failed_run_triage(hourly))
    assert not [line for line in plan if "Aggregate(keys" in line and "test_name" in line.split("functions")[0]]


def test_run_summary_does_not_sort_the_input(hourly):
    assert "HashAggregate" in [line for line in _plan(history_checks.run_summary(hourly)) if "Aggregate" in line][-1]


def test_forecast_groups_hours_after_the_shuffle(hourly):
    assert _dealt_out_first(forecast.hourly_features(hourly, 0.5))


def test_same_commit_flips_groups_only_mixed_rows(hourly):
    assert _dealt_out_first(history_checks.same_commit_flips(hourly))


def test_changed_tests_shuffles_rows_once(hourly):
    shuffles = [line for line in _plan(run_comparison.changed_tests(hourly)) if "Exchange hashpartitioning" in line and "test_name" in line]
    assert len(shuffles) == 1


def test_projects_with_scores_are_grouped_after_the_shuffle(hourly):
    assert _dealt_out_first(report.flakiness_scores(hourly).select("owner", "repo").distinct())


def test_request_volume_groups_scores_after_the_shuffle(spark, hourly):
    asked = spark.createDataFrame([(1, "o", "r", 5, "web", START), (2, "o", "x", 5, "web", START)], REPORT_REQUESTS)
    missed = requests.unanswered_requests(asked, report.flakiness_scores(hourly))
    assert [line for line in _plan(missed) if "Aggregate" in line or "Exchange" in line][-1].count("Exchange") == 1
    assert sorted((r["repo"], r["unanswered"]) for r in requests.request_volume(asked, missed).collect()) == [("r", 0), ("x", 1)]


def test_scores_sum_up_few_segments(hourly, monkeypatch):
    summed = []
    monkeypatch.setattr(scoring, "test_totals", lambda summaries, key: summed.append(summaries.count()) or sequence.test_totals(summaries, key))
    scores = report.flakiness_scores(hourly).collect()
    assert summed[0] <= 4
    assert [(r.test_name, r.total_runs, r.flip_score, r.time_score) for r in scores] == [("t0", 96, 1.0, 4 / 48), ("t1", 96, 1.0, 4 / 48)]


def test_transitions_sum_up_few_segments(hourly):
    rows = sequence.row_transitions(hourly, ("owner", "repo", "test_name"))
    assert rows.select("test_name", "seg_hour").distinct().count() <= 4
    assert history_checks.flip_events(hourly).count() == scoring.status_transitions(hourly).where("is_flip").count() == 190


def test_transitions_number_rows_across_segments(hourly):
    rows = sequence.row_transitions(hourly, ("owner", "repo", "test_name")).where("test_name = 't0'")
    assert scoring.status_transitions(hourly).where("test_name = 't0' AND seq <> id div 2 + 1").count() == 0
    assert rows.select("seg_hour").distinct().count() <= 2


def test_last_status_stream_stores_few_segments(spark, hourly, scratch):
    hourly.write.parquet(f"{scratch}/history")
    source = history_streams.history_stream(spark, f"{scratch}/history")
    history_streams.last_status_stream(source, f"{scratch}/result", f"{scratch}/work", f"{scratch}/cp").awaitTermination()
    assert spark.read.parquet(f"{scratch}/work/segments").count() <= 4
