"""Scores, ranks and display texts of small histories, against numbers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from flakewatch.operators import scoring
from flakewatch.plans import report
from flakewatch.schemas import HISTORY

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def build_history(spark, tests):
    """One row per execution; a test is a list of (status letter, UTC hour or None, milliseconds), one per day."""
    rows = []
    for name, executions in tests.items():
        for run, (status, hour, millis) in enumerate(executions):
            run_at = None if hour is None else DAY + dt.timedelta(days=run, hours=hour)
            word = {"P": "Passed", "F": "Failed"}[status]
            rows.append((len(rows), "acme", "web", run, "c" * 40, name, word, run_at, millis, 1))
    return spark.createDataFrame(rows, HISTORY)


def by_test(frame, column):
    return {r["test_name"]: r[column] for r in frame.collect()}


def test_every_status_change_counts_as_a_flip(spark):
    letters = {"alternating": "PFPFP", "regression": "PPPFFF", "repaired": "FFPP", "steady": "PPPPP", "single": "F"}
    history = build_history(spark, {name: [(s, 9, 10) for s in word] for name, word in letters.items()})
    scores = scoring.flip_score(history)
    assert by_test(scores, "flips") == {"alternating": 4, "regression": 1, "repaired": 1, "steady": 0, "single": 0}
    expected = {"alternating": 1.0, "regression": 0.2, "repaired": 1 / 3, "steady": 0.0, "single": 0.0}
    assert by_test(scores, "flip_score") == pytest.approx(expected)


def test_duration_score_is_the_extra_time_of_failures_up_to_one_second(spark):
    passes = [("P", 9, 100), ("P", 9, 300)]
    history = build_history(
        spark,
        {
            "half a second": [*passes, ("F", 9, 700)],
            "much slower": [*passes, ("F", 9, 5000)],
            "faster": [*passes, ("F", 9, 50)],
            "only passes": passes,
            "only failures": [("F", 9, 900)],
        },
    )
    expected = {"half a second": 0.5, "much slower": 1.0, "faster": 0.0, "only passes": 0.0, "only failures": 0.0}
    assert by_test(scoring.duration_score(history), "duration_score") == pytest.approx(expected)


def test_time_score_is_the_share_of_the_busiest_hour(spark):
    history = build_history(
        spark,
        {
            "morning": [("F", 9, 1), ("F", 9, 1), ("F", 9, 1), ("F", 10, 1), ("P", 11, 1)],
            "two failures": [("F", 9, 1), ("F", 9, 1), ("P", 9, 1)],
            "one without time": [("F", 9, 1), ("F", 9, 1), ("F", None, 1)],
            "never failed": [("P", 9, 1)],
        },
    )
    expected = {"morning": 0.75, "two failures": 0.0, "one without time": 2 / 3, "never failed": 0.0}
    assert by_test(scoring.time_score(history), "time_score") == pytest.approx(expected)


def test_report_ranks_by_composite_then_name_from_five_runs_on(spark):
    mixed = [("P", 8, 100), ("F", 9, 600), ("P", 8, 100), ("F", 9, 600), ("F", 10, 600)]
    regression = [("P", 9, 10)] * 3 + [("F", 9, 10)] * 2
    history = build_history(
        spark, {"b_tied": regression, "mixed": mixed, "a_tied": regression, "four runs": [("P", 9, 1), ("F", 9, 1)] * 2}
    )
    rows = report.flakiness_report(history).orderBy("rank").collect()
    assert [(r["rank"], r["test_name"]) for r in rows] == [(1, "mixed"), (2, "a_tied"), (3, "b_tied")]
    # mixed: 3 flips of 4, half a second slower, 2 of 3 failures at nine.
    first = {c: rows[0][c] for c in ("total_runs", "pass_rate", "flip_score", "duration_score", "time_score", "composite_score")}
    assert first == pytest.approx(
        {"total_runs": 5, "pass_rate": 0.4, "flip_score": 0.75, "duration_score": 0.5, "time_score": 2 / 3, "composite_score": 0.45 + 0.1 + 0.4 / 3}
    )
    assert [r["composite_score"] for r in rows[1:]] == pytest.approx([0.15, 0.15])

    shown = report.terminal_report(history, "acme", "web", top=1).collect()
    assert [r.asDict() for r in shown] == [
        {
            "rank": 1,
            "test_name": "mixed",
            "composite": "0.68",
            "flip": "0.75",
            "duration": "0.50",
            "time": "0.67",
            "pass_rate": "40%",
            "composite_band": "red",
            "flip_band": "red",
            "duration_band": "red",
            "time_band": "red",
        }
    ]
    assert report.terminal_report(history, "acme", "other").count() == 0
