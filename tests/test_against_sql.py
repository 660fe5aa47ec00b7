"""Every job whose result SQL can state, compared with a DuckDB statement on the same tables."""

from __future__ import annotations

import os

import pytest

from flakewatch import jobs
from flakewatch.operators import history_checks as checks
from flakewatch.operators import requests as req
from flakewatch.operators import cofailures, regressions, run_comparison, scoring
from flakewatch.plans import report
from flakewatch.sources import listings

import oracle

REQUESTS_SQL = req.requests_sql(report.FLAKINESS_SCORES_SQL)

CASES = {
    "flakiness_report": (jobs.flakiness_report, report.FLAKINESS_REPORT_SQL),
    "flakiness_scores": (jobs.flakiness_scores, report.FLAKINESS_SCORES_SQL),
    "flakiness_as_of": (jobs.flakiness_as_of, report.FLAKINESS_AS_OF_SQL),
    "top_flaky_overall": (jobs.top_flaky_overall, report.TOP_FLAKY_OVERALL_SQL),
    "severity_bands": (jobs.severity_bands, report.SEVERITY_BANDS_SQL),
    "project_summary": (jobs.project_summary, report.PROJECT_SUMMARY_SQL),
    "run_stats": (jobs.run_stats, scoring.RUN_STATS_SQL),
    "failed_runs": (jobs.failed_runs, scoring.FAILED_RUNS_SQL),
    "significant_tests": (jobs.significant_tests, scoring.SIGNIFICANT_TESTS_SQL),
    "duration_by_status": (jobs.duration_by_status, scoring.DURATION_BY_STATUS_SQL),
    "duration_score": (jobs.duration_score, scoring.DURATION_SCORE_SQL),
    "failure_hours": (jobs.failure_hours, scoring.FAILURE_HOURS_SQL),
    "time_score": (jobs.time_score, scoring.TIME_SCORE_SQL),
    "status_transitions": (jobs.status_transitions, scoring.STATUS_TRANSITIONS_SQL),
    "flip_score": (jobs.flip_score, scoring.FLIP_SCORE_SQL),
    "merge_scores": (jobs.merge_scores, scoring.MERGE_SCORES_SQL),
    "distinct_tests": (jobs.distinct_tests, scoring.DISTINCT_TESTS_SQL),
    "flip_events": (jobs.flip_events, checks.FLIP_EVENTS_SQL),
    "broken_tests": (jobs.broken_tests, checks.BROKEN_TESTS_SQL),
    "status_sequence": (jobs.status_sequence, checks.STATUS_SEQUENCE_SQL),
    "test_last_status": (jobs.test_last_status, checks.TEST_LAST_STATUS_SQL),
    "flakiness_by_week": (jobs.flakiness_by_week, checks.FLAKINESS_BY_WEEK_SQL),
    "same_commit_flips": (jobs.same_commit_flips, checks.SAME_COMMIT_FLIPS_SQL),
    "commit_summary": (jobs.commit_summary, checks.COMMIT_SUMMARY_SQL),
    "run_summary": (jobs.run_summary, checks.RUN_SUMMARY_SQL),
    "repeated_names_in_run": (jobs.repeated_names_in_run, checks.REPEATED_NAMES_IN_RUN_SQL),
    "name_variants": (jobs.name_variants, checks.NAME_VARIANTS_SQL),
    "late_runs": (jobs.late_runs, checks.LATE_RUNS_SQL),
    "position_by_status": (jobs.position_by_status, checks.POSITION_BY_STATUS_SQL),
    "slowest_tests": (jobs.slowest_tests, checks.SLOWEST_TESTS_SQL),
    "project_failure_hours": (jobs.project_failure_hours, checks.PROJECT_FAILURE_HOURS_SQL),
    "history_validation": (jobs.history_validation, checks.HISTORY_VALIDATION_SQL),
    "history_dedup": (jobs.history_dedup, checks.HISTORY_DEDUP_SQL),
    "history_scan": (jobs.history_scan, checks.HISTORY_SCAN_SQL),
    "answer_report_requests": (jobs.answer_report_requests, REQUESTS_SQL["answer_report_requests"]),
    "unanswered_requests": (jobs.unanswered_requests, REQUESTS_SQL["unanswered_requests"]),
    "request_retries": (jobs.request_retries, REQUESTS_SQL["request_retries"]),
    "request_volume": (jobs.request_volume, REQUESTS_SQL["request_volume"]),
    "listing_page_check": (jobs.listing_page_check, listings.LISTING_PAGE_CHECK_SQL),
    "artifact_listing": (jobs.artifact_listing, listings.ARTIFACT_LISTING_SQL),
    "passed_flag": (jobs.passed_flag, scoring.FLAGGED_ROWS_SQL),
    "run_hour": (jobs.run_hour, scoring.RUN_HOURS_SQL),
    "fill_missing_scores": (jobs.fill_missing_scores, scoring.FILL_MISSING_SCORES_SQL),
    "composite_score": (jobs.composite_score, scoring.COMPOSITE_SCORE_SQL),
    "top_flaky": (jobs.top_flaky, report.TOP_FLAKY_SQL),
    "failure_cooccurrence": (jobs.failure_cooccurrence, cofailures.FAILURE_COOCCURRENCE_SQL),
    "regressions": (jobs.regressions, regressions.REGRESSIONS_SQL),
    "run_diff": (jobs.run_diff, run_comparison.RUN_DIFF_SQL),
    "failed_run_triage": (jobs.failed_run_triage, run_comparison.FAILED_RUN_TRIAGE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables_dir = os.path.join(data_root, folder)
    actual = job(spark, tables_dir).toPandas()
    expected = oracle.duck(sql, tables_dir)
    oracle.assert_same(actual, expected)
