"""Ready-to-run jobs over a folder of tables.

Each job takes a session and the folder that holds the tables as
``<folder>/<table>.parquet`` (``test_runs``, ``listing_pages``, ``archives``,
``report_requests``), reads what it needs against explicit schemas and returns a
DataFrame. Jobs that write tables put them under the session's checkpoint folder,
which must be shared by all executors. A path given for a result must not exist yet.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flakewatch.functions.columns import archive_key_from_path
from flakewatch.operators import cofailures, failure_texts, fetches, forecast, history_checks, ingest, requests, run_comparison, scoring
from flakewatch.operators import regressions as regression_search
from flakewatch.plans import harvest as harvest_plan
from flakewatch.plans import report
from flakewatch.schemas import HISTORY, REST_RESPONSES, TEST_KEY
from flakewatch.session import is_directory, path_exists, scratch_path
from flakewatch.sources import archives as archive_source
from flakewatch.sources import listings, tables
from flakewatch.streaming import changelog as stream_changelog
from flakewatch.streaming import harvest_streams, history_streams, landing_harvest

# The project a single-project job reports on when the caller names none.
HOT_OWNER = "northwind-labs"
HOT_REPO = "core-platform"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_history(spark, table_path(tables_dir, "test_runs"))


# Reports ----------------------------------------------------------------------------------


def flakiness_report(spark: SparkSession, tables_dir: str, top: int = report.DEFAULT_TOP) -> DataFrame:
    """Per project, the ``top`` flakiest tests of the stored history."""
    return report.flakiness_report(history(spark, tables_dir), top=top)


def flakiness_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every qualifying test scored and ranked within its project."""
    return report.flakiness_scores(history(spark, tables_dir))


def flakiness_as_of(
    spark: SparkSession, tables_dir: str, cutoff: _dt.datetime = _dt.datetime(2026, 6, 1, tzinfo=_dt.timezone.utc)
) -> DataFrame:
    """The scores as they stood at ``cutoff``."""
    return report.flakiness_as_of(history(spark, tables_dir), cutoff)


def top_flaky_overall(spark: SparkSession, tables_dir: str, top: int = report.DEFAULT_TOP) -> DataFrame:
    return report.top_flaky_overall(history(spark, tables_dir), top=top)


def severity_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.severity_bands(flakiness_report(spark, tables_dir))


def formatted_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.formatted_report(flakiness_report(spark, tables_dir))


def terminal_report(
    spark: SparkSession, tables_dir: str, owner: str = HOT_OWNER, repo: str = HOT_REPO, top: int = report.DEFAULT_TOP
) -> DataFrame:
    return report.terminal_report(history(spark, tables_dir), owner, repo, top=top)


def project_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.project_summary(history(spark, tables_dir))


# Scores and per-test statistics -------------------------------------------------------------


def merge_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.merge_scores(history(spark, tables_dir))


def run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.run_stats(history(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.status_transitions(history(spark, tables_dir))


def flip_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.flip_score(history(spark, tables_dir))


def duration_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.duration_by_status(history(spark, tables_dir))


def duration_score(spark: SparkSession, tables_dir: str, saturation_ms: float = scoring.SATURATION_MS) -> DataFrame:
    return scoring.duration_score(history(spark, tables_dir), saturation_ms=saturation_ms)


def failure_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.failure_hours(history(spark, tables_dir))


def time_score(spark: SparkSession, tables_dir: str, min_failures: int = scoring.MIN_FAILURES) -> DataFrame:
    return scoring.time_score(history(spark, tables_dir), min_failures=min_failures)


def significant_tests(spark: SparkSession, tables_dir: str, min_runs: int = scoring.MIN_RUNS) -> DataFrame:
    return scoring.significant_tests(history(spark, tables_dir), min_runs=min_runs)


def failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.failed_runs(history(spark, tables_dir))


def distinct_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.distinct_tests(history(spark, tables_dir))


def approx_distinct_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.approx_distinct_tests(history(spark, tables_dir))


# Triage and health checks -------------------------------------------------------------------


def flip_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.flip_events(history(spark, tables_dir))


def broken_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.broken_tests(history(spark, tables_dir))


def status_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.status_sequence(history(spark, tables_dir))


def test_last_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.test_last_status(history(spark, tables_dir))


def flakiness_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.flakiness_by_week(history(spark, tables_dir))


def same_commit_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.same_commit_flips(history(spark, tables_dir))


def commit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.commit_summary(history(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.run_summary(history(spark, tables_dir))


def repeated_names_in_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.repeated_names_in_run(history(spark, tables_dir))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.name_variants(history(spark, tables_dir))


def late_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.late_runs(history(spark, tables_dir))


def position_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.position_by_status(history(spark, tables_dir))


def slowest_tests(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    return history_checks.slowest_tests(history(spark, tables_dir), top=top)


def project_failure_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.project_failure_hours(history(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.approx_duration_quantiles(history(spark, tables_dir))


def history_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_checks.history_validation(history(spark, tables_dir))


def history_scan(spark: SparkSession, tables_dir: str, owner: str = HOT_OWNER, repo: str = HOT_REPO) -> DataFrame:
    return tables.history_scan(history(spark, tables_dir), owner, repo)


def history_dedup(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the history with duplicate runs collapsed, partitioned by project; return the written table."""
    target = output_path or scratch_path(spark, "history-dedup")
    deduped = history_checks.history_dedup(history(spark, tables_dir))
    harvest_plan.write_history(deduped, target)
    return tables.read_parquet(spark, target, HISTORY)


def failure_cooccurrence(spark: SparkSession, tables_dir: str, min_common: int = cofailures.MIN_COMMON) -> DataFrame:
    """Pairs of tests that keep failing in the same runs."""
    return cofailures.failure_cooccurrence(history(spark, tables_dir), min_common)


def failure_groups(spark: SparkSession, tables_dir: str, min_jaccard: float = cofailures.MIN_JACCARD) -> DataFrame:
    """Groups of tests that keep failing together."""
    return cofailures.failure_groups(history(spark, tables_dir), min_jaccard=min_jaccard)


def regressions(spark: SparkSession, tables_dir: str, min_streak: int = regression_search.MIN_STREAK) -> DataFrame:
    """Where tests broke for a while, with the suspect commit and the run that repaired them."""
    return regression_search.regressions(history(spark, tables_dir), min_streak)


def run_diff(spark: SparkSession, tables_dir: str, changes_path: str | None = None) -> DataFrame:
    """Compare every run with the one before it; the changed tests go to a table of their own."""
    target = changes_path or scratch_path(spark, "changed-tests")
    run_comparison.changed_tests(history(spark, tables_dir)).write.parquet(target)
    return run_comparison.run_diff(history(spark, tables_dir), spark.read.parquet(target))


def failed_run_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which failed runs were false alarms, by other runs of the same commit."""
    return run_comparison.failed_run_triage(history(spark, tables_dir))


def failure_forecast(
    spark: SparkSession, tables_dir: str, cutoff: _dt.datetime = _dt.datetime(2026, 6, 1, tzinfo=_dt.timezone.utc)
) -> DataFrame:
    """How likely each execution from ``cutoff`` on was to fail, by what was known before."""
    return forecast.failure_forecast(history(spark, tables_dir), cutoff)


# Report requests ----------------------------------------------------------------------------


def report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_report_requests(spark, table_path(tables_dir, "report_requests"))


def answer_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.answer_report_requests(report_requests(spark, tables_dir), flakiness_scores(spark, tables_dir))


def unanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.unanswered_requests(report_requests(spark, tables_dir), flakiness_scores(spark, tables_dir))


def request_retries(spark: SparkSession, tables_dir: str, window_seconds: float = requests.RETRY_WINDOW_SECONDS) -> DataFrame:
    return requests.request_retries(report_requests(spark, tables_dir), window_seconds)


def request_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_volume(report_requests(spark, tables_dir), unanswered_requests(spark, tables_dir))


def report_json(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the report as JSON lines, one folder per project; return the records."""
    target = output_path or scratch_path(spark, "report-json")
    return report.write_report_json(flakiness_report(spark, tables_dir), target)


def passed_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with its passed and failed flags."""
    return scoring.flagged_rows(history(spark, tables_dir))


def run_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with the UTC hour of day of its run."""
    return scoring.run_hours(history(spark, tables_dir))


def fill_missing_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time scores of every qualifying test, zero for tests that never failed."""
    return scoring.fill_missing_scores(history(spark, tables_dir))


def composite_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.composite_scores(history(spark, tables_dir))


def top_flaky(
    spark: SparkSession, tables_dir: str, owner: str = HOT_OWNER, repo: str = HOT_REPO, top: int = report.DEFAULT_TOP
) -> DataFrame:
    """One project's flakiest tests."""
    return report.top_flaky(history(spark, tables_dir), owner, repo, top)


# Listings, archives and the harvest -----------------------------------------------------------


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_listing_pages(spark, table_path(tables_dir, "listing_pages"))


def archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_archives(spark, table_path(tables_dir, "archives"))


def artifact_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.artifact_listing(listing_pages(spark, tables_dir))


def distinct_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    firsts = listings.distinct_artifacts(listings.artifact_listing(listing_pages(spark, tables_dir), with_landed_at=True))
    return firsts.drop("first_listed_at")


def listing_page_check(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Validate every landed page and write the pages that cannot be harvested to a quarantine table."""
    checked = listings.listing_page_check(listing_pages(spark, tables_dir))
    target = quarantine_path or scratch_path(spark, "quarantined-pages")
    checked.where(F.col("status") != "ok").write.parquet(target)
    return checked


def archive_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_source.archive_extract(archives(spark, tables_dir))


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_source.archive_members(archives(spark, tables_dir))


def junit_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_source.junit_cases(archives(spark, tables_dir))


def junit_document_status(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Classify every archive's report; archives whose report is unusable go to a quarantine table."""
    statuses = archive_source.junit_document_status(archives(spark, tables_dir)).checkpoint(eager=True)
    target = quarantine_path or scratch_path(spark, "quarantined-archives")
    statuses.where(F.col("status") != "ok").write.parquet(target)
    return statuses


def case_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status of every case of every well-formed landed report."""
    return archive_source.case_statuses(archives(spark, tables_dir))


def duration_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duration of every case of every well-formed landed report, as truncated milliseconds."""
    return archive_source.case_durations(archives(spark, tables_dir))


def new_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.new_runs(artifact_listing(spark, tables_dir), history(spark, tables_dir))


def _listed_documents(spark: SparkSession, tables_dir: str, listing: DataFrame) -> DataFrame:
    """Parsed documents of the archives that listed entries point to, checkpointed once."""
    wanted = listing.where(F.col("artifact_key").isNotNull()).select("artifact_key").distinct()
    landed = archives(spark, tables_dir).withColumn("artifact_key", archive_key_from_path("path"))
    needed = landed.join(ingest.size_checked_broadcast(wanted), "artifact_key", "left_semi").drop("artifact_key")
    return archive_source.parsed_documents(needed).checkpoint(eager=True)


def first_usable_artifact(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = listings.artifact_listing(listing_pages(spark, tables_dir), with_landed_at=True)
    return ingest.first_usable_artifact(listing, _listed_documents(spark, tables_dir, listing))


def attach_run_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = artifact_listing(spark, tables_dir)
    cases = archive_source.document_cases(_listed_documents(spark, tables_dir, listing))
    return ingest.attach_run_metadata(listing, cases)


def orphan_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.orphan_archives(archives(spark, tables_dir), artifact_listing(spark, tables_dir))


def late_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    firsts = listings.distinct_artifacts(listings.artifact_listing(listing_pages(spark, tables_dir), with_landed_at=True))
    return ingest.late_archives(firsts, archives(spark, tables_dir))


def failure_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures grouped by their error text, whatever numbers it holds."""
    return failure_texts.failure_signatures(archives(spark, tables_dir), artifact_listing(spark, tables_dir))


def fetch_listings(spark: SparkSession, tables_dir: str, pages_path: str | None = None) -> DataFrame:
    """What each recorded fetch of listings and archives obtained, and where it stopped.

    The listing pages obtained are written as a table that the harvest can read.
    """
    responses = tables.read_parquet(spark, table_path(tables_dir, "rest_responses"), REST_RESPONSES)
    known = fetches.answers(responses)
    fetches.fetched_pages(known).write.parquet(pages_path or scratch_path(spark, "fetched-pages"))
    return fetches.fetch_summaries(known)


def _decisions(spark: SparkSession, tables_dir: str, outcomes_path: str | None = None) -> DataFrame:
    """Decide and write the outcomes of harvesting every landed page against the stored history."""
    folder = outcomes_path or scratch_path(spark, "harvest-outcomes")
    listing = listings.artifact_listing(listing_pages(spark, tables_dir), with_landed_at=True)
    written, _ = harvest_plan.record_outcomes(
        spark, listing, archives(spark, tables_dir), history(spark, tables_dir), folder
    )
    return written


def harvest_outcomes(spark: SparkSession, tables_dir: str, outcomes_path: str | None = None) -> DataFrame:
    """Every listed entry's harvest outcome, written as a table and read back."""
    return ingest.harvest_outcomes(_decisions(spark, tables_dir, outcomes_path))


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.outcome_counts(harvest_outcomes(spark, tables_dir))


def dropped_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.dropped_shards(_decisions(spark, tables_dir))


def expired_artifact_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.expired_artifact_backlog(_decisions(spark, tables_dir), archives(spark, tables_dir), history(spark, tables_dir))


def quarantine_bad_artifacts(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write every unusable listed entry and page, with its reason, to a quarantine table; return it."""
    target = quarantine_path or scratch_path(spark, "quarantine")
    bad = ingest.quarantine(_decisions(spark, tables_dir), listing_pages(spark, tables_dir))
    bad.write.parquet(target)
    return spark.read.parquet(target)


def harvest(
    spark: SparkSession,
    tables_dir: str,
    history_path: str | None = None,
    outcomes_path: str | None = None,
    owner: str | None = None,
    repo: str | None = None,
) -> DataFrame:
    """Harvest every landed page against the stored history; return the rows appended.

    The stored ``test_runs`` table is read, never written: new rows go to the history
    table at ``history_path`` (a fresh folder under the checkpoint folder by default),
    which together with ``test_runs`` makes up the history.
    """
    return harvest_plan.harvest(
        spark,
        listing_pages(spark, tables_dir),
        archives(spark, tables_dir),
        history_path or scratch_path(spark, "history"),
        outcomes_path or scratch_path(spark, "harvest-outcomes"),
        base_history=history(spark, tables_dir),
        owner=owner,
        repo=repo,
    )


def harvest_project(spark: SparkSession, tables_dir: str, owner: str = HOT_OWNER, repo: str = HOT_REPO) -> DataFrame:
    """Harvest one project's landed pages; other projects are left alone."""
    return harvest(spark, tables_dir, owner=owner, repo=repo)


def history_append(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Harvest into a history table partitioned by project and return all of it, ids included.

    A table that does not exist yet starts with the stored ``test_runs``.
    """
    target = history_path or scratch_path(spark, "history")
    if not path_exists(spark, target):
        harvest_plan.write_history(history(spark, tables_dir), target)
    pages, outcomes = listing_pages(spark, tables_dir), scratch_path(spark, "harvest-outcomes")
    harvest_plan.harvest(spark, pages, archives(spark, tables_dir), target, outcomes)
    return tables.read_history(spark, target)


# Streams ------------------------------------------------------------------------------------------
#
# Each streaming job reads its source folder as a file stream, runs until every file
# present is processed (an ``availableNow`` trigger) and returns the result table.
# Progress, state and results live under ``state_path``. A job called again with the same folder
# goes on where it stopped; without one, each call starts afresh under the session's checkpoint folder.


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """(folder, file glob) to watch for a table: its part files when it is a folder, else the one file."""
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return path, "*.parquet"
    return tables_dir, f"{name}.parquet"


def _history_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_streams.history_stream(spark, *_stream_source(spark, tables_dir, "test_runs"))


def _stream_paths(spark: SparkSession, name: str, state_path: str | None) -> tuple[str, str, str]:
    base = state_path.rstrip("/") if state_path else scratch_path(spark, name)
    return f"{base}/result", f"{base}/work", f"{base}/checkpoint"


def streaming_run_stats(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    result, _, checkpoint = _stream_paths(spark, "stream-run-stats", state_path)
    _run(history_streams.run_stats_stream(_history_source(spark, tables_dir), result, checkpoint))
    return stream_changelog.current(spark, result, list(TEST_KEY)).select(*TEST_KEY, "total_runs", "passes", "pass_rate")


def streaming_failure_hours(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    result, _, checkpoint = _stream_paths(spark, "stream-failure-hours", state_path)
    source = _history_source(spark, tables_dir)
    _run(history_streams.failure_hours_stream(source, result, checkpoint))
    return stream_changelog.current(spark, result, [*TEST_KEY, "hour"]).select(*TEST_KEY, "hour", "failures")


def streaming_duration_score(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    result, _, checkpoint = _stream_paths(spark, "stream-duration-score", state_path)
    source = _history_source(spark, tables_dir)
    _run(history_streams.duration_score_stream(source, result, checkpoint))
    return stream_changelog.current(spark, result, list(TEST_KEY)).select(*TEST_KEY, "duration_score")


def streaming_time_score(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    result, _, checkpoint = _stream_paths(spark, "stream-time-score", state_path)
    source = _history_source(spark, tables_dir)
    _run(history_streams.time_score_stream(source, result, checkpoint))
    return stream_changelog.current(spark, result, list(TEST_KEY)).select(*TEST_KEY, "failures", "time_score")


def streaming_flip_score(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    result, work, checkpoint = _stream_paths(spark, "stream-flip-score", state_path)
    source = _history_source(spark, tables_dir)
    _run(history_streams.flip_score_stream(source, result, work, checkpoint))
    return stream_changelog.current(spark, result, list(TEST_KEY)).select(*TEST_KEY, "total_runs", "flips", "flip_score")


def streaming_test_last_status(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    result, work, checkpoint = _stream_paths(spark, "stream-last-status", state_path)
    source = _history_source(spark, tables_dir)
    _run(history_streams.last_status_stream(source, result, work, checkpoint))
    return stream_changelog.current(spark, result, list(TEST_KEY)).select(
        *TEST_KEY, "last_status", "last_run_id", "last_run_at", "streak"
    )


def streaming_flakiness_report(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    result, work, checkpoint = _stream_paths(spark, "stream-report", state_path)
    source = _history_source(spark, tables_dir)
    _run(history_streams.flakiness_report_stream(source, result, work, checkpoint))
    return history_streams.current_report(spark, result)


def streaming_same_commit_flips(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    result, _, checkpoint = _stream_paths(spark, "stream-same-commit", state_path)
    source = _history_source(spark, tables_dir)
    _run(history_streams.same_commit_flips_stream(source, result, checkpoint))
    return history_streams.current_same_commit_flips(spark, result)


def streaming_junit_cases(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    result, work, checkpoint = _stream_paths(spark, "stream-junit", state_path)
    source = harvest_streams.archive_stream(spark, *_stream_source(spark, tables_dir, "archives"))
    _run(harvest_streams.junit_cases_stream(source, result, f"{work}/quarantine", checkpoint))
    return spark.read.parquet(result).drop("batch_id")


def _harvest_stream(spark: SparkSession, tables_dir: str, name: str, state_path: str | None) -> tuple[str, str]:
    base = state_path.rstrip("/") if state_path else scratch_path(spark, name)
    history_path, outcomes_path = f"{base}/history", f"{base}/outcomes"
    source = harvest_streams.page_table_stream(spark, *_stream_source(spark, tables_dir, "listing_pages"))
    query = harvest_streams.incremental_harvest(
        source,
        lambda: archives(spark, tables_dir),
        history_path,
        outcomes_path,
        f"{base}/checkpoint",
        base_history=history(spark, tables_dir),
    )
    _run(query)
    return history_path, outcomes_path


def incremental_harvest(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Harvest landed pages as a stream; return every row appended to the history."""
    history_path, _ = _harvest_stream(spark, tables_dir, "stream-harvest", state_path)
    return tables.read_history(spark, history_path).drop("id")


def streaming_history_append(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Harvest landed pages as a stream; return the whole history afterwards, ids included."""
    history_path, _ = _harvest_stream(spark, tables_dir, "stream-history-append", state_path)
    return history(spark, tables_dir).unionByName(tables.read_history(spark, history_path))


def streaming_outcome_counts(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    _, outcomes_path = _harvest_stream(spark, tables_dir, "stream-outcome-counts", state_path)
    return harvest_streams.outcome_counts_table(spark, outcomes_path)


def harvest_late_archives(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Harvest pages and archives as both land; return the cases of every run stored so far."""
    state = state_path or scratch_path(spark, "stream-landing-harvest")
    pages = harvest_streams.page_table_stream(spark, *_stream_source(spark, tables_dir, "listing_pages"))
    landed = harvest_streams.archive_stream(spark, *_stream_source(spark, tables_dir, "archives"))
    _run(landing_harvest.harvest_as_landed(pages, landed, state, history(spark, tables_dir)))
    return landing_harvest.harvested_cases(spark, state)
