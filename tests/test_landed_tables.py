"""Jobs over listings and archives against plain walks over the stored tables, odd ones included."""

from __future__ import annotations

import io
import json
import os
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flakewatch import jobs
from flakewatch.functions.columns import percent_text, score_text
from flakewatch.schemas import HISTORY
from flakewatch.sources import listings, tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark, data_root):
    """A table folder with its listed entries, archives by key and cases by key."""
    folder = os.path.join(data_root, request.param)
    entries = listings.artifact_listing(jobs.listing_pages(spark, folder), with_landed_at=True).collect()
    archives = {r.path.rsplit("/", 1)[1].removesuffix(".zip"): r for r in jobs.archives(spark, folder).collect()}
    cases: dict[str, list] = {}
    for c in jobs.junit_cases(spark, folder).collect():
        cases.setdefault(c.artifact_key, []).append(c)
    return folder, sorted(entries, key=lambda e: (e.landed_at, e.page_path, e.listing_pos)), archives, cases


def stored_runs(spark, folder) -> set[tuple]:
    return {tuple(r) for r in jobs.history(spark, folder).select("owner", "repo", "run_id").distinct().collect()}


def test_archive_contents(spark, landed):
    folder, _, archives, _ = landed
    reports, members = {}, Counter()
    for key, row in archives.items():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row.content))
        except zipfile.BadZipFile:
            reports[key] = ("bad_archive", None)
            continue
        members.update((key, i.filename, i.file_size) for i in archive.infolist())
        named = "results.xml" in archive.namelist()
        reports[key] = ("ok", archive.read("results.xml")) if named else ("no_results_xml", None)
    assert {r.artifact_key: (r.status, None if r.xml is None else bytes(r.xml)) for r in jobs.archive_extract(spark, folder).collect()} == reports
    assert Counter(tuple(r) for r in jobs.archive_members(spark, folder).collect()) == members


def test_runs_and_their_first_usable_artifact(spark, landed):
    folder, entries, _, cases = landed
    stored = stored_runs(spark, folder)
    named = [e for e in entries if e.run_id is not None]
    new = Counter((e.owner, e.repo, e.run_id) for e in named if (e.owner, e.repo, e.run_id) not in stored)
    assert {tuple(r) for r in jobs.new_runs(spark, folder).collect()} == {(*run, n) for run, n in new.items()}
    first: dict[tuple, tuple] = {}
    for e in named:
        if e.artifact_key in cases:
            first.setdefault((e.owner, e.repo, e.run_id), (e.page_path, e.listing_pos, e.artifact_key, len(cases[e.artifact_key])))
    found = jobs.first_usable_artifact(spark, folder).collect()
    assert {tuple(r) for r in found} == {(*run, *pick) for run, pick in first.items()} and len(found) == len(first)


def test_cases_carry_their_run(spark, landed):
    folder, entries, _, cases = landed
    expected = Counter(
        (e.page_path, e.listing_pos, e.owner, e.repo, e.run_id, e.commit_hash, e.run_at, c.position, c.test_name, c.status, c.duration_ms)
        for e in entries if e.run_id is not None
        for c in cases.get(e.artifact_key, ())
    )
    assert Counter(tuple(r) for r in jobs.attach_run_metadata(spark, folder).collect()) == expected


def test_archives_without_or_before_their_listing(spark, landed):
    folder, entries, archives, _ = landed
    listed = {e.artifact_key for e in entries}
    orphans = jobs.orphan_archives(spark, folder).collect()
    assert {r.artifact_key for r in orphans} == archives.keys() - listed and len(orphans) == len(archives.keys() - listed)
    first: dict[tuple, object] = {}
    for e in entries:
        if e.artifact_id is not None:
            first.setdefault((e.owner, e.repo, e.artifact_id), e)
    pages = Counter((e.owner, e.repo, e.artifact_id) for e in entries)
    found = {(r.owner, r.repo, r.artifact_id): r for r in jobs.distinct_artifacts(spark, folder).collect()}
    assert {k: (r.page_path, r.listing_pos, r.run_id, r.pages) for k, r in found.items()} == {
        k: (e.page_path, e.listing_pos, e.run_id, pages[k]) for k, e in first.items()
    }
    late = {}
    for key, e in first.items():
        if e.artifact_key in archives and (at := archives[e.artifact_key].modificationTime) > e.landed_at:
            late[key] = int((at - e.landed_at).total_seconds())
    assert {(r.owner, r.repo, r.artifact_id): r.delay_seconds for r in jobs.late_archives(spark, folder).collect()} == late


def test_skipped_missing_and_bad_artifacts(spark, landed):
    folder, entries, archives, cases = landed
    outcomes = {(r.page_path, r.listing_pos): r.outcome for r in jobs.harvest_outcomes(spark, folder).collect()}
    stored = stored_runs(spark, folder)
    runs: dict[tuple, list] = {}
    for e in entries:
        if e.run_id is not None and (e.owner, e.repo, e.run_id) not in stored:
            runs.setdefault((e.owner, e.repo, e.run_id), []).append(e)
    dropped, backlog = {}, {}
    for run, own in runs.items():
        taken = next((e for e in own if outcomes[e.page_path, e.listing_pos] == "ingested"), None)
        others = {e.artifact_id: len(cases[e.artifact_key]) for e in own if taken and e.artifact_key in cases and e.artifact_id != taken.artifact_id}
        if others:
            dropped[run] = (taken.artifact_id, len(others), sum(others.values()))
        missing = {e.artifact_id for e in own if e.artifact_key not in archives}
        if taken is None and missing:
            backlog[run] = (len({e.artifact_id for e in own}), len(missing))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.dropped_shards(spark, folder).collect()} == dropped
    assert {tuple(r)[:3]: tuple(r)[3:5] for r in jobs.expired_artifact_backlog(spark, folder).collect()} == backlog
    pages = {r.page_path: r.status for r in jobs.listing_page_check(spark, folder).collect() if r.status != "ok"}
    bad = Counter((*place, o) for place, o in outcomes.items() if o not in ("ingested", "already_stored"))
    bad.update((path, None, status) for path, status in pages.items())
    found = jobs.quarantine_bad_artifacts(spark, folder).collect()
    assert Counter((r.page_path, r.listing_pos, r.reason) for r in found) == bad


def test_appended_history_is_whole_and_keeps_its_ids(spark, landed, scratch):
    folder = landed[0]
    before = {r.id: tuple(r)[1:] for r in jobs.history(spark, folder).collect()}
    rows = Counter(tuple(r) for r in jobs.harvest(spark, folder).select(*HISTORY.fieldNames()[1:]).collect())
    assert rows
    for _ in range(2):  # a second harvest adds nothing
        table = jobs.history_append(spark, folder, f"{scratch}/history").collect()
        new = [r for r in table if r.id not in before]
        assert {r.id: tuple(r)[1:] for r in table if r.id in before} == before
        assert Counter(tuple(r)[1:] for r in new) == rows and len({r.id for r in table}) == len(table) and min(r.id for r in new) > max(before)
    assert any(name.startswith("owner=") for name in os.listdir(f"{scratch}/history"))


def test_a_project_is_harvested_alone(spark, landed):
    folder, entries = landed[:2]
    owner, repo = Counter((e.owner, e.repo) for e in entries).most_common(1)[0][0]
    whole = jobs.harvest(spark, folder).where((F.col("owner") == owner) & (F.col("repo") == repo))
    assert Counter(jobs.harvest_project(spark, folder, owner, repo).collect()) == Counter(whole.collect())


def test_a_harvest_reads_the_history_once(spark, small_dir, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    history = jobs.history(spark, small_dir)
    size = history.count()

    def harvest(name: str) -> int:
        before = read.value
        args = jobs.listing_pages(spark, small_dir), jobs.archives(spark, small_dir), f"{scratch}/history", f"{scratch}/{name}"
        jobs.harvest_plan.harvest(spark, *args, base_history=history.mapInArrow(counted, HISTORY))
        return read.value - before

    assert harvest("one") == 2 * size  # the first one also looks for the greatest id
    assert harvest("two") == size


def test_report_exports(spark, landed, scratch):
    folder = landed[0]
    report = jobs.flakiness_report(spark, folder).collect()
    records = jobs.report_json(spark, folder, f"{scratch}/report").collect()
    parsed = [json.loads(next(v for v in r if isinstance(v, str) and v.startswith("{"))) for r in records]
    assert Counter((p["test_name"], p["composite_score"], p["total_runs"]) for p in parsed) == Counter((r.test_name, r.composite_score, r.total_runs) for r in report)
    texts = {(r.owner, r.repo, r.rank): r for r in jobs.formatted_report(spark, folder).collect()}
    for r in report:
        shown = set(map(str, texts[r.owner, r.repo, r.rank]))
        assert {f"{r.composite_score:.2f}", f"{r.flip_score:.2f}", f"{r.duration_score:.2f}", f"{r.time_score:.2f}", f"{r.pass_rate:.0%}"} <= shown


def test_halves_are_rounded_to_even_digits(spark):
    values = [0.125, 0.375, 0.005, 0.015, 0.625, 0.145, 1.0, 0.0]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    found = frame.select("v", score_text("v"), percent_text("v")).collect()
    assert [tuple(r) for r in found] == [(v, f"{v:.2f}", f"{v * 100:.0f}%") for v in values]


def test_approximate_counts_are_close(spark, landed):
    folder = landed[0]
    exact = {(r.owner, r.repo): r[2] for r in jobs.distinct_tests(spark, folder).collect()}
    found = {(r.owner, r.repo): r[2] for r in jobs.approx_distinct_tests(spark, folder).collect()}
    assert found.keys() == exact.keys() and all(found[k] == pytest.approx(n, rel=0.15) for k, n in exact.items())


def test_approximate_quantiles_are_close(spark, landed):
    durations: dict[tuple, list] = {}
    for r in jobs.history(spark, landed[0]).where("test_name IS NOT NULL").select("owner", "repo", "test_name", "duration_ms").collect():
        durations.setdefault(tuple(r)[:3], []).append(r.duration_ms)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.approx_duration_quantiles(spark, landed[0]).collect()}
    assert {k: v[0] for k, v in found.items()} == {k: len(v) for k, v in durations.items()}
    for key, own in durations.items():
        for q, value in zip((0.5, 0.95), found[key][1:], strict=True):
            assert value in own
            assert sum(d <= value for d in own) >= (q - 0.01) * len(own) and sum(d < value for d in own) <= (q + 0.01) * len(own)


def test_streamed_cases_equal_parsed_ones(spark, landed):
    folder = landed[0]
    assert Counter(jobs.streaming_junit_cases(spark, folder).collect()) == Counter(jobs.junit_cases(spark, folder).collect())
    assert tables.read_history(spark, f"{folder}/absent").count() == 0
