"""The harvest over two landing streams against a plain walk, in any batches and across stops."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from flakewatch import jobs
from flakewatch.schemas import ARCHIVES, HISTORY, LISTING_PAGES
from flakewatch.sources import listings
from flakewatch.streaming import harvest_streams, landing_harvest

from test_harvest import T0, archive_path, artifact, page, render_report, url_for, zip_bytes


def expected_cases(spark, tables_dir: str) -> set[tuple]:
    """Each unstored run's cases from the usable artifact that was available first."""
    stored = {tuple(r) for r in jobs.history(spark, tables_dir).select("owner", "repo", "run_id").distinct().collect()}
    landed = {r.path.rsplit("/", 1)[1].removesuffix(".zip"): r.modificationTime for r in jobs.archives(spark, tables_dir).select("path", "modificationTime").collect()}
    cases: dict[str, list] = {}
    for c in jobs.junit_cases(spark, tables_dir).collect():
        cases.setdefault(c.artifact_key, []).append((c.test_name, c.status, c.duration_ms, c.position))
    best: dict[tuple, tuple] = {}
    for e in listings.artifact_listing(jobs.listing_pages(spark, tables_dir), with_landed_at=True).collect():
        run = (e.owner, e.repo, e.run_id)
        if e.run_id is None or run in stored or e.artifact_key not in cases:
            continue
        order = (max(e.landed_at, landed[e.artifact_key]), e.landed_at, e.page_path, e.listing_pos)
        if run not in best or order < best[run][0]:
            best[run] = (order, e)
    return {
        (*run, e.commit_hash, name, status, e.run_at, ms, position, e.artifact_id, order[0])
        for run, (order, e) in best.items()
        for name, status, ms, position in cases[e.artifact_key]
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_come_from_the_artifact_available_first(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    expected = expected_cases(spark, tables_dir)
    found = jobs.harvest_late_archives(spark, tables_dir).collect()
    assert expected and {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_batches_stops_and_replays_change_nothing(spark, small_dir, scratch):
    tables_dir = small_dir
    expected = expected_cases(spark, tables_dir)
    parts = F.pmod(F.xxhash64("path"), F.lit(3))
    sources = {"pages": jobs.listing_pages(spark, tables_dir), "archives": jobs.archives(spark, tables_dir)}

    def land(name: str, part: int) -> None:
        sources[name].where(parts == part).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def harvest() -> list:
        pages = harvest_streams.page_table_stream(spark, f"{scratch}/pages", max_files_per_trigger=1)
        archives = harvest_streams.archive_stream(spark, f"{scratch}/archives", max_files_per_trigger=1)
        history = jobs.history(spark, tables_dir)
        query = landing_harvest.harvest_as_landed(pages, archives, f"{scratch}/state", history)
        query.awaitTermination()
        assert query.exception() is None
        return landing_harvest.harvested_cases(spark, f"{scratch}/state").collect()

    land("pages", 2)
    land("archives", 0)
    harvest()
    for name, part in [("archives", 2), ("pages", 0), ("archives", 1)]:
        land(name, part)
    harvest()
    last = max(glob.glob(f"{scratch}/state/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    for noted in (last, os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")):
        os.remove(noted)  # as if the job had stopped before it noted its last batch
    land("pages", 1)
    land("pages", 2)  # a file that landed before lands again
    land("archives", 0)
    found = harvest()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_an_archive_landing_alone_is_enough(spark, scratch):
    # Pages and reports made up for the test.
    def land(name: str, row: tuple, schema) -> None:
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{scratch}/{name}")

    def harvest() -> tuple[list, dict]:
        pages, archives = harvest_streams.page_table_stream(spark, f"{scratch}/pages"), harvest_streams.archive_stream(spark, f"{scratch}/archives")
        landing_harvest.harvest_as_landed(pages, archives, f"{scratch}/state", spark.createDataFrame([], HISTORY)).awaitTermination()
        runs = landing_harvest.harvested_cases(spark, f"{scratch}/state").collect()
        outcomes = landing_harvest.artifact_outcomes(spark, f"{scratch}/state").collect()
        assert len(outcomes) == len({r.artifact_id for r in outcomes})
        return sorted((r.run_id, r.artifact_id) for r in runs), {r.artifact_id: r.outcome for r in outcomes}

    data = zip_bytes({"results.xml": render_report([("test_alpha", "1", False)])})
    land("pages", page("acme", "app", 1, T0, [artifact(301, 1), artifact(302, 1), artifact(303, 2)]), LISTING_PAGES)
    land("archives", (archive_path(url_for(303)), T0, 3, b"bad"), ARCHIVES)
    assert harvest() == ([], {301: "archive_missing", 302: "archive_missing", 303: "bad_archive"})
    land("archives", (archive_path(url_for(302)), T0.replace(year=2027), len(data), data), ARCHIVES)
    assert harvest() == ([(1, 302)], {301: "archive_missing", 302: "ingested", 303: "bad_archive"})
    land("archives", (archive_path(url_for(301)), T0, len(data), data), ARCHIVES)  # it was available earlier
    assert harvest() == ([(1, 301)], {301: "ingested", 302: "already_stored", 303: "bad_archive"})
    assert harvest()[0] == [(1, 301)]


def test_streaming_jobs_go_on_where_they_stopped(spark, data_root, scratch):
    history = jobs.history(spark, os.path.join(data_root, "sf0.001"))
    half = F.pmod(F.xxhash64("run_id"), F.lit(2))
    for part in range(2):
        history.where(half == part).write.mode("append").parquet(f"{scratch}/test_runs.parquet")
        for job, plain in [(jobs.streaming_run_stats, jobs.run_stats), (jobs.streaming_flip_score, jobs.flip_score)]:
            found = job(spark, scratch, state_path=f"{scratch}/{job.__name__}")
            expected = plain(spark, scratch).select(*found.columns)
            assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
