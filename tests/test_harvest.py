"""JUnit parsing and the harvest, on small tables that the tests build themselves.

Every archive is rendered from a list of cases the test declares, so the expected
cases, statuses and durations are known exactly; the harvest is compared with a
plain-Python walk over the listed artifacts in listing order.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import json
import os
import zipfile

import pandas as pd
import pytest

from flakewatch import jobs
from flakewatch.schemas import ARCHIVES, HISTORY, LISTING_PAGES
from flakewatch.sources import tables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 9, 0, tzinfo=UTC)


def _case_xml(name, time, failed, nested_failure=False):
    attrs = ' classname="pkg.Suite"'
    if name is not None:
        attrs += f' name="{name}"'
    if time is not None:
        attrs += f' time="{time}"'
    if failed:
        return f"<testcase{attrs}><failure message=\"boom\">trace line\n  at x</failure></testcase>"
    if nested_failure:
        # A failure below another child does not fail the case.
        return f"<testcase{attrs}><system-out><failure>not direct</failure></system-out></testcase>"
    return f"<testcase{attrs}/>"


def render_report(cases, style="plain"):
    body = "".join(_case_xml(*c) for c in cases)
    if style == "namespaced":
        return f'<testsuites xmlns="urn:example"><testsuite name="s">{body}</testsuite></testsuites>'.encode()
    if style == "root_case":
        name, time, failed = cases[0][:3]
        return _case_xml(name, time, failed).encode()
    doc = f'<testsuites><testsuite name="outer"><testsuite name="inner">{body}</testsuite></testsuite></testsuites>'
    if style == "latin1":
        return b'<?xml version="1.0" encoding="ISO-8859-1"?>' + doc.encode("latin-1")
    if style == "bom":
        return b"\xef\xbb\xbf" + b'<?xml version="1.0" encoding="UTF-8"?>' + doc.encode("utf-8")
    if style == "truncated":
        return doc.encode()[: len(doc) // 2]
    return doc.encode()


def zip_bytes(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def url_for(artifact_id):
    return f"https://ci.example/api/artifacts/{artifact_id}/zip"


def archive_path(url):
    return f"file:/landing/archives/{hashlib.sha256(url.encode()).hexdigest()}.zip"


# Archives of the tests: artifact id -> (bytes or None when not landed, expected status, expected cases).
# Expected cases are (name, status, duration_ms) in document order.
def archive_specs():
    good = [("test_alpha", "0.5", False), ("test_beta", "1.001", True), ("tést_gamma ", None, False), (None, "2", False)]
    return {
        101: (zip_bytes({"results.xml": render_report(good)}), "ok",
              [("test_alpha", "Passed", 500), ("test_beta", "Failed", 1000), ("tést_gamma ", "Passed", 0), (None, "Passed", 2000)]),
        102: (zip_bytes({"results.xml": render_report([("test_alpha", "0.25", True), ("test_delta", "3", False, True)], "latin1")}),
              "ok", [("test_alpha", "Failed", 250), ("test_delta", "Passed", 3000)]),
        103: (zip_bytes({"results.xml": render_report([("test_alpha", "0.1", False)], "bom")}), "ok", [("test_alpha", "Passed", 100)]),
        104: (zip_bytes({"test-results/results.xml": render_report(good)}), "no_results_xml", []),
        105: (b"this is not a zip archive", "bad_archive", []),
        106: (zip_bytes({"results.xml": render_report(good, "truncated")}), "malformed_xml", []),
        107: (zip_bytes({"results.xml": render_report([("test_alpha", "1,234.5", False)])}), "bad_duration", []),
        108: (zip_bytes({"results.xml": render_report([("test_alpha", "NaN", False)])}), "bad_duration", []),
        109: (zip_bytes({"results.xml": render_report([("test_alpha", "", False)])}), "bad_duration", []),
        110: (zip_bytes({"results.xml": b"<testsuites><testsuite name='empty'/></testsuites>"}), "no_testcases", []),
        111: (zip_bytes({"results.xml": render_report(good, "namespaced")}), "no_testcases", []),
        112: (zip_bytes({"coverage.xml": b"<coverage/>"}), "no_results_xml", []),
        113: (zip_bytes({"results.xml": render_report([("test_root", "4", True)], "root_case")}), "ok", [("test_root", "Failed", 4000)]),
        114: (None, "archive_missing", []),
        115: (zip_bytes({"results.xml": render_report([("test_alpha", "0.7", False), ("test_alpha", "0.8", True)])}), "ok",
              [("test_alpha", "Passed", 700), ("test_alpha", "Failed", 800)]),
    }


def archives_frame(spark):
    rows = [
        (archive_path(url_for(aid)), T0 + dt.timedelta(hours=1), len(data), data)
        for aid, (data, _, _) in archive_specs().items()
        if data is not None
    ]
    # An archive nothing lists.
    rows.append((archive_path(url_for(999)), T0, 3, b"abc"))
    return spark.createDataFrame(rows, ARCHIVES)


def artifact(aid, run_id, created_at="2026-03-02T10:00:00Z", run=True):
    entry = {
        "id": aid,
        "name": f"junit-{aid}",
        "size_in_bytes": 10,
        "url": f"https://ci.example/api/artifacts/{aid}",
        "archive_download_url": url_for(aid),
        "expired": aid == 114,
        "created_at": created_at,
        "updated_at": created_at,
        "expires_at": "2026-06-01T00:00:00Z",
    }
    if run == "null_id":
        entry["workflow_run"] = {"id": None, "repository_id": 1, "head_repository_id": 1, "head_branch": "main", "head_sha": "f" * 40}
    elif run:
        entry["workflow_run"] = {"id": run_id, "repository_id": 1, "head_repository_id": 1, "head_branch": "main", "head_sha": f"{run_id:040x}"}
    return entry


def page(owner, repo, seq, landed, artifacts=None, raw=None):
    body = raw if raw is not None else json.dumps({"total_count": len(artifacts), "artifacts": artifacts})
    return (f"listings/owner={owner}/repo={repo}/{seq:06d}.json", owner, repo, seq, landed, body)


def pages_frame(spark):
    # Made up for the test: pages, artifacts, URLs and the error body imitate a CI service's listings.
    rows = [
        # Newest first, as listed; run 7 has two usable shards, only the first in listing order counts.
        page("acme", "web", 1, T0, [
            artifact(101, 7), artifact(115, 7), artifact(104, 8), artifact(105, 9), artifact(102, 10, "2026-03-02T12:30:00+02:00"),
            artifact(106, 11), artifact(107, 12), artifact(108, 13), artifact(109, 14), artifact(110, 15),
        ]),
        # Overlaps the first page: the same artifacts again, plus more.
        page("acme", "web", 2, T0 + dt.timedelta(minutes=5), [
            artifact(101, 7), artifact(111, 16), artifact(112, 17), artifact(113, 18, None), artifact(114, 19),
            artifact(103, 20, ""), artifact(116, 21, run=False), artifact(117, 22, run="null_id"), artifact(103, 1),
        ]),
        # The same run id under another project is another run.
        page("other", "lib", 1, T0 + dt.timedelta(minutes=1), [artifact(103, 7, "2026-03-02T08:00:00-05:00")]),
        page("acme", "web", 3, T0 + dt.timedelta(minutes=6), raw='{"total_count": 3, "artifacts": [{"id": 1'),
        page("acme", "web", 4, T0 + dt.timedelta(minutes=7), raw=""),
        page("acme", "web", 5, T0 + dt.timedelta(minutes=8), raw='{"message": "API rate limit exceeded"}'),
    ]
    return spark.createDataFrame(rows, LISTING_PAGES)


def history_frame(spark):
    # Run 1 of acme/web is already stored.
    rows = [(1, "acme", "web", 1, "a" * 40, "test_alpha", "Passed", T0 - dt.timedelta(days=1), 5, 1)]
    return spark.createDataFrame(rows, HISTORY)


def write_tables(spark, folder):
    pages_frame(spark).write.parquet(os.path.join(folder, "listing_pages.parquet"))
    archives_frame(spark).write.parquet(os.path.join(folder, "archives.parquet"))
    history_frame(spark).write.parquet(os.path.join(folder, "test_runs.parquet"))


def _instant(text):
    if not text:
        return None
    try:
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None)


def brute_force(spark):
    """Walk the listed artifacts in listing order, as a serial harvester would."""
    specs = archive_specs()
    stored = {(r.owner, r.repo, r.run_id) for r in history_frame(spark).collect()}
    pages = sorted(pages_frame(spark).collect(), key=lambda p: (p.landed_at, p.path))
    outcomes, appended = [], []
    for p in pages:
        try:
            body = json.loads(p.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or "artifacts" not in body:
            continue
        for pos, a in enumerate(body["artifacts"]):
            run = a.get("workflow_run")
            run_id = run.get("id") if run else None
            if run_id is None:
                outcome = "missing_run"
            elif (p.owner, p.repo, run_id) in stored:
                outcome = "already_stored"
            elif a["id"] not in specs:
                outcome = "archive_missing"
            else:
                outcome = specs[a["id"]][1]
                outcome = "ingested" if outcome == "ok" else outcome
            cases = specs[a["id"]][2] if outcome == "ingested" else []
            if outcome == "ingested":
                stored.add((p.owner, p.repo, run_id))
                for i, (name, status, ms) in enumerate(cases, start=1):
                    appended.append((p.owner, p.repo, run_id, run["head_sha"], name, status, _instant(a.get("created_at")), ms, i))
            outcomes.append((p.path, pos, p.owner, p.repo, a["id"], run_id, outcome, len(cases)))
    return outcomes, appended


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple(str(v) for v in r))


def _plain(frame: pd.DataFrame):
    out = []
    for rec in frame.itertuples(index=False):
        row = []
        for v in rec:
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime().replace(tzinfo=None)
            elif v is not None and not isinstance(v, str) and pd.isna(v):
                v = None
            elif hasattr(v, "item"):
                v = v.item()
            row.append(v)
        out.append(tuple(row))
    return out


@pytest.fixture()
def built(spark, scratch):
    folder = os.path.join(scratch, "tables")
    write_tables(spark, folder)
    return folder


def test_document_status_and_cases(spark, built):
    statuses = {r.artifact_key: (r.status, r.cases) for r in jobs.junit_document_status(spark, built).collect()}
    for aid, (data, status, cases) in archive_specs().items():
        if data is None:
            continue
        key = hashlib.sha256(url_for(aid).encode()).hexdigest()
        assert statuses[key] == (status, len(cases)), aid
    got = {}
    for r in jobs.junit_cases(spark, built).collect():
        got.setdefault(r.artifact_key, []).append((r.position, r.test_name, r.status, r.duration_ms))
    for aid, (data, status, cases) in archive_specs().items():
        key = hashlib.sha256(url_for(aid).encode()).hexdigest()
        expected = [(i, *c) for i, c in enumerate(cases, start=1)]
        assert sorted(got.get(key, [])) == expected, aid


def test_outcomes_match_serial_walk(spark, built):
    expected, _ = brute_force(spark)
    got = jobs.harvest_outcomes(spark, built).select(
        "page_path", "listing_pos", "owner", "repo", "artifact_id", "run_id", "outcome", "cases"
    )
    assert _sorted(_plain(got.toPandas())) == _sorted(expected)


def test_streaming_harvest_equals_batch(spark, built):
    _, expected = brute_force(spark)
    streamed = jobs.incremental_harvest(spark, built)
    assert _sorted(_plain(streamed.toPandas())) == _sorted(expected)


def test_case_status_and_duration_of_every_well_formed_report(spark, built):
    key = {hashlib.sha256(url_for(aid).encode()).hexdigest(): aid for aid in archive_specs()}
    durations = {(key[r.artifact_key], r.position): (r.time_text, r.duration_ms) for r in jobs.duration_millis(spark, built).collect()}
    # Rejected times stay visible here as nulls; their archives are not ingested.
    assert durations[(107, 1)] == ("1,234.5", None)
    assert durations[(108, 1)] == ("NaN", None)
    assert durations[(109, 1)] == ("", None)
    assert durations[(101, 2)] == ("1.001", 1000)
    assert durations[(101, 3)] == (None, 0)
    statuses = {(key[r.artifact_key], r.position): r.status for r in jobs.case_status(spark, built).collect()}
    assert statuses[(101, 2)] == "Failed" and statuses[(102, 2)] == "Passed" and statuses[(113, 1)] == "Failed"
    # Malformed, missing, namespaced and non-ZIP reports give no cases.
    assert not {aid for aid, _ in statuses} & {104, 105, 106, 111, 112}
