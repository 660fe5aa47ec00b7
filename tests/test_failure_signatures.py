"""Failures grouped by error text, on built reports and against a plain walk over the stored archives."""

from __future__ import annotations

import io
import os
import re
import xml.etree.ElementTree as ET
import zipfile

import pytest
from pyspark.sql import functions as F

from flakewatch import jobs
from flakewatch.operators import failure_texts
from flakewatch.schemas import ARCHIVES

from test_harvest import T0, archive_path, url_for, zip_bytes


def report(*cases: str) -> bytes:
    return zip_bytes({"results.xml": f"<testsuites><testsuite>{''.join(cases)}</testsuite></testsuites>".encode()})


def test_texts_differ_only_in_numbers_and_white_space(spark):
    # Error texts made up for the test.
    nested = "<failure message='ignored'>\n Timeout  after <b>30<i> s</i></b>\tin step 7 <!-- no --> </failure> tail"
    one = report(f"<testcase name='a'>{nested}<failure>second</failure></testcase>", "<testcase name='b'><failure/></testcase>", "<testcase name='ok'/>")
    two = report("<testcase name='c'><failure>Timeout after 1 s in step 12</failure></testcase>", "<testcase><failure>timeout after 1 s in step 12</failure></testcase>")
    bad_time = report("<testcase name='a' time='x'><failure>lost</failure></testcase>")
    contents = {1: one, 2: two, 3: bad_time, 4: b"no archive", 5: two}
    archives = spark.createDataFrame([(archive_path(url_for(k)), T0, len(c), c) for k, c in contents.items()], ARCHIVES)
    entries = [("o", "r", url_for(k)) for k in (1, 1, 2, 3, 4)] + [("o", "other", url_for(2)), ("o", "r", None)]
    listing = spark.createDataFrame(entries, "owner string, repo string, url string").withColumn("artifact_key", F.sha2("url", 256))
    found = failure_texts.failure_signatures(archives, listing).drop("first_landed_at", "last_landed_at").collect()
    assert {tuple(r) for r in found} == {
        ("o", "r", "Timeout after # s in step #", 2, 2, 2), ("o", "r", "", 1, 1, 1), ("o", "r", "timeout after # s in step #", 1, 0, 1),
        ("o", "other", "Timeout after # s in step #", 1, 1, 1), ("o", "other", "timeout after # s in step #", 1, 0, 1),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_signatures_match_a_walk_over_all_archives(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    usable = {r.artifact_key for r in jobs.junit_document_status(spark, tables_dir).where("status = 'ok'").collect()}
    projects: dict[str, set] = {}
    for r in jobs.artifact_listing(spark, tables_dir).select("owner", "repo", "artifact_key").collect():
        projects.setdefault(r.artifact_key, set()).add((r.owner, r.repo))
    expected: dict[tuple, list] = {}
    for path, landed, content in jobs.archives(spark, tables_dir).select("path", "modificationTime", "content").collect():
        key = path.rsplit("/", 1)[1].removesuffix(".zip")
        if key not in usable:
            continue
        for case in ET.fromstring(zipfile.ZipFile(io.BytesIO(content)).read("results.xml")).iter("testcase"):
            if (failure := case.find("failure")) is not None:
                text = re.sub("[ \t\r\n]+", " ", re.sub("[0-9]+", "#", "".join(failure.itertext()))).strip(" ")
                for project in projects.get(key, ()):
                    expected.setdefault((*project, text), []).append((case.get("name"), key, landed))
    found = jobs.failure_signatures(spark, tables_dir).collect()
    assert {tuple(r) for r in found} == {
        (*group, len(rows), len({n for n, _, _ in rows} - {None}), len({k for _, k, _ in rows}), min(t for *_, t in rows), max(t for *_, t in rows))
        for group, rows in expected.items()
    }
    assert len(found) == len(expected)
