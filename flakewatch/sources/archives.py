"""Landed archives: members, the report member and the parsed test cases.

Archive bytes are read once, on the executor that holds them, inside one Arrow
stage; only the results (a status and the raw cases of each archive) leave it. No
archive bytes are ever shuffled. Statuses, durations and case statuses are then
derived with native expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flakewatch.functions import junit
from flakewatch.functions.columns import archive_key_from_path, case_status, duration_millis, valid_seconds
from flakewatch.schemas import FAILURE_CASE, RAW_CASE

# The per-document helpers travel with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(junit)

# Archives unpacked before their contents are handed on; bounds what a task holds at a time.
_ARCHIVES_AT_ONCE = 64


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for first in range(0, batch.num_rows, _ARCHIVES_AT_ONCE):
            yield batch.slice(first, _ARCHIVES_AT_ONCE)


_MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("artifact_key", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("size", T.LongType()),
    ]
)

_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("artifact_key", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("xml", T.BinaryType()),
    ]
)

_PARSED_SCHEMA = T.StructType(
    [
        T.StructField("artifact_key", T.StringType()),
        T.StructField("read_status", T.StringType()),
        T.StructField("cases", T.ArrayType(RAW_CASE)),
    ]
)

_ARROW_CASES = pa.list_(
    pa.struct([pa.field("name", pa.string()), pa.field("time", pa.string()), pa.field("has_failure", pa.bool_())])
)

_FAILURES_SCHEMA = T.StructType([*_PARSED_SCHEMA.fields[:2], T.StructField("cases", T.ArrayType(FAILURE_CASE))])
_ARROW_FAILURES = pa.list_(
    pa.struct([pa.field("name", pa.string()), pa.field("time", pa.string()), pa.field("failure", pa.string())])
)


def keyed(archives: DataFrame) -> DataFrame:
    """Archives with their artifact key (last path segment without ``.zip``) and bytes only."""
    return archives.select(archive_key_from_path("path").alias("artifact_key"), "content")


def _members_batches():
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, names, sizes = [], [], []
            for key, content in zip(batch.column("artifact_key").to_pylist(), batch.column("content").to_pylist()):
                for name, size in junit.list_members(content) or ():
                    keys.append(key)
                    names.append(name)
                    sizes.append(size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(names, pa.string()), pa.array(sizes, pa.int64())],
                names=["artifact_key", "member", "size"],
            )

    return run


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per member of every readable ZIP archive: stored name and uncompressed size."""
    return keyed(archives).mapInArrow(_members_batches(), _MEMBERS_SCHEMA)


def _extract_batches(member: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            statuses, payloads = [], []
            for content in batch.column("content").to_pylist():
                status, data = junit.read_member(content, member)
                statuses.append(status)
                payloads.append(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column("artifact_key"), pa.array(statuses, pa.string()), pa.array(payloads, pa.binary())],
                names=["artifact_key", "status", "xml"],
            )

    return run


def archive_extract(archives: DataFrame, member: str = junit.REPORT_MEMBER) -> DataFrame:
    """The report member of every archive, bytes unchanged, with ``ok``, ``bad_archive`` or ``no_results_xml``."""
    return keyed(archives).mapInArrow(_extract_batches(member), _EXTRACT_SCHEMA)


def _parse_batches(member: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            statuses, documents = [], []
            for content in batch.column("content").to_pylist():
                status, data = junit.read_member(content, member)
                cases: list[dict] = []
                if status == junit.OK:
                    well_formed, raw = junit.parse_report(data)
                    if not well_formed:
                        status = junit.MALFORMED_XML
                    cases = [{"name": n, "time": t, "has_failure": f} for n, t, f in raw]
                statuses.append(status)
                documents.append(cases)
            yield pa.RecordBatch.from_arrays(
                [batch.column("artifact_key"), pa.array(statuses, pa.string()), pa.array(documents, _ARROW_CASES)],
                names=["artifact_key", "read_status", "cases"],
            )

    return run


def _failure_batches(member: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            statuses, documents = [], []
            for content in batch.column("content"):
                status, data = junit.read_member(content.as_py(), member)
                raw: list[tuple] = []
                if status == junit.OK:
                    well_formed, raw = junit.parse_failures(data)
                    status = status if well_formed else junit.MALFORMED_XML
                statuses.append(status)
                documents.append([{"name": n, "time": t, "failure": f} for n, t, f in raw])
            yield pa.RecordBatch.from_arrays(
                [batch.column("artifact_key"), pa.array(statuses, pa.string()), pa.array(documents, _ARROW_FAILURES)],
                names=["artifact_key", "read_status", "cases"],
            )

    return run


def case_failures(archives: DataFrame, member: str = junit.REPORT_MEMBER) -> DataFrame:
    """The failed cases of every archive whose report is usable: ``artifact_key``, ``test_name``, ``failure`` text."""
    raw = keyed(archives).mapInArrow(_failure_batches(member), _FAILURES_SCHEMA)
    usable = raw.where((F.col("read_status") == junit.OK) & F.forall("cases", lambda c: valid_seconds(c["time"])))
    failed = usable.select("artifact_key", F.explode(F.filter("cases", lambda c: c["failure"].isNotNull())).alias("case"))
    return failed.select("artifact_key", F.col("case.name").alias("test_name"), "case.failure")


def parsed_documents(archives: DataFrame, member: str = junit.REPORT_MEMBER) -> DataFrame:
    """One row per archive: its key, document ``status``, raw ``cases``, ``case_count`` and ``failures``.

    Status is the first that applies: bad_archive, no_results_xml, malformed_xml,
    bad_duration (a case's time is present but not a finite number), no_testcases,
    else ok. Only ok documents keep their cases.
    """
    raw = keyed(archives).mapInArrow(_parse_batches(member), _PARSED_SCHEMA)
    bad_time = F.exists("cases", lambda c: ~valid_seconds(c["time"]))
    status = (
        F.when(F.col("read_status") != junit.OK, F.col("read_status"))
        .when(bad_time, F.lit("bad_duration"))
        .when(F.size("cases") == 0, F.lit("no_testcases"))
        .otherwise(F.lit(junit.OK))
    )
    ok = F.col("status") == junit.OK
    return (
        raw.withColumn("status", status)
        .withColumn("cases", F.when(ok, F.col("cases")).otherwise(F.array().cast(T.ArrayType(RAW_CASE))))
        .withColumn("case_count", F.size("cases").cast("bigint"))
        .withColumn("failures", F.size(F.filter("cases", lambda c: c["has_failure"])).cast("bigint"))
        .select("artifact_key", "status", "cases", "case_count", "failures")
    )


def document_cases(documents: DataFrame, keep: tuple[str, ...] = ("artifact_key",)) -> DataFrame:
    """Explode parsed documents into one row per case: position (from 1), name, status, duration."""
    exploded = documents.select(*keep, F.posexplode("cases").alias("pos", "case"))
    return exploded.select(
        *keep,
        (F.col("pos") + F.lit(1)).cast("int").alias("position"),
        F.col("case.name").alias("test_name"),
        case_status("case.has_failure").alias("status"),
        duration_millis("case.time").alias("duration_ms"),
    )


def junit_cases(archives: DataFrame, member: str = junit.REPORT_MEMBER) -> DataFrame:
    """One row per test case of every archive whose report is usable."""
    return document_cases(parsed_documents(archives, member))


def junit_document_status(archives: DataFrame, member: str = junit.REPORT_MEMBER) -> DataFrame:
    """Each archive's report status with its number of cases and failed cases."""
    return parsed_documents(archives, member).select(
        "artifact_key", "status", F.col("case_count").alias("cases"), "failures"
    )


def raw_cases(archives: DataFrame, member: str = junit.REPORT_MEMBER) -> DataFrame:
    """Every case of every well-formed report, whatever its document status, with its raw fields."""
    raw = keyed(archives).mapInArrow(_parse_batches(member), _PARSED_SCHEMA)
    exploded = raw.select("artifact_key", F.posexplode("cases").alias("pos", "case"))
    return exploded.select(
        "artifact_key",
        (F.col("pos") + F.lit(1)).cast("int").alias("position"),
        F.col("case.name").alias("test_name"),
        F.col("case.time").alias("time_text"),
        F.col("case.has_failure").alias("has_failure"),
    )


def case_statuses(archives: DataFrame, member: str = junit.REPORT_MEMBER) -> DataFrame:
    """Each case's status: Failed only with a direct failure child; error and skipped cases pass."""
    return raw_cases(archives, member).withColumn("status", case_status("has_failure"))


def case_durations(archives: DataFrame, member: str = junit.REPORT_MEMBER) -> DataFrame:
    """Each case's time text as truncated milliseconds: 0 when absent, null when not a finite number."""
    cases = raw_cases(archives, member)
    millis = F.when(valid_seconds("time_text"), duration_millis("time_text"))
    return cases.select("artifact_key", "position", "test_name", "time_text", millis.alias("duration_ms"))
