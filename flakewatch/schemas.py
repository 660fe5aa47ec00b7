"""Explicit schemas for every table the jobs read or write.

Readers never infer types: each source is read against one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A test is identified by its project and its name; a run by its project and run id.
TEST_KEY = ("owner", "repo", "test_name")
RUN_KEY = ("owner", "repo", "run_id")
PROJECT_KEY = ("owner", "repo")

HISTORY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("commit_hash", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)

# The history columns without the surrogate row id: the shape of harvested rows.
HISTORY_COLUMNS = [f.name for f in HISTORY.fields if f.name != "id"]

REPORT_COLUMNS = [
    "owner",
    "repo",
    "rank",
    "test_name",
    "total_runs",
    "pass_rate",
    "flip_score",
    "duration_score",
    "time_score",
    "composite_score",
]

LISTING_PAGES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The binary-file reader's shape, which is also how landed archives are tabled.
ARCHIVES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("top", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# Recorded answers of the CI service's REST interface.
REST_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("responded_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("link", T.StringType()),
        T.StructField("retry_after", T.LongType()),
        T.StructField("rate_limit_reset", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

# The fields of an artifact listing page that the harvest uses. Everything else in
# the page is ignored by the parser.
WORKFLOW_RUN = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("head_sha", T.StringType()),
    ]
)
ARTIFACT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("archive_download_url", T.StringType()),
        T.StructField("expired", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("workflow_run", WORKFLOW_RUN),
    ]
)
LISTING_BODY = T.StructType(
    [
        T.StructField("total_count", T.LongType()),
        T.StructField("artifacts", T.ArrayType(ARTIFACT)),
    ]
)

# One raw test case as the XML parser returns it; status and duration are derived
# natively from these fields.
RAW_CASE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("has_failure", T.BooleanType()),
    ]
)

# A raw test case with the text of its failure, null for cases that did not fail.
FAILURE_CASE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("failure", T.StringType()),
    ]
)

HARVEST_OUTCOMES = T.StructType(
    [
        T.StructField("page_path", T.StringType()),
        T.StructField("listing_pos", T.IntegerType()),
        T.StructField("owner", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("artifact_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("cases", T.LongType()),
    ]
)
