"""Landed artifact listing pages: validation and one row per listed artifact.

Pages are parsed with ``from_json`` against :data:`flakewatch.schemas.LISTING_BODY`;
fields outside it are never materialised. A page is well-formed when its body is a
JSON object whose ``artifacts`` is an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flakewatch.functions.columns import artifact_key, iso_instant
from flakewatch.schemas import LISTING_BODY

# Listed artifacts are taken in this order: page landing time, page path, place in the page.
LISTING_ORDER = ("landed_at", "page_path", "listing_pos")


def with_artifacts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``page_status`` (ok, no_artifacts, malformed) and the ``artifacts`` parsed from ``body``."""
    doc = F.from_json("body", LISTING_BODY)
    keys = F.json_object_keys("body")
    is_object = keys.isNotNull()
    has_array = F.array_contains(keys, "artifacts") & F.col("doc.artifacts").isNotNull()
    status = F.when(~is_object | F.col("body").isNull(), F.lit("malformed")).when(has_array, F.lit("ok")).otherwise(
        F.lit("no_artifacts")
    )
    parsed = pages.withColumn("doc", doc).withColumn("page_status", status)
    return parsed.withColumn("artifacts", F.when(F.col("page_status") == "ok", F.col("doc.artifacts"))).drop("doc")


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``page_status`` and ``artifacts`` (see :func:`with_artifacts`), without their text."""
    return with_artifacts(pages).select(F.col("path").alias("page_path"), "owner", "repo", "landed_at", "page_status", "artifacts")


def listing_page_check(pages: DataFrame) -> DataFrame:
    """One row per page: status, number of artifacts and entries without a run id."""
    parsed = parsed_pages(pages)
    missing = F.size(F.filter("artifacts", lambda a: a["workflow_run"]["id"].isNull()))
    ok = F.col("page_status") == "ok"
    return parsed.select(
        "page_path",
        "owner",
        "repo",
        "landed_at",
        F.col("page_status").alias("status"),
        F.when(ok, F.size("artifacts")).otherwise(F.lit(0)).cast("int").alias("artifacts"),
        F.when(ok, missing).otherwise(F.lit(0)).cast("int").alias("missing_runs"),
    )


def artifact_listing(pages: DataFrame, with_landed_at: bool = False) -> DataFrame:
    """One row per artifact entry of every well-formed page, repeats across pages kept."""
    parsed = parsed_pages(pages).where(F.col("page_status") == "ok")
    entries = parsed.select("page_path", "owner", "repo", "landed_at", F.posexplode("artifacts").alias("listing_pos", "a"))
    out = entries.select(
        "page_path",
        F.col("listing_pos").cast("int").alias("listing_pos"),
        "owner",
        "repo",
        F.col("a.id").alias("artifact_id"),
        F.col("a.name").alias("artifact_name"),
        F.col("a.workflow_run.id").alias("run_id"),
        F.col("a.workflow_run.head_sha").alias("commit_hash"),
        F.col("a.created_at").alias("created_at"),
        iso_instant("a.created_at").alias("run_at"),
        F.col("a.archive_download_url").alias("archive_download_url"),
        artifact_key("a.archive_download_url").alias("artifact_key"),
        F.col("a.expired").alias("expired"),
        "landed_at",
    )
    return out if with_landed_at else out.drop("landed_at")


def distinct_artifacts(listing: DataFrame) -> DataFrame:
    """One row per (owner, repo, artifact_id) with the fields of its first entry and its entry count.

    ``listing`` must carry ``landed_at`` (see :func:`artifact_listing`). The first
    entry is picked with ``min_by`` over the listing order, a mergeable aggregate,
    so an artifact listed on many pages is reduced before the shuffle.
    """
    first = F.min_by(
        F.struct("page_path", "listing_pos", "run_id", "commit_hash", "run_at", "artifact_key", "landed_at"),
        F.struct(*LISTING_ORDER),
    )
    grouped = (
        listing.where(F.col("artifact_id").isNotNull())
        .groupBy("owner", "repo", "artifact_id")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("pages"))
    )
    return grouped.select(
        "owner",
        "repo",
        "artifact_id",
        "f.page_path",
        "f.listing_pos",
        "f.run_id",
        "f.commit_hash",
        "f.run_at",
        "f.artifact_key",
        "pages",
        F.col("f.landed_at").alias("first_listed_at"),
    )


# DuckDB statements of the listing queries over a ``listing_pages`` view, used to test them.
_PAGES_SQL = """
SELECT path AS page_path, owner, repo, landed_at, body,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN
                CASE WHEN json_type(body, '$.artifacts') = 'ARRAY' THEN 'ok' ELSE 'no_artifacts' END
            ELSE 'malformed' END AS status
FROM listing_pages
"""

LISTING_PAGE_CHECK_SQL = f"""
SELECT page_path, owner, repo, timezone('UTC', landed_at) AS landed_at, status,
       CAST(CASE WHEN status = 'ok' THEN json_array_length(body, '$.artifacts') ELSE 0 END AS INTEGER) AS artifacts,
       CAST(CASE WHEN status = 'ok' THEN (
           SELECT count(*) FROM unnest(CAST(json_extract(body, '$.artifacts[*]') AS JSON[])) AS u(a)
           WHERE json_extract(u.a, '$.workflow_run.id') IS NULL
              OR json_type(json_extract(u.a, '$.workflow_run.id')) = 'NULL') ELSE 0 END AS INTEGER) AS missing_runs
FROM ({_PAGES_SQL})
"""

ARTIFACT_LISTING_SQL = f"""
WITH entries AS (
    SELECT page_path, owner, repo, landed_at, u.a, u.pos
    FROM ({_PAGES_SQL}) p,
         unnest(CAST(json_extract(body, '$.artifacts[*]') AS JSON[])) WITH ORDINALITY AS u(a, pos)
    WHERE status = 'ok'
)
SELECT page_path, CAST(pos - 1 AS INTEGER) AS listing_pos, owner, repo,
       CAST(json_extract(a, '$.id') AS BIGINT) AS artifact_id,
       json_extract_string(a, '$.name') AS artifact_name,
       CAST(json_extract(a, '$.workflow_run.id') AS BIGINT) AS run_id,
       json_extract_string(a, '$.workflow_run.head_sha') AS commit_hash,
       json_extract_string(a, '$.created_at') AS created_at,
       timezone('UTC', try_cast(nullif(trim(json_extract_string(a, '$.created_at')), '') AS TIMESTAMPTZ)) AS run_at,
       json_extract_string(a, '$.archive_download_url') AS archive_download_url,
       sha256(json_extract_string(a, '$.archive_download_url')) AS artifact_key,
       CAST(json_extract(a, '$.expired') AS BOOLEAN) AS expired
FROM entries
"""
