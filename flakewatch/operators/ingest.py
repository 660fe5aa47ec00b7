"""Deciding what a harvest does with every listed artifact, and ingest health checks.

Inputs are small metadata tables: listed artifact entries (see
:func:`flakewatch.sources.listings.artifact_listing` with ``landed_at``), parsed
document statuses (see :func:`flakewatch.sources.archives.parsed_documents`) and the
set of runs already stored. Outcomes, in order of precedence:

``missing_run``     the entry names no run id
``already_stored``  the run is stored, or an earlier entry of it (in listing order) is ingested
``archive_missing`` no archive landed for the entry's download URL
``bad_archive``, ``no_results_xml``, ``malformed_xml``, ``bad_duration``, ``no_testcases``
                    the archive's document status
``ingested``        the first entry of an unstored run whose report yields cases

Only one artifact per run is ever stored, so further shards of a matrix build are
skipped (see :func:`dropped_shards`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flakewatch.functions.columns import archive_key_from_path, whole_seconds_between
from flakewatch.schemas import RUN_KEY
from flakewatch.sources.listings import LISTING_ORDER, listing_page_check

BAD_OUTCOMES = (
    "missing_run",
    "archive_missing",
    "bad_archive",
    "no_results_xml",
    "malformed_xml",
    "bad_duration",
    "no_testcases",
)

OUTCOME_COLUMNS = ("page_path", "listing_pos", "owner", "repo", "artifact_id", "run_id", "outcome", "cases")

# A lookup table is broadcast only within both bounds; above either it is joined with a shuffle.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

# Bytes counted per value of a fixed-width column, and per row for its overhead.
_FIXED_WIDTH_BYTES = 8
_ROW_OVERHEAD_BYTES = 16


def size_checked_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """``df`` marked for broadcast when its rows and its estimated bytes are within bounds, else unchanged.

    The estimate adds up the UTF-8 length of every string value (test names can run to
    thousands of characters, so a row count alone bounds nothing) plus a fixed width for
    other values. Measuring runs one small aggregation; callers use it only on key
    tables (listed runs, artifact keys, touched segments), never on archive bytes.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    fixed = len(df.columns) - len(strings)
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).alias(f"bytes_{i}") for i, c in enumerate(strings)],
    ).first()
    rows = int(stats["rows"])
    estimate = rows * (_ROW_OVERHEAD_BYTES + fixed * _FIXED_WIDTH_BYTES) + sum(int(v) for v in stats[1:])
    return F.broadcast(df) if rows <= max_rows and estimate <= max_bytes else df


def listed_runs(listing: DataFrame) -> DataFrame:
    """Distinct runs named by listed artifacts."""
    return listing.where(F.col("run_id").isNotNull()).select(*RUN_KEY).distinct()


def stored_runs(candidates: DataFrame, history: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The candidate runs that already have a row in the history.

    The history side streams past a broadcast of the candidates (when they are few
    enough) and is reduced to distinct runs map-side, so history rows are never shuffled.
    """
    small = size_checked_broadcast(candidates, max_rows)
    return history.select(*RUN_KEY).join(small, list(RUN_KEY), "left_semi").distinct()


def harvest_decisions(listing: DataFrame, documents: DataFrame, stored: DataFrame) -> DataFrame:
    """Every listed entry with its ``outcome``, ``cases``, ``doc_status`` and ``case_count``.

    ``listing`` carries ``landed_at``; ``documents`` has ``artifact_key``, ``status``
    and ``case_count`` per archive; ``stored`` lists runs already in the history.
    """
    docs = documents.select("artifact_key", F.col("status").alias("doc_status"), "case_count")
    stored_flag = stored.select(*RUN_KEY).withColumn("stored", F.lit(True))
    entries = listing.join(docs, "artifact_key", "left").join(stored_flag, list(RUN_KEY), "left")
    order = F.struct(*LISTING_ORDER)
    usable = F.col("run_id").isNotNull() & F.col("stored").isNull() & (F.col("doc_status") == "ok")
    # Entries without a run have nothing to compare; their page keeps them from forming one large group.
    loose = F.when(F.col("run_id").isNull(), F.col("page_path"))
    first_ok = F.min(F.when(usable, order)).over(Window.partitionBy(*RUN_KEY, loose))
    outcome = (
        F.when(F.col("run_id").isNull(), F.lit("missing_run"))
        .when(F.col("stored"), F.lit("already_stored"))
        .when(F.col("first_ok").isNotNull() & (order > F.col("first_ok")), F.lit("already_stored"))
        .when(F.col("first_ok").isNotNull() & (order == F.col("first_ok")), F.lit("ingested"))
        .when(F.col("doc_status").isNull(), F.lit("archive_missing"))
        .otherwise(F.col("doc_status"))
    )
    return (
        entries.withColumn("first_ok", first_ok)
        .withColumn("outcome", outcome)
        .withColumn("cases", F.when(F.col("outcome") == "ingested", F.col("case_count")).otherwise(F.lit(0)).cast("bigint"))
        .drop("first_ok", "stored")
    )


def harvest_outcomes(decisions: DataFrame) -> DataFrame:
    return decisions.select(*OUTCOME_COLUMNS)


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Listed entries and appended cases per project and outcome."""
    return outcomes.groupBy("owner", "repo", "outcome").agg(
        F.count(F.lit(1)).alias("artifacts"), F.sum("cases").cast("bigint").alias("cases")
    )


def new_runs(listing: DataFrame, history: DataFrame) -> DataFrame:
    """Runs named in listings that the history does not hold, with their number of entries."""
    per_run = listing.where(F.col("run_id").isNotNull()).groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("artifacts"))
    stored = stored_runs(per_run.select(*RUN_KEY), history)
    return per_run.join(stored, list(RUN_KEY), "left_anti")


def first_usable_artifact(listing: DataFrame, documents: DataFrame) -> DataFrame:
    """Per listed run, the first entry in listing order whose report yields cases."""
    ok = documents.where(F.col("status") == "ok").select("artifact_key", "case_count")
    usable = listing.where(F.col("run_id").isNotNull()).join(ok, "artifact_key", "inner")
    first = F.min_by(F.struct("page_path", "listing_pos", "artifact_key", "case_count"), F.struct(*LISTING_ORDER))
    picked = usable.groupBy(*RUN_KEY).agg(first.alias("f"))
    return picked.select(
        *RUN_KEY, "f.page_path", "f.listing_pos", "f.artifact_key", F.col("f.case_count").alias("cases")
    )


def attach_run_metadata(listing: DataFrame, cases: DataFrame) -> DataFrame:
    """Every case of every listed entry's archive, stamped with the entry's run metadata."""
    entries = listing.where(F.col("run_id").isNotNull()).select(
        "page_path", "listing_pos", "owner", "repo", "run_id", "commit_hash", "run_at", "artifact_key"
    )
    joined = entries.join(cases, "artifact_key", "inner")
    return joined.select(
        "page_path",
        "listing_pos",
        "owner",
        "repo",
        "run_id",
        "commit_hash",
        "run_at",
        "position",
        "test_name",
        "status",
        "duration_ms",
    )


def dropped_shards(decisions: DataFrame) -> DataFrame:
    """Runs ingested in this harvest whose other usable artifacts were skipped."""
    ingested = decisions.where(F.col("outcome") == "ingested").select(
        *RUN_KEY, F.col("artifact_id").alias("ingested_artifact_id")
    )
    skipped = (
        decisions.where((F.col("outcome") == "already_stored") & (F.col("doc_status") == "ok"))
        .select(*RUN_KEY, "artifact_id", "case_count")
        .distinct()
    )
    joined = skipped.join(ingested, list(RUN_KEY), "inner").where(
        F.col("artifact_id") != F.col("ingested_artifact_id")
    )
    per_artifact = joined.groupBy(*RUN_KEY, "ingested_artifact_id", "artifact_id").agg(
        F.max("case_count").alias("case_count")
    )
    return per_artifact.groupBy(*RUN_KEY, "ingested_artifact_id").agg(
        F.count(F.lit(1)).alias("dropped"), F.sum("case_count").cast("bigint").alias("dropped_cases")
    )


def orphan_archives(archives: DataFrame, listing: DataFrame) -> DataFrame:
    """Landed archives that no listed entry points to."""
    listed = listing.where(F.col("artifact_key").isNotNull()).select("artifact_key").distinct()
    landed = archives.select(archive_key_from_path("path").alias("artifact_key"), "length", "modificationTime")
    return landed.join(listed, "artifact_key", "left_anti")


def late_archives(first_listings: DataFrame, archives: DataFrame) -> DataFrame:
    """Distinct artifacts whose archive landed after the first page listing them.

    ``first_listings`` is :func:`flakewatch.sources.listings.distinct_artifacts` output.
    """
    landed = archives.select(archive_key_from_path("path").alias("artifact_key"), F.col("modificationTime").alias("archive_landed_at"))
    joined = first_listings.join(landed, "artifact_key", "inner")
    return joined.where(F.col("archive_landed_at") > F.col("first_listed_at")).select(
        "owner",
        "repo",
        "artifact_id",
        "artifact_key",
        "first_listed_at",
        "archive_landed_at",
        whole_seconds_between("archive_landed_at", "first_listed_at").alias("delay_seconds"),
    )


def expired_artifact_backlog(decisions: DataFrame, archives: DataFrame, history: DataFrame) -> DataFrame:
    """Unstored runs with no ingested artifact and at least one listed artifact without an archive."""
    landed = archives.select(archive_key_from_path("path").alias("artifact_key")).distinct().withColumn("landed", F.lit(True))
    entries = decisions.where(F.col("run_id").isNotNull()).join(landed, "artifact_key", "left")
    per_artifact = entries.groupBy(*RUN_KEY, "artifact_id").agg(
        F.max(F.col("landed").isNull().cast("int")).alias("missing"),
        F.max(F.coalesce(F.col("expired"), F.lit(False)).cast("int")).alias("expired"),
        F.max((F.col("outcome") == "ingested").cast("int")).alias("ingested"),
        F.min("run_at").alias("run_at"),
    )
    per_run = per_artifact.groupBy(*RUN_KEY).agg(
        F.count("artifact_id").alias("artifacts"),
        F.count(F.when((F.col("missing") == 1) & F.col("artifact_id").isNotNull(), 1)).alias("missing"),
        F.max("missing").alias("any_missing"),
        F.count(F.when((F.col("expired") == 1) & F.col("artifact_id").isNotNull(), 1)).alias("expired_flagged"),
        F.max("ingested").alias("any_ingested"),
        F.min("run_at").alias("first_created_at"),
    )
    stored = stored_runs(per_run.select(*RUN_KEY), history)
    backlog = per_run.where((F.col("any_missing") == 1) & (F.col("any_ingested") == 0)).join(
        stored, list(RUN_KEY), "left_anti"
    )
    return backlog.select(*RUN_KEY, "artifacts", "missing", "expired_flagged", "first_created_at")


def quarantine(decisions: DataFrame, pages: DataFrame) -> DataFrame:
    """Entries and pages that cannot be ingested, with the reason; page path and key locate the raw input."""
    bad_entries = decisions.where(F.col("outcome").isin(*BAD_OUTCOMES)).select(
        "page_path", "listing_pos", "artifact_key", F.col("outcome").alias("reason")
    )
    bad_pages = listing_page_check(pages).where(F.col("status") != "ok").select(
        "page_path",
        F.lit(None).cast("int").alias("listing_pos"),
        F.lit(None).cast("string").alias("artifact_key"),
        F.col("status").alias("reason"),
    )
    return bad_entries.unionByName(bad_pages)
