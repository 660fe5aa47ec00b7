"""Harvesting listing pages as they land, as a restartable stream.

Each micro-batch of newly landed pages is harvested against the history as it
stands after the earlier batches (see :func:`flakewatch.plans.harvest.harvest`),
with the batch id as the harvest id. The stream's checkpoint records which pages
were taken; a batch replayed after a stop reuses its written outcomes and appends
only runs that are still missing, so no page is skipped or repeated and no run is
stored twice. Archives are read anew, as a table in full, on every batch. An artifact
whose archive has not landed yet is tried again with every later batch: each batch takes
over the entries that the batch before it left without an archive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flakewatch.operators.ingest import outcome_counts
from flakewatch.plans.harvest import harvest_listing
from flakewatch.schemas import ARCHIVES, HISTORY, LISTING_PAGES, RUN_KEY
from flakewatch.session import path_exists
from flakewatch.sources.archives import document_cases, parsed_documents
from flakewatch.sources.listings import LISTING_ORDER, artifact_listing
from flakewatch.sources.tables import landed_pages_from_files, read_history
from flakewatch.streaming import changelog

DEFAULT_TRIGGER = {"availableNow": True}

# What the harvest needs to know of a listed artifact; the written outcomes hold it too.
_ENTRY = [*RUN_KEY, "artifact_id", "artifact_key", "commit_hash", "run_at", "expired", *LISTING_ORDER]


def page_table_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Listing pages as a stream of Parquet files (listing-page columns) landing in ``folder``."""
    reader = spark.readStream.schema(LISTING_PAGES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landed_page_stream(spark: SparkSession, listings_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing pages as a stream of raw landed JSON files (``listings/owner=<o>/repo=<r>/<seq>.json``)."""
    reader = spark.readStream.format("text").option("wholetext", True).option("pathGlobFilter", "*.json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(f"{listings_dir.rstrip('/')}/*/*").select("value", "_metadata")
    return landed_pages_from_files(raw)


def incremental_harvest(
    pages: DataFrame,
    read_archives: Callable[[], DataFrame],
    history_path: str,
    outcomes_path: str,
    checkpoint: str,
    *,
    base_history: DataFrame | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start harvesting each batch of landed pages into the history table.

    ``read_archives`` is called for every batch, so that it lists the archives landed by then.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        listing = artifact_listing(batch, with_landed_at=True).select(*_ENTRY)
        before = f"{outcomes_path.rstrip('/')}/harvest_id={batch_id - 1:012d}"
        if path_exists(spark, before):
            listing = listing.unionByName(spark.read.parquet(before).where("outcome = 'archive_missing'").select(*_ENTRY))
        history = read_history(spark, history_path)
        if base_history is not None:
            history = base_history.select(*HISTORY.fieldNames()).unionByName(history)
        harvest_listing(spark, listing, read_archives(), history, history_path, outcomes_path, harvest_id=f"{batch_id:012d}")

    return (
        pages.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(on_batch)
        .start()
    )


def current_outcomes(outcomes: DataFrame) -> DataFrame:
    """One outcome per listed artifact: the first that did not find its archive missing, if there is one.

    An unusable artifact listed after the one that its run was stored from counts as already stored, as it
    does when all pages are harvested at once.
    """
    order = F.struct(F.col("outcome") == "archive_missing", "harvest_id")
    values = [c for c in outcomes.columns if c not in ("page_path", "listing_pos")]
    latest = outcomes.groupBy("page_path", "listing_pos").agg(F.min_by(F.struct(*values), order).alias("o"))
    latest = latest.select("page_path", "listing_pos", "o.*")
    first = latest.where("outcome = 'ingested'").groupBy(*RUN_KEY).agg(F.min(F.struct(*LISTING_ORDER)).alias("first"))
    joined = latest.join(first, list(RUN_KEY), "left")
    outcome = F.when(F.struct(*LISTING_ORDER) > F.col("first"), "already_stored").otherwise(F.col("outcome"))
    return joined.withColumn("outcome", outcome).select(*outcomes.columns)


def outcome_counts_table(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """Outcome counts over every batch written so far."""
    written = spark.read.parquet(outcomes_path)
    return outcome_counts(current_outcomes(written))


def archive_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed archives as a stream of Parquet files in the binary-file shape landing in ``folder``."""
    reader = spark.readStream.schema(ARCHIVES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def junit_cases_stream(
    archives: DataFrame, cases_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse each archive once as it lands: cases to one table, unusable archives (with status) to another."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        documents = parsed_documents(batch).checkpoint(eager=True)
        changelog.write_changes(document_cases(documents), batch_id, cases_path)
        bad = documents.where(F.col("status") != "ok").select("artifact_key", "status", F.col("case_count").alias("cases"))
        changelog.write_changes(bad, batch_id, quarantine_path)

    return (
        archives.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(on_batch)
        .start()
    )
