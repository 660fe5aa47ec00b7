"""Harvesting while listing pages and archives both land, in any order and at any distance.

One stream watches both folders, so an archive that lands alone is enough to store its run. All that
a later batch may need lies in tables under one state folder, which the caller names:

``checkpoint``   which files were taken
``stored_runs``  the runs of the starting history, written once
``entries``      listed artifacts, one folder per batch
``documents``    parsed reports with the time their archive landed, one folder per batch
``runs``         the test cases of runs, written whole
``picks``        which artifact each run was stored from, and in which batch; written after ``runs``
``outcomes``     what became of each listed artifact

A batch looks only at runs that its pages or archives concern. If an artifact turns up that was available
earlier than the one a run was stored from, the run is written anew and its pick moves on. A
run's rows count only if its latest pick names their batch, so each run appears whole, once, and the same
whatever the batches were. A batch repeated after a stop overwrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flakewatch.functions.columns import archive_key_from_path
from flakewatch.operators.ingest import size_checked_broadcast
from flakewatch.schemas import ARCHIVES, HISTORY_COLUMNS, LISTING_PAGES, RUN_KEY
from flakewatch.session import path_exists
from flakewatch.sources.archives import document_cases, parsed_documents
from flakewatch.sources.listings import artifact_listing
from flakewatch.streaming import changelog
from flakewatch.streaming.harvest_streams import DEFAULT_TRIGGER

ARTIFACT_KEY = ("owner", "repo", "artifact_id", "artifact_key")

_ENTRY = [*ARTIFACT_KEY, "run_id", "commit_hash", "run_at", "landed_at", "page_path", "listing_pos"]
_PICK = "artifact_id long, commit_hash string, run_at timestamp, available_at timestamp, report_batch long, report long"
_PICKS = f"owner string, repo string, run_id long, {_PICK}"


def _until(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """What the batches up to this one wrote."""
    return spark.read.parquet(path).where(F.col("batch_id") <= batch_id)


def _write_documents(archives: DataFrame, batch_id: int, path: str) -> DataFrame:
    landed = archives.groupBy(archive_key_from_path("path").alias("artifact_key")).agg(F.min("modificationTime").alias("archive_landed_at"))
    documents = parsed_documents(archives).withColumn("report", F.monotonically_increasing_id())
    return changelog.write_changes(documents.join(size_checked_broadcast(landed), "artifact_key"), batch_id, path)


def _reports(documents: DataFrame) -> DataFrame:
    """Each archive's report that landed first, without its cases; a usable one goes before others."""
    order = F.struct(F.col("status") != "ok", "archive_landed_at", "batch_id", "report")
    first = F.min_by(F.struct("status", "archive_landed_at", F.col("batch_id").alias("report_batch"), "report"), order)
    return documents.groupBy("artifact_key").agg(first.alias("r")).select("artifact_key", "r.*")


def best_artifacts(entries: DataFrame, reports: DataFrame) -> DataFrame:
    """Per run, the usable artifact that was available first: its page and its archive had both landed."""
    usable = entries.where(F.col("run_id").isNotNull()).join(reports.where("status = 'ok'"), "artifact_key")
    usable = usable.withColumn("available_at", F.greatest("landed_at", "archive_landed_at"))
    pick = F.struct("artifact_id", "commit_hash", "run_at", "available_at", F.col("report_batch").cast("long").alias("report_batch"), "report")
    best = F.min_by(pick, F.struct("available_at", "landed_at", "page_path", "listing_pos"))
    return usable.groupBy(*RUN_KEY).agg(best.alias("p")).select(*RUN_KEY, "p.*")


def _outcomes(entries: DataFrame, reports: DataFrame, stored: DataFrame, picks: DataFrame) -> DataFrame:
    """What became of each listed artifact, by its runs and its report."""
    listed = entries.groupBy(*ARTIFACT_KEY).agg(F.max("run_id").alias("run_id"))
    picked = picks.select(*RUN_KEY, F.col("artifact_id").alias("picked"))
    known = listed.join(reports.select("artifact_key", "status"), "artifact_key", "left").join(picked, list(RUN_KEY), "left")
    known = known.join(stored.select(*RUN_KEY, F.lit(True).alias("stored")), list(RUN_KEY), "left")
    outcome = (
        F.when(F.col("run_id").isNull(), "missing_run")
        .when(F.col("stored"), "already_stored")
        .when(F.col("picked") == F.col("artifact_id"), "ingested")
        .when(F.col("picked").isNotNull() & (F.coalesce("status", F.lit("")) == "ok"), "already_stored")
        .otherwise(F.coalesce("status", F.lit("archive_missing")))
    )
    return known.select(*ARTIFACT_KEY, "run_id", outcome.alias("outcome"))


def _harvest_batch(batch: DataFrame, batch_id: int, state: str) -> None:
    spark = batch.sparkSession
    new_entries = artifact_listing(batch.where("page IS NOT NULL").select("page.*"), with_landed_at=True).select(*_ENTRY)
    new_entries = changelog.write_changes(new_entries, batch_id, f"{state}/entries")
    new_documents = _write_documents(batch.where("archive IS NOT NULL").select("archive.*"), batch_id, f"{state}/documents")

    # All entries of the artifacts that this batch brings something about, then all entries of their runs.
    entries = _until(spark, f"{state}/entries", batch_id).select(*_ENTRY)
    keys = new_documents.select("artifact_key").union(new_entries.select("artifact_key")).distinct()
    touched = entries.join(size_checked_broadcast(keys), "artifact_key", "left_semi")
    touched = touched.unionByName(new_entries.select(*_ENTRY).where("artifact_key IS NULL"))
    runs = size_checked_broadcast(touched.where("run_id IS NOT NULL").select(*RUN_KEY).distinct())
    concerned = entries.join(runs, list(RUN_KEY), "left_semi").unionByName(touched.where("run_id IS NULL")).checkpoint()
    wanted = size_checked_broadcast(concerned.select("artifact_key").distinct())
    documents = _until(spark, f"{state}/documents", batch_id)
    reports = _reports(documents.drop("cases").join(wanted, "artifact_key", "left_semi")).checkpoint()

    stored = spark.read.parquet(f"{state}/stored_runs").join(runs, list(RUN_KEY), "left_semi")
    best = best_artifacts(concerned, reports).join(stored, list(RUN_KEY), "left_anti").checkpoint()
    earlier = spark.createDataFrame([], _PICKS)
    if path_exists(spark, f"{state}/picks"):
        earlier = _latest(_until(spark, f"{state}/picks", batch_id - 1)).drop("batch_id")
    changed = best.join(earlier, [best[c].eqNullSafe(earlier[c]) for c in best.columns], "left_anti").checkpoint()

    report = documents.select(F.col("batch_id").cast("long").alias("report_batch"), "report", "cases")
    with_cases = report.join(size_checked_broadcast(changed), ["report_batch", "report"])
    keep = (*RUN_KEY, "commit_hash", "run_at", "artifact_id", "available_at")
    changelog.write_changes(document_cases(with_cases, keep=keep), batch_id, f"{state}/runs")
    changelog.write_changes(_outcomes(concerned, reports, stored, best), batch_id, f"{state}/outcomes")
    changelog.write_changes(changed, batch_id, f"{state}/picks")


def _latest(picks: DataFrame) -> DataFrame:
    values = [c for c in picks.columns if c not in RUN_KEY]
    latest = picks.groupBy(*RUN_KEY).agg(F.max_by(F.struct(*values), "batch_id").alias("p"))
    return latest.select(*RUN_KEY, "p.*")


def harvest_as_landed(
    pages: DataFrame, archives: DataFrame, state_path: str, starting_history: DataFrame, trigger: dict | None = None
) -> StreamingQuery:
    """Start harvesting two streams, of listing pages and of archives, into the tables under ``state_path``.

    A job that was stopped goes on from the same folder. ``starting_history`` is read at the first start only;
    its runs are never stored again.
    """
    spark, state = pages.sparkSession, state_path.rstrip("/")
    if not path_exists(spark, f"{state}/stored_runs/_SUCCESS"):
        starting_history.select(*RUN_KEY).distinct().write.mode("append").parquet(f"{state}/stored_runs")
    page, archive = F.struct(*LISTING_PAGES.fieldNames()), F.struct(*ARCHIVES.fieldNames())
    page_rows = pages.select(page.alias("page"), F.lit(None).cast(ARCHIVES).alias("archive"))
    landed = page_rows.unionByName(archives.select(F.lit(None).cast(LISTING_PAGES).alias("page"), archive.alias("archive")))
    return (
        landed.writeStream.option("checkpointLocation", f"{state}/checkpoint")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(lambda batch, batch_id: _harvest_batch(batch, batch_id, state))
        .start()
    )


def harvested_cases(spark: SparkSession, state_path: str) -> DataFrame:
    """The test cases of every run stored so far, with the artifact they came from and when it was available."""
    rows = spark.read.parquet(f"{state_path}/runs")
    picks = _latest(spark.read.parquet(f"{state_path}/picks")).select(*RUN_KEY, "batch_id")
    current = rows.join(size_checked_broadcast(picks), [*RUN_KEY, "batch_id"], "left_semi")
    return current.select(*HISTORY_COLUMNS, "artifact_id", "available_at")


def artifact_outcomes(spark: SparkSession, state_path: str) -> DataFrame:
    """The current outcome of every listed artifact; those with ``archive_missing`` are still waited for."""
    return changelog.current(spark, f"{state_path}/outcomes", list(ARTIFACT_KEY)).select(*ARTIFACT_KEY, "run_id", "outcome")
