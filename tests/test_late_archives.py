"""A streaming harvest that stops and resumes while archives land before and after their pages."""

from __future__ import annotations

from flakewatch.schemas import ARCHIVES, LISTING_PAGES
from flakewatch.sources import tables
from flakewatch.streaming import harvest_streams
from test_harvest import T0, archive_path, artifact, page, render_report, url_for, zip_bytes


def test_late_archives_are_ingested_once(spark, scratch):
    # Pages and reports made up for the test.
    data = zip_bytes({"results.xml": render_report([("test_alpha", "1", False)])})

    def land_page(seq, *artifacts):
        rows = [page("acme", "app", seq, T0, list(artifacts))]
        spark.createDataFrame(rows, LISTING_PAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/pages")

    def land_archive(number):
        rows = [(archive_path(url_for(number)), T0, len(data), data)]
        spark.createDataFrame(rows, ARCHIVES).write.mode("append").parquet(f"{scratch}/archives")

    def harvest():
        harvest_streams.incremental_harvest(
            harvest_streams.page_table_stream(spark, f"{scratch}/pages"),
            lambda: spark.read.schema(ARCHIVES).parquet(f"{scratch}/archives"),
            f"{scratch}/history",
            f"{scratch}/outcomes",
            f"{scratch}/checkpoint",
        ).awaitTermination()
        return sorted(r.run_id for r in tables.read_history(spark, f"{scratch}/history").collect())

    land_archive(300)
    land_page(1, artifact(301, 1), artifact(300, 9))
    assert harvest() == [9]
    land_archive(301)  # after its page
    land_archive(302)  # before its page
    land_page(2, artifact(302, 2))
    assert harvest() == [1, 2, 9]
    assert harvest() == [1, 2, 9]
    counts = harvest_streams.outcome_counts_table(spark, f"{scratch}/outcomes").collect()
    assert [(r.outcome, r[3]) for r in counts] == [("ingested", 3)]
