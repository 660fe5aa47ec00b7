"""What each fetch of artifact listings and archives obtained, from the recorded answers of the CI service.

A *fetch* walks over one project's listing, page by page along the ``next`` links, and then asks for
archives. Its answers say how far it came: pages can be missing because the service limited the
rate of requests, failed, or sent a body without artifacts. The pages it did obtain have the shape of
landed listing pages, so the harvest takes them like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flakewatch.schemas import LISTING_PAGES
from flakewatch.sources.listings import with_artifacts

NEXT_LINK = r'<([^>]*)>\s*;[^,]*rel="next"'
LISTING_URL = r"/actions/artifacts(\?[^/]*)?$"

_URL = ["fetch_id", "url"]


def answers(responses: DataFrame) -> DataFrame:
    """Every answer with what it was, what it leads to, and when its URL was asked again.

    ``kind`` is ``ok``, ``broken_page`` (a listing page without artifacts), ``expired``, ``rate_limited`` or
    ``failed``; a refusal counts as rate limited if a header or its text says so. ``next`` is the link to the
    next page. ``again`` is the time of the fetch's next request for the same URL and ``allowed_at`` the time
    until which the service asked to wait; both can be null.
    """
    status = F.col("status")
    told = F.col("retry_after").isNotNull() | F.col("rate_limit_reset").isNotNull() | F.lower("body").contains("rate limit")
    kind = (
        F.when((status == 200) & F.col("is_listing") & (F.col("page_status") != "ok"), "broken_page")
        .when(status == 200, "ok")
        .when(status == 410, "expired")
        .when((status == 429) | ((status == 403) & F.coalesce(told, F.lit(False))), "rate_limited")
        .otherwise("failed")
    )
    wait = F.coalesce(
        F.timestamp_micros(F.unix_micros("responded_at") + F.col("retry_after") * 1_000_000), F.timestamp_seconds("rate_limit_reset")
    )
    link = F.nullif(F.regexp_extract("link", NEXT_LINK, 1), F.lit(""))
    same_url = Window.partitionBy(*_URL).orderBy("responded_at", "response_id")
    parsed = with_artifacts(responses).withColumn("is_listing", F.col("url").rlike(LISTING_URL)).withColumn("kind", kind)
    return parsed.withColumns(
        {
            "next": F.when(F.col("is_listing") & (F.col("kind") == "ok"), link),
            "again": F.lead("responded_at").over(same_url),
            "allowed_at": F.when(F.col("kind") == "rate_limited", wait),
        }
    )


def fetched_pages(known: DataFrame) -> DataFrame:
    """The listing pages that fetches obtained, in the shape of landed listing pages.

    ``known`` is :func:`answers` output. A page asked for again after a good answer counts once, as it was last.
    """
    good = known.where(F.col("is_listing") & (F.col("kind") == "ok"))
    last = F.max_by(F.struct("owner", "repo", "response_id", "responded_at", "body"), F.struct("responded_at", "response_id"))
    pages = good.groupBy(*_URL).agg(last.alias("p"))
    number = F.row_number().over(Window.partitionBy("fetch_id").orderBy("p.responded_at", "p.response_id"))
    pages = pages.select("fetch_id", "p.*", number.cast("int").alias("seq")).withColumnRenamed("responded_at", "landed_at")
    path = F.format_string("fetches/owner=%s/repo=%s/%d-%04d.json", "owner", "repo", "fetch_id", "seq")
    return pages.withColumn("path", path).select(*LISTING_PAGES.fieldNames())


def fetch_summaries(known: DataFrame) -> DataFrame:
    """One row per fetch: what it obtained, how rate limits held it up, and where its walk over the listing stopped.

    ``known`` is :func:`answers` output. ``waited_seconds`` adds up the time between rate-limited answers and the
    next request for the same URL; ``asked_too_early`` counts those requests that came before the service
    allowed them, ``given_up`` the limited URLs never asked again. ``downloaded``, ``expired`` and ``failed`` count
    archive URLs by their last answer (a good one stays good). ``stop_reason`` is ``complete`` if every page was
    obtained; else it says what the last answer for the missing page ``stopped_at`` was, or ``not_asked``.
    """
    waited = (F.unix_micros("again") - F.unix_micros("responded_at")) / 1_000_000
    limited = F.col("kind") == "rate_limited"
    moment = F.struct("responded_at", "response_id")
    urls = known.groupBy(*_URL, "is_listing").agg(
        F.min(moment).alias("first"),
        F.max("responded_at").alias("last"),
        F.bool_or(F.col("kind") == "ok").alias("obtained"),
        F.max_by("kind", moment).alias("last_kind"),
        F.max_by("next", F.when(F.col("kind") == "ok", moment)).alias("next"),
        F.count_if(limited).alias("rate_limited"),
        F.sum(F.when(limited, waited)).alias("waited"),
        F.count_if(limited & (F.col("again") < F.col("allowed_at"))).alias("asked_too_early"),
        F.count_if(limited & F.col("again").isNull()).alias("given_up"),
    )
    pages = urls.where("is_listing")
    # The first page and every page that an obtained one leads to should have been obtained.
    first = pages.groupBy("fetch_id").agg(F.min_by("url", "first").alias("url")).withColumn("after", F.lit(None).cast("timestamp"))
    wanted = first.unionByName(pages.where("obtained AND next IS NOT NULL").select("fetch_id", F.col("next").alias("url"), F.col("last").alias("after")))
    wanted = wanted.groupBy(*_URL).agg(F.min("after").alias("after"))
    missing = wanted.join(pages.select(*_URL, "obtained", "last_kind"), _URL, "left").where("obtained IS NULL OR NOT obtained")
    stop = F.min_by(F.struct(F.col("url").alias("stopped_at"), F.coalesce("last_kind", F.lit("not_asked")).alias("reason")), F.struct("after", "url"))
    stops = missing.groupBy("fetch_id").agg(stop.alias("stop"))

    ids = known.where(F.col("is_listing") & (F.col("kind") == "ok")).select("fetch_id", F.explode("artifacts").alias("a"))
    listed = ids.groupBy("fetch_id").agg(F.count_distinct("a.id").alias("artifacts"))
    projects = known.groupBy("fetch_id").agg(F.min("owner").alias("owner"), F.min("repo").alias("repo"))
    archive, got = ~F.col("is_listing"), F.col("obtained")
    fetches = urls.groupBy("fetch_id").agg(
        F.min("first.responded_at").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.count_if(F.col("is_listing") & got).alias("pages"),
        F.count_if(archive & got).alias("downloaded"),
        F.count_if(archive & ~got & (F.col("last_kind") == "expired")).alias("expired"),
        F.count_if(archive & ~got & (F.col("last_kind") != "expired")).alias("failed"),
        *(F.sum(c).alias(c) for c in ("rate_limited", "asked_too_early", "given_up")),
        F.coalesce(F.sum("waited"), F.lit(0.0)).alias("waited_seconds"),
    )
    found = fetches.join(projects, "fetch_id").join(listed, "fetch_id", "left").join(stops, "fetch_id", "left")
    return found.select(
        "fetch_id",
        "owner",
        "repo",
        "started_at",
        "ended_at",
        "pages",
        F.coalesce("artifacts", F.lit(0)).alias("artifacts"),
        "downloaded",
        "expired",
        "failed",
        "rate_limited",
        "waited_seconds",
        "asked_too_early",
        "given_up",
        F.when(F.col("stop").isNotNull(), F.col("stop.reason")).when(F.col("pages") > 0, "complete").otherwise("not_asked").alias("stop_reason"),
        "stop.stopped_at",
    )
