"""Recorded fetches against a plain walk along their links."""

from __future__ import annotations

import json
import os
import re

import pytest

from flakewatch import jobs
from flakewatch.schemas import LISTING_PAGES, REST_RESPONSES
from flakewatch.sources import listings, tables


def artifacts_of(body: str | None) -> list | None:
    try:
        page = json.loads(body or "")
        return page["artifacts"] if isinstance(page, dict) and isinstance(page.get("artifacts"), list) else None
    except ValueError:
        return None


def walk(answers: list) -> tuple:
    """One fetch, summed up by following its links from the first page."""
    by_url: dict[str, list] = {}
    for r in answers:
        by_url.setdefault(r.url, []).append(r)
    is_page = {url: re.search(r"/actions/artifacts(\?[^/]*)?$", url) is not None for url in by_url}

    def kind(r) -> str:
        if r.status == 200:
            return "broken_page" if is_page[r.url] and artifacts_of(r.body) is None else "ok"
        said = r.retry_after is not None or r.rate_limit_reset is not None or "rate limit" in (r.body or "").lower()
        return {410: "expired", 429: "rate_limited", 403: "rate_limited" if said else "failed"}.get(r.status, "failed")

    url, pages, ids, reason = next(r.url for r in answers if is_page[r.url]), 0, set(), "complete"
    while url:
        good = [r for r in by_url.get(url, ()) if kind(r) == "ok"]
        if not good:
            reason = kind(by_url[url][-1]) if url in by_url else "not_asked"
            break
        pages += 1
        ids |= {a["id"] for r in good for a in artifacts_of(r.body)}
        links = re.findall(r'<([^>]*)>; rel="next"', good[-1].link or "")
        url = links[0] if links else None
    waited = early = given_up = limited = 0
    archives = {"downloaded": 0, "expired": 0, "failed": 0}
    for own in by_url.values():
        for r, after in zip(own, [*own[1:], None]):
            if kind(r) == "rate_limited":
                limited += 1
                given_up += after is None
                if after is not None:
                    gap = (after.responded_at - r.responded_at).total_seconds()
                    waited += gap
                    due = r.retry_after if r.retry_after is not None else r.rate_limit_reset and r.rate_limit_reset - r.responded_at.timestamp()
                    early += due is not None and gap < due
        if not is_page[own[0].url]:
            kinds = [kind(r) for r in own]
            archives["downloaded" if "ok" in kinds else "expired" if kinds[-1] == "expired" else "failed"] += 1
    return pages, len(ids), *archives.values(), limited, round(waited, 3), early, given_up, reason, url


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_fetches_match_a_walk_along_their_links(spark, data_root, folder, scratch):
    tables_dir = os.path.join(data_root, folder)
    responses = tables.read_parquet(spark, f"{tables_dir}/rest_responses.parquet", REST_RESPONSES).orderBy("responded_at", "response_id").collect()
    by_fetch: dict[int, list] = {}
    for r in responses:
        by_fetch.setdefault(r.fetch_id, []).append(r)
    found = {r.fetch_id: r for r in jobs.fetch_listings(spark, tables_dir, f"{scratch}/pages").collect()}
    assert found.keys() == by_fetch.keys()
    for fetch, answers in by_fetch.items():
        r = found[fetch]
        assert (*r[5:11], round(r.waited_seconds, 3), *r[12:]) == walk(answers), fetch
    pages = tables.read_listing_pages(spark, f"{scratch}/pages")
    assert pages.schema == LISTING_PAGES and pages.count() == sum(r.pages for r in found.values()) == pages.select("path").distinct().count()
    assert listings.artifact_listing(pages).where("artifact_id IS NOT NULL").count() > 0
