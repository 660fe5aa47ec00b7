"""Co-failing groups, regressions, run comparison and triage on small histories worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flakewatch import jobs
from flakewatch.functions import overlaps
from flakewatch.operators import cofailures, history_checks, regressions, run_comparison
from flakewatch.schemas import HISTORY

import oracle

START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def history(spark, rows: list[tuple]):
    """A history of one project from rows of (test, run id, status, hours after the start or None, commit)."""
    full = [
        (k, "o", "r", run, commit, test, {"P": "Passed", "F": "Failed"}[status], None if at is None else START + dt.timedelta(hours=at), 1, k)
        for k, (test, run, status, at, commit) in enumerate(rows)
    ]
    return spark.createDataFrame(full, HISTORY).repartition(3)


def failing_in(spark, runs: dict[str, list[int]]):
    rows = [(test, run, "F", run, "c") for test, failed in runs.items() for run in failed]
    return history(spark, [*rows, *rows[:5]])  # some rows are stored twice


def groups_of(failed: dict[str, set], min_common: int, min_jaccard: float) -> set[tuple]:
    links = {t: set() for t in failed}
    for a, b in itertools.combinations(failed, 2):
        common = len(failed[a] & failed[b])
        if common >= min_common and common >= min_jaccard * len(failed[a] | failed[b]):
            links[a].add(b)
            links[b].add(a)
    found = set()
    for test in failed:
        group, waiting = {test}, [test]
        while waiting:
            new = links[waiting.pop()] - group
            group |= new
            waiting += new
        if len(group) > 1:
            found.add((test, min(group), len(group), len(links[test]), len(failed[test])))
    return found


def test_groups_follow_chains_and_include_the_limit(spark):
    chain = {"a": [1, 2, 3, 4], "b": [2, 3, 4, 5], "c": [3, 4, 5, 6], "d": [4, 5, 6, 7]}  # neighbours overlap by 3 of 5
    half = {"x": [11, 12, 13], "y": [11, 12, 13, 14, 15, 16]}  # exactly 0.5
    below = {"p": [21, 22, 23], "q": [21, 22, 23, 24, 25, 26, 27], "lone": [31, 32, 33], "few": [1, 2]}
    runs = {**chain, **half, **below}
    found = cofailures.failure_groups(failing_in(spark, runs)).collect()
    assert {(r.test_name, r.group_name, r.group_size, r.links, r.failed_runs) for r in found} == {
        ("a", "a", 4, 1, 4), ("b", "a", 4, 2, 4), ("c", "a", 4, 2, 4), ("d", "a", 4, 1, 4), ("x", "x", 2, 1, 3), ("y", "x", 2, 1, 6),
    }


@pytest.mark.parametrize("min_common", [1, 2, 4])
def test_pairs_and_groups_match_all_pairs(spark, min_common):
    pick = random.Random(min_common)
    runs = {f"t{k}": sorted({*pick.sample(range(60), pick.randint(1, 12)), *([97, 98, 99] if k % 3 else [])}) for k in range(60)}
    runs |= {f"same{k}": [97, 98, 99, 3] for k in range(20)}  # a broken database failed these together
    table = failing_in(spark, runs)
    failed = {t: set(r) for t, r in runs.items()}
    pairs = {(a, b, len(failed[a] & failed[b])) for a, b in itertools.combinations(sorted(failed), 2) if len(failed[a] & failed[b]) >= min_common}
    found = cofailures.failure_cooccurrence(table, min_common).collect()
    assert {(r.test_a, r.test_b, r.common_runs) for r in found} == pairs and len(found) == len(pairs)
    assert all(r.failed_a == len(failed[r.test_a]) and r.failed_b == len(failed[r.test_b]) for r in found)
    groups = cofailures.failure_groups(table, min_common, 0.4).collect()
    assert {(r.test_name, r.group_name, r.group_size, r.links, r.failed_runs) for r in groups} == groups_of(failed, min_common, 0.4)


@pytest.mark.parametrize("sparse", [0, 10**9])
def test_common_members_by_sorting_and_by_table(monkeypatch, sparse):
    monkeypatch.setattr(overlaps, "SPARSE", sparse)
    monkeypatch.setattr(overlaps, "AT_ONCE", 5)
    pick = random.Random(3)
    sets = {k: set(pick.sample(range(30), pick.randint(1, 12))) for k in range(40)}
    entries = tuple(np.array(column) for column in zip(*((k, m) for k, s in sets.items() for m in s)))
    found = [pair for lot in overlaps.common_members(entries, entries, 2, 0.2) for pair in zip(*(column.tolist() for column in lot))]
    both = [(a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a in sets for b in sets]
    assert found == [(a, b, common) for a, b, common, either in both if common >= 2 and common / either >= 0.2]


def test_classes_compared_in_small_blocks_lose_no_pair(spark, monkeypatch):
    pick = random.Random(7)
    failed = {f"t{k}": set(pick.sample(range(40), pick.randint(3, 20))) for k in range(50)}
    failures = cofailures.failed_tests(failing_in(spark, {t: sorted(r) for t, r in failed.items()})).checkpoint()
    tests = cofailures.failure_classes(failures, 3).checkpoint()
    monkeypatch.setattr(overlaps, "AT_ONCE", 30)
    pairs = cofailures.class_pairs(failures, tests, 3, 0.3, block_size=100).collect()
    name = {r["class"]: r.test_name for r in tests.collect()}
    assert all(r.a < r.b for r in pairs)
    assert sorted((*sorted((name[r.a], name[r.b])), r.common) for r in pairs) == [
        (a, b, len(failed[a] & failed[b]))
        for a, b in itertools.combinations(sorted(failed), 2)
        if len(failed[a] & failed[b]) >= max(3, 0.3 * len(failed[a] | failed[b]))
    ]


def test_groups_of_the_stored_history(spark, sf_dir):
    sql = "SELECT DISTINCT owner || '/' || repo AS project, test_name, run_id FROM test_runs WHERE status = 'Failed' AND test_name IS NOT NULL"
    projects: dict[str, dict[str, set]] = {}
    for project, test, run in oracle.duck(sql, sf_dir).itertuples(index=False):
        projects.setdefault(project, {}).setdefault(test, set()).add(run)
    expected = {(project, *row) for project, failed in projects.items() for row in groups_of(failed, 3, 0.5)}
    found = jobs.failure_groups(spark, sf_dir).collect()
    assert {(f"{r.owner}/{r.repo}", r.test_name, r.group_name, r.group_size, r.links, r.failed_runs) for r in found} == expected
    assert len(found) == len(expected)


def test_only_lasting_failures_after_lasting_passes_are_regressions(spark):
    rows = []
    for test, statuses, step in [
        ("both", "PPPFFFP", 0), ("few passes", "PPFFFP", 0), ("few failures", "PPPFF", 0), ("over hours", "PPPPFFFFFPPPFFF", 1), ("over days", "FPPPFFFF", 30), ("untimed", "PPPFFF", None),
    ]:
        rows += [(test, 5000 * k, s, None if step is None else k * step, f"c{k}") for k, s in enumerate(statuses)]
    found = regressions.regressions(history(spark, rows)).collect()
    assert {(r.test_name, r.suspect_commit, r.last_good_commit, r.failures, r.fixed_commit) for r in found} == {
        ("both", "c3", "c2", 3, "c6"), ("over hours", "c4", "c3", 5, "c9"), ("over hours", "c12", "c11", 3, None),
        ("over days", "c4", "c3", 4, None), ("untimed", "c3", "c2", 3, None),
    }


def odd_history(spark):
    """Made-up tests that keep a status for a while; some rows lack name, commit, time or owner, and some are stored twice.

    Also each test's rows in time order, without those that belong to no test.
    """
    rng = random.Random(5)
    rows, status = [], "P"
    for test in ["a", "b", "c", "d", None]:
        for k in range(150):
            status = rng.choice("PF") if rng.random() < 0.3 else status
            rows.append((test, 300 * k, status, None if k > 120 else k * rng.choice([9, 10]), rng.choice([None, f"c{k}"])))
    table = history(spark, rows)
    table = table.union(table.where("id % 7 = 0"))
    ordered = sorted(table.collect(), key=lambda r: (r.run_at is None, r.run_at or START, r.run_id, r.position, r.id))
    return table.union(table.withColumn("owner", F.lit(None).cast("string"))), [[r for r in ordered if r.test_name == test] for test in "abcd"]


def test_regressions_match_a_walk_over_each_test(spark):
    table, walks = odd_history(spark)
    expected = set()
    for walk in walks:
        streaks = [list(g) for _, g in itertools.groupby(walk, key=lambda r: r.status)]
        for good, bad, after in zip(streaks, streaks[1:], [*streaks[2:], None]):
            if bad[0].status == "Failed" and len(good) >= 3 and len(bad) >= 3:
                fixed = (after[0].run_id, after[0].commit_hash) if after else (None, None)
                expected.add((bad[0].id, bad[0].test_name, bad[0].run_id, bad[0].commit_hash, good[-1].commit_hash, len(bad), *fixed))
    found = regressions.regressions(table).drop("owner", "repo", "broke_at").collect()
    assert len(expected) > 20 and len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_flips_match_a_walk_over_each_test(spark):
    table, walks = odd_history(spark)
    expected = {
        (row.id, row.test_name, row.run_id, row.commit_hash, before.run_id, f"to_{row.status.lower()}")
        for walk in walks for before, row in itertools.pairwise(walk) if before.status != row.status
    }
    found = history_checks.flip_events(table).drop("owner", "repo", "run_at").collect()
    assert len(expected) > 50 and len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_runs_are_compared_with_the_run_before(spark):
    runs = {1: "aP bF cF dP", 2: "aF bP cF eP", 9: "aF", 4: "aP zF"}
    times = {1: 0, 2: 0, 9: 50, 4: None}
    rows = [(test[0], run, test[1], times[run], "c") for run, tests in runs.items() for test in tests.split()]
    table = history(spark, [*rows, ("a", 2, "P", 0, "c")])  # a test that failed once in a run failed there
    changes = run_comparison.changed_tests(table)
    assert {(r.run_id, r.test_name, r.change) for r in changes.collect()} == {
        *((1, t, "added") for t in "abcd"),
        (2, "a", "newly_failing"), (2, "b", "fixed"), (2, "c", "still_failing"), (2, "d", "removed"), (2, "e", "added"),
        (9, "a", "still_failing"), (9, "b", "removed"), (9, "c", "removed"), (9, "e", "removed"), (4, "a", "fixed"), (4, "z", "added"),
    }
    diff = {r.run_id: r for r in run_comparison.run_diff(table, changes).collect()}
    assert {k: r.prev_run_id for k, r in diff.items()} == {1: None, 2: 1, 9: 2, 4: 9}
    assert tuple(diff[2])[5:] == (1, 1, 1, 1, 1)


def test_reruns_of_a_commit_tell_false_alarms(spark):
    rows = [("a", 1, "F", 0, "x"), ("a", 1, "P", 0, "x")]  # a pass in the same run proves nothing
    rows += [("a", 2, "F", 0, "y"), ("b", 2, "F", 0, "y"), ("a", 3, "P", 1, "y"), ("b", 3, "F", 1, "y")]
    rows += [("a", 4, "F", 0, "z"), ("a", 5, "P", 1, "z"), (None, 6, "F", 0, "w"), ("a", 7, "F", 0, None)]
    found = run_comparison.failed_run_triage(history(spark, rows)).collect()
    assert {(r.run_id, r.failed_tests, r.flaky_tests, r.other_runs, r.verdict) for r in found} == {
        (1, 1, 0, 0, "not_rerun"), (2, 2, 1, 1, "mixed"), (3, 1, 0, 1, "confirmed"), (4, 1, 1, 1, "false_alarm"),
    }
