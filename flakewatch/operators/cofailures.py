"""Tests that keep failing in the same runs, as pairs and as groups with one shared cause.

Counting the common failures of every two tests would pair up all tests that fail in a run, and
one run with a broken database fails them all. Two steps avoid that:

* Tests that failed in exactly the same runs are one *class*. Classes are compared, not tests.
* The classes of a project are dealt into *blocks*, and each two blocks are compared in one task. It counts the
  common runs of their classes itself, so only pairs with enough of them become rows. What is shuffled are the
  failures, once per block of their project. The counting itself grows with the pairs of classes that failed in one run.

Groups are formed from classes too, so a broken database that fails thousands of tests together costs
one row per test.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flakewatch.functions import overlaps
from flakewatch.functions.columns import failed_flag
from flakewatch.operators.components import connected_components
from flakewatch.schemas import RUN_KEY, TEST_KEY
from flakewatch.session import checkpoint_dir

# The counting travels with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(overlaps)

MIN_COMMON = 3
MIN_JACCARD = 0.5
# Failures of a block of classes, about; a task holds those of two blocks.
BLOCK_SIZE = 500_000


def failed_tests(history: DataFrame) -> DataFrame:
    """Each run with each named test that failed in it at least once."""
    return history.where(F.col("test_name").isNotNull() & failed_flag()).select(*RUN_KEY, "test_name").distinct()


def failure_classes(failures: DataFrame, min_common: int) -> DataFrame:
    """Tests with at least ``min_common`` failed runs, with the number of a ``class`` shared by those that failed in the same runs."""
    runs = [F.bit_xor(F.xxhash64("run_id", F.lit(part))).cast("string") for part in ("one", "two")]
    tests = failures.groupBy(*TEST_KEY).agg(F.count(F.lit(1)).alias("failed"), F.concat_ws(" ", *runs).alias("runs"))
    name = F.md5(F.concat_ws("/", F.sha2("owner", 256), F.sha2("repo", 256), F.col("failed").cast("string"), "runs"))
    tests = tests.where(F.col("failed") >= min_common).select(*TEST_KEY, "failed", name.alias("name")).checkpoint()
    # The numbers are stored, so that a repeated task cannot number the classes anew.
    numbers = tests.select("name").distinct().withColumn("class", F.monotonically_increasing_id()).checkpoint()
    return tests.join(numbers, "name").drop("name")


def _in_blocks(failures: DataFrame, tests: DataFrame, block_size: int) -> DataFrame:
    """The failed runs of every class, with its block and the number of ``blocks`` of its project, which is a number too."""
    one = tests.groupBy("owner", "repo", "class").agg(F.min("test_name").alias("test_name"), F.max("failed").alias("failed"))
    blocks = F.ceil(F.sum("failed") / F.lit(block_size)).alias("blocks")
    projects = one.groupBy("owner", "repo").agg(F.min("class").alias("project"), blocks)
    one = one.join(projects, ["owner", "repo"]).withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
    runs = failures.where(F.col("run_id").isNotNull()).join(one.drop("failed"), list(TEST_KEY))
    return runs.select("project", "blocks", "block", "class", "run_id")


def _compare_blocks(min_common: int, min_jaccard: float):
    def compare(failures: pa.Table) -> pa.Table:
        i, j, block, classes, runs = (failures.column(c).to_numpy() for c in ("i", "j", "block", "class", "run_id"))
        left, right = block == i, block == j
        found = [(np.empty(0, np.int64),) * 3]
        for a, b, common in overlaps.common_members((classes[left], runs[left]), (classes[right], runs[right]), min_common, min_jaccard):
            once = (a < b) | (i[0] != j[0])  # a block compared with itself has each pair twice
            found.append((np.minimum(a, b)[once], np.maximum(a, b)[once], common[once]))
        return pa.table(dict(zip(("a", "b", "common"), map(np.concatenate, zip(*found)))))

    return compare


def class_pairs(failures: DataFrame, tests: DataFrame, min_common: int, min_jaccard: float = 0.0, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Pairs of different classes (``a`` < ``b``) with their number of common failed runs, ``min_common`` at least.

    Pairs whose common runs are a smaller share than ``min_jaccard`` of the runs that either failed in can be left out.
    """
    runs = _in_blocks(failures, tests, block_size)
    met = runs.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    met = met.select("project", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "class", "run_id")
    return met.groupBy("project", "i", "j").applyInArrow(_compare_blocks(min_common, min_jaccard), "a long, b long, common long")


def _jaccard(common: Column, failed_a: Column, failed_b: Column) -> Column:
    return common / (failed_a + failed_b - common)


def failure_cooccurrence(history: DataFrame, min_common: int = MIN_COMMON) -> DataFrame:
    """Pairs of a project's tests that failed together in at least ``min_common`` runs.

    A test counts once per run, however often it failed there. Nameless rows are ignored.
    """
    if min_common < 1:
        raise ValueError("min_common must be at least 1")
    checkpoint_dir(history.sparkSession)
    failures = failed_tests(history).checkpoint()
    tests = failure_classes(failures, min_common).checkpoint()
    pairs = class_pairs(failures, tests, min_common)
    sizes = tests.groupBy("class").agg(F.count(F.lit(1)).alias("tests"), F.max("failed").alias("common"))
    same = sizes.where("tests > 1").select(F.col("class").alias("a"), F.col("class").alias("b"), "common")

    def members(name: str, *more: str) -> DataFrame:
        return tests.select(*more, F.col("class").alias(name), F.col("test_name").alias(f"test_{name}"), F.col("failed").alias(f"failed_{name}"))

    found = pairs.union(same).join(members("a", "owner", "repo"), "a").join(members("b"), "b").where("a <> b OR test_a < test_b")
    turned = F.col("test_a") > F.col("test_b")
    columns = [F.when(turned, F.col(f"{c}_{y}")).otherwise(F.col(f"{c}_{x}")).alias(f"{c}_{x}") for c in ("test", "failed") for x, y in ("ab", "ba")]
    found = found.select("owner", "repo", columns[0], columns[1], F.col("common").alias("common_runs"), columns[2], columns[3])
    return found.withColumn("jaccard", _jaccard(F.col("common_runs"), F.col("failed_a"), F.col("failed_b")))


def failure_groups(history: DataFrame, min_common: int = MIN_COMMON, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Groups of tests connected by links, where two tests link if the runs they failed in overlap enough.

    They need ``min_common`` common runs and a share of common runs among all their failed runs of at least
    ``min_jaccard``. One row per test with a link.
    """
    if min_common < 1:
        raise ValueError("min_common must be at least 1")
    checkpoint_dir(history.sparkSession)
    failures = failed_tests(history).checkpoint()
    tests = failure_classes(failures, min_common).checkpoint()
    sizes = tests.groupBy("class").agg(F.count(F.lit(1)).alias("tests"), F.max("failed").alias("failed"))
    pairs = class_pairs(failures, tests, min_common, min_jaccard)
    for name in ("a", "b"):
        pairs = pairs.join(sizes.select(*(F.col(c).alias(n) for c, n in (("class", name), ("tests", f"tests_{name}"), ("failed", f"failed_{name}")))), name)
    linked = pairs.where(_jaccard(F.col("common"), F.col("failed_a"), F.col("failed_b")) >= min_jaccard).checkpoint()
    groups = connected_components(linked).select(F.col("node").alias("class"), F.col("component").alias("group"))

    # Tests of one class failed in the same runs, so they all link with each other.
    outside = linked.select(F.col("a").alias("class"), F.col("tests_b").alias("n")).union(linked.select("b", "tests_a"))
    outside = outside.groupBy("class").agg(F.sum("n").alias("outside"))
    inside = F.col("tests") - 1 if min_jaccard <= 1 else F.lit(0)
    classes = sizes.join(outside, "class", "left").join(groups, "class", "left").select(
        "class", "tests", F.coalesce("group", "class").alias("group"), (inside + F.coalesce("outside", F.lit(0))).alias("links")
    )
    members = tests.join(classes.where("links > 0"), "class")
    names = members.groupBy("group").agg(F.min("test_name").alias("group_name"), F.count(F.lit(1)).alias("group_size"))
    return members.join(names, "group").select(*TEST_KEY, "group_name", "group_size", "links", F.col("failed").alias("failed_runs"))


FAILURE_COOCCURRENCE_SQL = f"""
WITH failures AS (
    SELECT DISTINCT owner, repo, run_id, test_name FROM test_runs WHERE test_name IS NOT NULL AND status = 'Failed'
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY owner, repo, test_name) AS failed FROM failures
)
SELECT a.owner, a.repo, a.test_name AS test_a, b.test_name AS test_b, count(*) AS common_runs,
       any_value(a.failed) AS failed_a, any_value(b.failed) AS failed_b,
       count(*) / (any_value(a.failed) + any_value(b.failed) - count(*)) AS jaccard
FROM counted a JOIN counted b ON a.owner = b.owner AND a.repo = b.repo AND a.run_id = b.run_id AND a.test_name < b.test_name
GROUP BY ALL
HAVING count(*) >= {MIN_COMMON}
"""
