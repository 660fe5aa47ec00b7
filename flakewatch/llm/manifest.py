"""A Merkle manifest of a dataset: one root hash, and for every row a proof that leads to it.

Every row is a leaf. The leaves of a language, in order of ``doc_id``, form a tree in which runs of
``FANOUT`` neighbours are hashed together level by level; the languages' own roots form one more tree.

Proofs are put together by pointer jumping. Each run of the tree first knows only the siblings
that it is hashed with, and the run that holds it. In every round it joins the run that it
points to, takes over that run's siblings and its pointer, and so sees twice as far. The number of
joins grows with the logarithm of the tree's height. Leaves stay in their runs until the end, so
the joined tables hold an eighth of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flakewatch.operators.ingest import size_checked_broadcast
from flakewatch.session import checkpoint_dir

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Runs are broadcast up to this size and joined with a shuffle beyond it.
_BROADCAST_BYTES = 16 << 20
# Names of trees: a null language, the languages, and the tree of languages.
_NO_LANGUAGE, _LANGUAGE, _TOP = "", "=", "#"
_UP = ("up_tree", "up_level", "up_run")


def leaf_hash(text: Column | None = None) -> Column:
    """The hash of a row: each field as its length in bytes, a colon and its value, or ``-`` if it is null.

    ``text`` stands in for the row's own text.
    """
    values = [text if name == "text" and text is not None else F.col(name) for name in FIELDS]
    values = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf's hash and the siblings on its way give."""
    steps = F.filter(F.split(siblings, ";"), lambda s: s != "")

    def up(digest: Column, step: Column) -> Column:
        return F.sha2(F.concat(F.substring_index(step, ".", 1), digest, F.substring_index(step, ".", -1)), 256)

    return F.aggregate(steps, leaf, up)


def proof_text(siblings: Column) -> Column:
    """All siblings of a proof in a row."""
    return F.translate(siblings, ".;", "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` (from 0) and the tree's ``size``.

    Rows are sorted into ranges across the cluster, so that many tasks number a tree of any size.
    """
    ranges = rows.repartitionByRange("tree", order[0]).withColumn("range", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy("tree")
    before = F.sum("own").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    counts = ranges.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("own"))
    counts = counts.select("tree", "range", F.coalesce(before, F.lit(0)).alias("before"), F.sum("own").over(whole).alias("size"))
    number = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    joined = ranges.withColumn("number", number).join(size_checked_broadcast(counts, max_bytes=_BROADCAST_BYTES), ["tree", "range"])
    return joined.withColumn("place", F.col("before") + F.col("number")).drop("range", "before", "number")


def _runs(nodes: DataFrame, *keep: str) -> DataFrame:
    """Runs of neighbouring nodes (``tree``, ``place``, ``size``, ``digest``), each with its members in order and its own digest.

    A tree's only node is not hashed again: its run has the node's own digest.
    """
    members = F.sort_array(F.collect_list(F.struct("place", "digest", *keep)))
    runs = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("run")).agg(members.alias("members"), F.max("size").alias("size"))
    digests = F.concat_ws("", F.transform("members", lambda m: m["digest"]))
    return runs.withColumn("digest", F.when(F.col("size") == 1, digests).otherwise(F.sha2(digests, 256)))


def _members(runs: DataFrame) -> DataFrame:
    """One row per member ``m`` of every run, with its siblings: those before it, a full stop, those after it, a semicolon."""
    place = F.col("m.place")
    sides = [
        F.concat_ws("", F.transform(F.filter("members", side), lambda m: m["digest"]))
        for side in (lambda m: m["place"] < place, lambda m: m["place"] > place)
    ]
    siblings = F.when(F.col("size") == 1, "").otherwise(F.concat(sides[0], F.lit("."), sides[1], F.lit(";")))
    return runs.select("*", F.explode("members").alias("m")).withColumn("siblings", siblings).drop("members")


def _climb(runs: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash runs together until each tree has one: links from runs to those that hold them, and the last run of each tree."""
    largest = runs.agg(F.max("size")).first()[0] or 0
    links, tops, level = [], None, 0
    while True:
        last = runs.where(F.col("size") <= FANOUT).select("tree", F.lit(level).alias("level"), "digest")
        tops = last if tops is None else tops.unionByName(last)
        if largest <= FANOUT:
            return links, tops
        largest = -(-largest // FANOUT)
        nodes = runs.where(F.col("size") > FANOUT).withColumns({"place": F.col("run"), "size": F.ceil(F.col("size") / FANOUT)})
        runs = _runs(nodes).checkpoint()
        up = {"up_tree": F.col("tree"), "up_level": F.lit(level + 1), "up_run": F.col("run")}
        held = _members(runs).withColumns(up).withColumns({"level": F.lit(level), "run": F.col("m.place")})
        links.append(held.select("tree", "level", "run", "siblings", *_UP))
        level += 1


def _jump(links: DataFrame, distance: int) -> DataFrame:
    """``links`` with twice the distance: each takes over the siblings and the pointer of the run that it points to."""
    # No run closer to the leaves than this is pointed to, which leaves few where many point to the same one.
    targets = links.where((F.col("level") >= distance) | (F.col("tree") == _TOP))
    targets = targets.select(
        *(F.col(a).alias(b) for a, b in zip(("tree", "level", "run"), _UP, strict=True)),
        F.col("siblings").alias("more"),
        *(F.col(c).alias(f"next_{c}") for c in _UP),
    )
    joined = links.join(size_checked_broadcast(targets, max_bytes=_BROADCAST_BYTES), list(_UP), "left")
    siblings = F.concat("siblings", F.coalesce("more", F.lit("")))
    return joined.select("tree", "level", "run", siblings.alias("siblings"), *(F.col(f"next_{c}").alias(c) for c in _UP))


def merkle_proofs(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row's leaf hash, its language's root, the dataset's root and the siblings that lead there.

    ``documents`` has the columns of :data:`FIELDS`, any of them null. Returns doc_id, leaf, subroot,
    root, siblings (see :func:`folded_root` and :func:`proof_text`) and the columns named in ``keep``,
    which must be small. Rows without id come first in their language; rows that repeat an id are
    ordered by their hash.
    """
    checkpoint_dir(documents.sparkSession)
    tree = F.coalesce(F.concat(F.lit(_LANGUAGE), F.col("lang").cast("string")), F.lit(_NO_LANGUAGE))
    leaves = documents.select(tree.alias("tree"), "doc_id", leaf_hash().alias("digest"), *keep).checkpoint()
    runs = _runs(_numbered(leaves, ["doc_id", "digest"]), "doc_id", *keep).checkpoint()
    links, subroots = _climb(runs)

    languages = subroots.select(F.lit(_TOP).alias("tree"), F.col("tree").alias("of"), F.col("level").alias("of_level"), "digest").checkpoint()
    top_runs = _runs(_numbered(languages, ["of"]), "of", "of_level").checkpoint()
    top_links, roots = _climb(top_runs)
    root = roots.first()
    entry = _members(top_runs).withColumns({"up_tree": F.col("tree"), "up_level": F.lit(0), "up_run": F.col("run")})
    entry = entry.withColumns({"tree": F.col("m.of"), "level": F.col("m.of_level"), "run": F.lit(0).cast("long")})
    table = entry.select("tree", "level", "run", "siblings", *_UP)
    for more in (*links, *top_links):
        table = table.unionByName(more)

    table, distance = table.checkpoint(), 1
    while distance < len(links) + 1 + len(top_links):
        table = _jump(table, distance).checkpoint()
        distance *= 2

    ways = table.where(F.col("level") == 0).select("tree", "run", F.col("siblings").alias("way"))
    found = _members(runs).join(ways, ["tree", "run"])
    tops = size_checked_broadcast(languages.select(F.col("of").alias("tree"), F.col("digest").alias("subroot")))
    return found.join(tops, "tree").select(
        "m.doc_id",
        F.col("m.digest").alias("leaf"),
        "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"),
        F.concat("siblings", "way").alias("siblings"),
        *(f"m.{c}" for c in keep),
    )


def verified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proofs of the folder's documents, put to the test on a copy in which a third of the texts lost their capitals."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    documents = documents.withColumn("found", F.when(chosen, leaf_hash(F.translate("text", upper, upper.lower()))))
    proofs = merkle_proofs(documents, keep=("found",))
    recomputed = folded_root(F.coalesce("found", "leaf"), F.col("siblings"))
    columns = proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("siblings")), 256).alias("proof_sha256"), recomputed.alias("folded_root")
    )
    return columns.withColumn("verified", F.col("folded_root") == F.col("root"))
