"""Near-duplicate embeddings, found through spherical-cap filters.

A filter is a direction made of one code vector per block of dimensions, so that few random
code vectors give very many directions. A vector belongs to the filters whose directions are
closest to it; they are decoded block by block without scoring them all. How often vectors at
the wanted angle share a filter is measured on random pairs, and as many independent sets of
directions are used as the wanted recall needs. Vectors meet by filter and are compared
exactly, each pair in the first filter that both belong to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flakewatch.operators.components import connected_components
from flakewatch.session import checkpoint_dir

MIN_COSINE = 0.98

# Pairs at the smallest cosine that links share a filter at least this likely.
MIN_RECALL = 0.999
# Filters that a vector belongs to in each set of directions; vectors of a filter, about.
FILTERS_PER_VECTOR = 12
VECTORS_PER_FILTER = 4
_BLOCKS = 3
# Random pairs that recall is measured on.
_PAIRS = 2000
# Filters of one set of directions are numbered below this power of two.
_FILTER_BITS = 48
# Rows of one filter that are compared at once; larger filters are cut into parts that meet two by two.
_PART_ROWS = 1024

_MEMBERS = "filter long, id long, kind string"
_FOUND = "id long, links long, hook long"


def code_vectors(dimensions: int, size: int, seed: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation, and ``size`` random unit vectors for each block of rotated dimensions."""
    random = np.random.default_rng([seed, dimensions, size])
    rotation, _ = np.linalg.qr(random.standard_normal((dimensions, dimensions)))
    codes = []
    for block in np.array_split(np.arange(dimensions), min(_BLOCKS, dimensions)):
        code = random.standard_normal((size, len(block)))
        codes.append(code / np.linalg.norm(code, axis=1, keepdims=True))
    return rotation, codes


def decode_filters(vectors: np.ndarray, size: int, seed: int) -> np.ndarray:
    """The ``FILTERS_PER_VECTOR`` filters closest to each unit vector, one row per vector (all filters if there are fewer).

    The best sums over some blocks only extend the best sums over the blocks before, so no others are kept.
    """
    rotation, codes = code_vectors(vectors.shape[1], size, seed)
    turned = vectors @ rotation
    blocks = np.array_split(np.arange(vectors.shape[1]), len(codes))
    filters, sums = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
    for block, code in zip(blocks, codes, strict=True):
        scores = turned[:, block] @ code.T
        best = _largest(scores)
        sums = (sums[:, :, None] + np.take_along_axis(scores, best, axis=1)[:, None, :]).reshape(len(vectors), -1)
        filters = (filters[:, :, None] * size + best[:, None, :]).reshape(len(vectors), -1)
        kept = _largest(sums)
        filters, sums = np.take_along_axis(filters, kept, axis=1), np.take_along_axis(sums, kept, axis=1)
    return filters


def _largest(scores: np.ndarray) -> np.ndarray:
    """Places of each row's ``FILTERS_PER_VECTOR`` largest scores."""
    count = min(FILTERS_PER_VECTOR, scores.shape[1])
    return np.argpartition(-scores, count - 1, axis=1)[:, :count]


@lru_cache
def codes_needed(dimensions: int, size: int, min_cosine: float, recall: float = MIN_RECALL) -> int:
    """Sets of directions with which a pair at ``min_cosine`` shares a filter as likely as ``recall``."""
    random = np.random.default_rng([dimensions, size])
    one, other = random.standard_normal((2, _PAIRS, dimensions))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    if dimensions > 1:
        other -= (other * one).sum(axis=1, keepdims=True) * one
        other /= np.linalg.norm(other, axis=1, keepdims=True)
        cosine = min(max(min_cosine, -1.0), 1.0)
        other = cosine * one + math.sqrt(1 - cosine**2) * other
    else:
        other = one
    left, right = decode_filters(one, size, 0), decode_filters(other, size, 0)
    met = int((left[:, :, None] == right[:, None, :]).any(axis=(1, 2)).sum())
    missed = 1 - min(max(met, 1), _PAIRS - 1) / _PAIRS
    return math.ceil(math.log(1 - recall) / math.log(missed))


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of one width, in double precision and scaled to length one."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _members(size: int, min_cosine: float):
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.list_value_length(batch.column(2)).to_numpy()
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                for chunk in np.array_split(own, len(own) // 256 + 1):
                    part = batch.take(pa.array(chunk))
                    vectors = unit_vectors(part.column(2))
                    for code in range(codes_needed(int(width), size, min_cosine)):
                        filters = decode_filters(vectors, size, code) + (code << _FILTER_BITS)
                        rows = pa.array(np.repeat(np.arange(len(filters)), filters.shape[1]))
                        kinds = (part.column(i).take(rows) for i in (0, 1))
                        yield pa.RecordBatch.from_arrays([pa.array(filters.reshape(-1)), *kinds], names=["filter", "id", "kind"])

    return rows_of


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, from batches sorted by them."""
    left: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        while table.num_rows:
            columns = [table[k].combine_chunks() for k in keys]
            changes = np.zeros(table.num_rows - 1, dtype=bool)
            for column in columns:
                changes |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            cuts = np.concatenate([[0], np.flatnonzero(changes) + 1, [table.num_rows]])
            if left and any(left[0][k][0] != table[k][0] for k in keys):
                yield pa.concat_tables(left)
                left = []
            for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                if end < table.num_rows:
                    part = table.slice(begin, end - begin)
                    yield pa.concat_tables([*left, part]) if left else part
                    left = []
                else:
                    left.append(table.slice(begin))
            break
    if left:
        yield pa.concat_tables(left)


def _local_components(near: np.ndarray) -> np.ndarray:
    """For each row the smallest row reachable through the adjacency matrix."""
    names = np.arange(len(near))
    near = near | np.eye(len(near), dtype=bool)
    while True:
        new = np.where(near, names[None, :], len(near)).min(axis=1)
        new = np.minimum(new, new[new])
        if (new == names).all():
            return names
        names = new


def _compare(min_cosine: float):
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, ...]] = []
        for group in _groups(batches, ["kind", "filter", "one", "two"]):
            if group.num_rows < 2:
                continue
            size = group.num_rows
            vectors = unit_vectors(group["embedding"].combine_chunks())
            near = vectors @ vectors.T >= min_cosine
            np.fill_diagonal(near, False)
            if not near.any():
                continue
            part, one, two = group["part"].to_numpy(), group["one"][0].as_py(), group["two"][0].as_py()
            if one != two:
                near &= part[:, None] != part[None, :]
            here = group["filter"][0].as_py()
            earlier = [[x for x in own if x < here] for own in group["filters"].to_pylist()]
            names, places = np.unique(np.concatenate([np.array(x, dtype=np.int64) for x in earlier]), return_inverse=True)
            held = np.zeros((size, len(names)), dtype=np.float32)
            held[np.repeat(np.arange(size), [len(x) for x in earlier]), places] = 1
            first = near & (held @ held.T == 0)
            ids, weights = group["id"].to_numpy(), group["weight"].to_numpy()
            order = np.argsort(ids)
            hooks = np.empty(size, dtype=np.int64)
            hooks[order] = ids[order][_local_components(near[np.ix_(order, order)])]
            some = near.any(axis=1)
            found.append((ids[some], (first @ weights)[some], hooks[some]))
            if len(found) >= 2000:
                yield _batch(found)
                found = []
        if found:
            yield _batch(found)

    return rows_of


def _batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=["id", "links", "hook"])


def link_embeddings(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between vectors of equal label: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Vectors link
    when their cosine, in double precision, is at least ``min_cosine``. Vectors that are null, empty,
    zero or hold null or non-finite components, and rows without label or id, link with nothing.
    Equal vectors are compared once and count as often as they occur. ``component_id`` is the smallest
    ``vec_id`` reachable by links, and a vector is kept if it is that one.
    """
    spark = embeddings.sparkSession
    checkpoint_dir(spark)
    infinite = F.lit(float("inf"))
    sound = F.size("embedding") > 0
    sound &= F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    sound &= F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    rows = rows.withColumn("embedding", F.when(F.col("sound"), F.transform("embedding", lambda x: F.when(x == 0, F.abs(x)).otherwise(x))))
    kind = F.concat_ws(":", F.size("embedding").cast("string"), "label").alias("kind")
    distinct = rows.where("sound").groupBy(kind, "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight"))
    distinct = distinct.select("id", "kind", "weight", "embedding").checkpoint()
    size = max(2, round((distinct.count() * FILTERS_PER_VECTOR / VECTORS_PER_FILTER) ** (1 / _BLOCKS)))

    members = distinct.select("id", "kind", "embedding").mapInArrow(_members(size, min_cosine), _MEMBERS)
    sizes = members.groupBy("kind", "filter").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = F.collect_list(F.struct("filter", F.ceil(F.col("n") / _PART_ROWS).cast("int").alias("parts"))).alias("own")
    shared = members.join(sizes, ["kind", "filter"]).groupBy("id").agg(own)
    members = distinct.join(shared, "id").select("*", F.col("own.filter").alias("filters"), F.inline("own")).drop("own")
    members = members.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.withColumns({"one": F.least("part", "other"), "two": F.greatest("part", "other")}).drop("parts", "other")
    keys = ["kind", "filter", "one", "two"]
    found = members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(min_cosine), _FOUND).checkpoint()

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "hook").distinct(), "id", "hook")
    copies = distinct.select("kind", "embedding", "id", (F.col("weight") - 1).alias("copies"))
    known = copies.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    known = known.select("kind", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies")).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    sound_rows = rows.where("sound").select("vec_id", kind, "embedding").join(known, ["kind", "embedding"])
    alone = rows.where("NOT sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = sound_rows.select("vec_id", "n_links", "component_id").unionByName(alone)
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among the folder's embeddings."""
    return link_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
