"""Near-duplicate documents: an exact similarity join on sets of five-word shingles.

The join is a sparse product of the document by shingle incidence matrix with its
transpose. Only a part of each row takes part: with a document's shingles put in one
order for all documents, rare ones first, two similar documents must share shingles
within the first quarter of both. The product is taken in blocks of shingle columns of
bounded size. Each block adds up the shared shingles of its pairs, so a pair leaves it as one
row, however many shingles it shares. A pair that cannot reach the similarity is discarded: by
sizes, by the count, and by short parity summaries of both sets. Full rows are compared for
what remains.

Large groups of copies would fill the product with pairs, so they are linked first:
equal sets are one row of the matrix, and every row is compared with two leaders of the
columns it shares, in a few rounds. The product then only counts pairs that are not connected yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flakewatch.operators.components import connected_components
from flakewatch.llm.text_hashing import mix, shingle_sets
from flakewatch.operators.ingest import size_checked_broadcast
from flakewatch.session import checkpoint_dir, scratch_path, small_batches

SIMILARITY_PERCENT = 75

# Shingles with a known frequency, at most; the order of all others is their hash.
COMMON_SHINGLES = 1 << 17
# Whole sets are sent to all executors up to this size, and joined with a shuffle beyond it.
BROADCAST_SET_BYTES = 12 << 20
# A shingle counts as possibly common from so many of the documents whose shingles are counted together.
_COMMON_TOGETHER = 3
_COUNTED_TOGETHER = 10_000
# Rows of one shingle that one task takes, about.
_ROWS_PER_SHINGLE = 2000

# Texts whose shingles are worked out at a time.
_TEXTS_AT_ONCE = 500

# Rounds in which documents are compared with leaders before all pairs that are still open are counted. More
# of them hardly find further links, and each reads the matrix again.
LEADER_ROUNDS = 1

_PROFILE = "doc_id long, n_shingles long, content long, parity array<long>, shingle long, frequency long"
_INCIDENCE = "shingle long, part int, content long, n_shingles int, common boolean"
_COUNTS = "a long, b long, low int, high int, n long"
_SETS = "content long, shingles binary"
_SHARE = "most / n_shingles"
# Words of 64 bits that sum up a set: each bit tells whether an odd number of its shingles fall on it.
_PARITY_WORDS = 16
# Rows of the matrix that one block of the product takes, about, and additions that it makes at a time.
_BLOCK_ROWS = 200_000
_ADDITIONS_AT_ONCE = 1 << 21


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64, copy=False).view(np.int64)


def _sets(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """The shingle sets of a few texts at a time, since working them out takes many times the memory of the sets."""
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        yield shingle_sets(texts.slice(start, _TEXTS_AT_ONCE))


def _contents(sets: list[np.ndarray]) -> np.ndarray:
    """One number per set, equal for equal sets."""
    sums = np.fromiter((int(s.sum(dtype=np.uint64)) for s in sets), dtype=np.uint64, count=len(sets))
    return _signed(mix(sums + np.fromiter(map(len, sets), dtype=np.uint64, count=len(sets))))


def _parities(sets: list[np.ndarray]) -> pa.Array:
    """Bits that differ between two sets, at most as many as shingles that only one of them holds."""
    bits = 64 * _PARITY_WORDS
    odd = np.zeros((len(sets), bits), dtype=np.uint8)
    for row, held in zip(odd, sets, strict=True):
        row[:] = np.bincount((held % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    offsets = np.arange(0, _PARITY_WORDS * len(sets) + 1, _PARITY_WORDS, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.packbits(odd, axis=1).reshape(-1).view(np.int64)))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, and one per shingle that several different documents of some thousand hold."""
    together: dict[int, np.ndarray] = {}
    seen = 0
    for batch in batches:
        sets = [held for some in _sets(batch.column(1)) for held in some]
        sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
        contents = _contents(sets)
        size = len(sets)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.array(contents), _parities(sets), pa.nulls(size, pa.int64()), pa.nulls(size, pa.int64())],
            names=["doc_id", "n_shingles", "content", "parity", "shingle", "frequency"],
        )
        together.update(zip(contents.tolist(), sets, strict=True))
        seen += size
        if seen >= _COUNTED_TOGETHER:
            yield _shared_often(together)
            together, seen = {}, 0
    yield _shared_often(together)


def _shared_often(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
    held = np.concatenate([np.zeros(0, np.uint64), *sets.values()])
    held.sort()
    often = held[_COMMON_TOGETHER - 1 :]
    common = np.unique(often[often == held[: len(often)]])
    firsts = np.searchsorted(held, common)
    counts = np.searchsorted(held, common, side="right") - firsts
    none = pa.nulls(len(firsts), pa.int64())
    return pa.RecordBatch.from_arrays(
        [none, none, none, pa.nulls(len(firsts), pa.list_(pa.int64())), pa.array(_signed(common)), pa.array(counts.astype(np.int64))],
        names=["doc_id", "n_shingles", "content", "parity", "shingle", "frequency"],
    )


def prefix_size(size: int, percent: int) -> int:
    """How many of ``size`` ordered shingles must hold one that a similar document shares."""
    return size - -(-percent * size // 100) + 1


def _incidence(common, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The part of each document's matrix row that takes part in the product."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, frequencies = common.value
        done: set[int] = set()
        for sets in (some for batch in batches for some in _sets(batch.column(0))):
            contents = _contents(sets)
            taken, parts, owners, sizes, marks = [], [], [], [], []
            for held, content in zip(sets, contents.tolist(), strict=True):
                if not len(held) or content in done:
                    continue
                done.add(content)
                size = prefix_size(len(held), percent)
                found = np.minimum(np.searchsorted(known, held), len(known) - 1)
                frequency = np.where(known[found] == held, frequencies[found], 0)
                order = np.argsort(frequency, kind="stable")[:size]
                frequency = frequency[order]
                taken.append(held[order])
                parts.append(content % (frequency // _ROWS_PER_SHINGLE + 1))
                owners.append(np.full(size, content))
                sizes.append(np.full(size, len(held), dtype=np.int32))
                marks.append(frequency > 0)
            if taken:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(_signed(np.concatenate(taken))),
                        pa.array(np.concatenate(parts).astype(np.int32)),
                        pa.array(np.concatenate(owners)),
                        pa.array(np.concatenate(sizes)),
                        pa.array(np.concatenate(marks)),
                    ],
                    names=["shingle", "part", "content", "n_shingles", "common"],
                )

    return rows


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sets in _sets(batch.column(0)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(_contents(sets)), pa.array([s.tobytes() for s in sets], pa.binary())], names=["content", "shingles"]
            )


def _similar(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                one, two = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
                both = np.concatenate([one, two])
                both.sort(kind="stable")  # two sorted runs
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return rows


def _within_reach(pairs: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sizes and parity summaries allow the similarity, so that few whole sets are joined."""
    for name in ("a", "b"):
        pairs = pairs.join(parities.select(F.col("content").alias(name), F.struct("n_shingles", "parity").alias(f"{name}_set")), name)
    differing = F.expr("aggregate(zip_with(a_set.parity, b_set.parity, (x, y) -> bit_count(x ^ y)), 0, (x, y) -> x + y)")
    sizes = F.col("a_set.n_shingles") + F.col("b_set.n_shingles")
    possible = F.least(F.floor((sizes - differing) / 2), "a_set.n_shingles", "b_set.n_shingles")
    return pairs.where((100 + percent) * possible >= percent * sizes).select("a", "b")


def _similar_pairs(pairs: DataFrame, documents: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of contents whose whole sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct()
    known = profiles.join(wanted, "content").groupBy("content").agg(F.min("doc_id").alias("holder"), F.max("n_shingles").alias("size"))
    size = 8 * (known.agg(F.sum("size")).first()[0] or 0)
    holders = size_checked_broadcast(known.select("holder").distinct())
    texts = documents.join(holders, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi").select("text")
    sets = texts.mapInArrow(_set_rows, _SETS)
    if size <= BROADCAST_SET_BYTES:
        sets = sets.join(wanted, "content", "left_semi").dropDuplicates(["content"])
    left, right = (sets.select(F.col("content").alias(n), F.col("shingles").alias(f"{n}_set")) for n in ("a", "b"))
    if size <= BROADCAST_SET_BYTES:
        left, right = F.broadcast(left), F.broadcast(right)
    full = pairs.join(left, "a").join(right, "b")
    return full.select("a", "b", "a_set", "b_set").mapInArrow(_similar(percent), "a long, b long")


def _open_rows(incidence: DataFrame, components: DataFrame | None) -> DataFrame:
    """Rows of shingles that unconnected documents share, with each row's component and the shingle's largest one.

    Of equally large components the one of the document that can share most of its shingles counts as largest.
    """
    if components is None:
        rows = incidence.withColumn("component", F.col("content"))
    else:
        named = components.withColumnRenamed("node", "content")
        rows = incidence.join(named, "content", "left").withColumn("component", F.coalesce("component", "content"))
    counts = rows.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"), F.max(F.expr(_SHARE)).alias("share"))
    largest = F.max(F.struct("n", "share", "component")).getField("component")
    main = counts.groupBy("shingle").agg(largest.alias("main"), F.count(F.lit(1)).alias("components"))
    return rows.join(main.where("components > 1").drop("components"), "shingle")


def _leader_pairs(rows: DataFrame, number: int) -> DataFrame:
    """Each unconnected content with up to two leaders of the shingles it shares, those that it meets most often.

    A shingle's leaders come from its largest component: the document that can share most of its shingles,
    since edited copies are closest to the text they were made from, and another one for each ``number``.
    """
    leaders = rows.where("component = main").groupBy("shingle").agg(
        F.max_by("content", F.struct(F.expr(_SHARE), F.xxhash64(F.lit(number), "content"))).alias("one"),
        F.min_by("content", F.xxhash64(F.lit(number), "content")).alias("two"),
    )
    met = rows.where("component <> main").join(leaders, "shingle").select(
        F.col("content").alias("a"), "n_shingles", F.explode(F.array_distinct(F.array("one", "two"))).alias("b")
    )
    often = met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("times"), F.max("n_shingles").alias("size"))
    first = Window.partitionBy("a").orderBy(F.desc("times"), "b")
    often = often.where("50 * times >= size").withColumn("place", F.row_number().over(first))
    return often.where("place <= 2").select("a", "b")


def _blocks(rows: DataFrame) -> DataFrame:
    """``rows`` dealt into blocks ``block``, ``one``, ``two`` of the product, each of a bounded size.

    A shingle's largest component decides its block, so that pairs within one group of copies meet in few blocks.
    Where one component has too many rows, they are split both ways: those of part ``one`` meet those of part ``two``.
    """
    sizes = rows.groupBy("main").agg(F.count(F.lit(1)).alias("n"))
    blocks = (sizes.agg(F.sum("n")).first()[0] or 0) // _BLOCK_ROWS + 1
    large = size_checked_broadcast(sizes.where(F.col("n") > _BLOCK_ROWS).select("main", F.ceil(F.col("n") / _BLOCK_ROWS).cast("int").alias("parts")))
    rows = rows.join(large, "main", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    block = F.when(F.col("parts") > 1, F.col("main")).otherwise(F.pmod(F.xxhash64("main"), F.lit(blocks)))
    inside = F.col("component") == F.col("main")
    rows = rows.withColumns({"block": block, "part": F.pmod(F.xxhash64("content"), "parts").cast("int"), "inside": inside})
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    ahead = F.transform(others, lambda k: F.struct(F.col("part").alias("one"), k.alias("two")))
    back = F.transform(others, lambda k: F.struct(k.alias("one"), F.col("part").alias("two")))
    return rows.select("block", "part", "shingle", "content", "inside", F.inline(F.when(inside, back).otherwise(F.array_union(ahead, back))))


def _possible_pairs(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Numbers of shared shingles within one block, for pairs of unconnected documents that can be similar."""

    def count(cells: pa.Table, documents: pa.Table) -> pa.Table:
        documents = documents.sort_by("content")
        contents, component, size, total = (documents[c].to_numpy().astype(np.int64) for c in ("content", "component", "n_shingles", "open"))
        parity = documents["parity"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, _PARITY_WORDS)
        shingles, names = cells["shingle"].to_numpy(), np.searchsorted(contents, cells["content"].to_numpy())
        inside, part = cells["inside"].to_numpy(zero_copy_only=False), cells["part"].to_numpy()
        one, two = (cells[c].to_numpy() for c in ("one", "two"))
        elsewhere = total - np.bincount(names, minlength=len(contents))  # shingles that a document can share in other blocks
        order = np.argsort(shingles, kind="stable")
        order = order[part[order] == two[order]]
        held = shingles[order]
        outside = np.flatnonzero(~inside & (part == one))
        outside = outside[np.argsort(names[outside], kind="stable")]  # a document's shingles in a row, so its counts add up
        begins = np.searchsorted(held, shingles[outside], side="left")
        numbers = np.searchsorted(held, shingles[outside], side="right") - begins
        after = np.cumsum(numbers)
        found = [(np.zeros(0, np.int64),) * 5]
        first = 0
        while first < len(outside):
            last = max(first + 1, int(np.searchsorted(after, after[first] - numbers[first] + _ADDITIONS_AT_ONCE)))
            times = numbers[first:last]
            steps = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
            other = order[np.repeat(begins[first:last], times) + steps]
            a, b = np.repeat(names[outside[first:last]], times), names[other]
            keep = (component[a] != component[b]) & (inside[other] | (a < b))
            keep &= 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
            pairs, shared = np.unique(np.minimum(a[keep], b[keep]) * len(contents) + np.maximum(a[keep], b[keep]), return_counts=True)
            a, b = np.divmod(pairs, len(contents))
            low, high = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
            differing = np.zeros(len(pairs), dtype=np.int64)
            for word in range(_PARITY_WORDS):
                differing += np.bitwise_count(parity[a, word] ^ parity[b, word])
            possible = (low + high - differing) // 2
            if last - first == len(outside):  # nothing more is added in this block, so the count bounds the pair as well
                possible = np.minimum(possible, shared + np.minimum(elsewhere[a], elsewhere[b]) + -(-percent * high // 100) - 1)
            keep = (100 + percent) * possible >= percent * (low + high)
            found.append(tuple(c[keep] for c in (contents[a], contents[b], low, high, shared)))
            first = last
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
        return pa.table([pa.array(np.concatenate(c)).cast(t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=["a", "b", "low", "high", "n"])

    return count


def _open_pairs(rows: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """Pairs not connected yet whose shared shingles can still add up to the wanted similarity."""
    keys = ["block", "one", "two"]
    cells = _blocks(rows).checkpoint()
    known = rows.groupBy("content").agg(F.max("component").alias("component"), F.max("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("open"))
    occurring = cells.select(*(F.col(c).alias(c) for c in (*keys, "content"))).distinct()
    documents = occurring.join(known.join(parities.select("content", "parity"), "content"), "content")
    counts = cells.groupBy(*keys).cogroup(documents.groupBy(*keys)).applyInArrow(_possible_pairs(percent), _COUNTS)
    # What lies behind the compared part of the larger document can add its whole length at most.
    needed = F.ceil(percent * (F.col("low") + F.col("high")) / (100 + percent))
    behind = F.ceil(percent * F.col("high") / 100) - 1
    return counts.groupBy("a", "b", "low", "high").agg(F.sum("n").alias("n")).where(F.col("n") + behind >= needed).select("a", "b")


def near_duplicate_components(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Each document's group of near duplicates: ``doc_id``, ``n_shingles``, ``component_id``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Two documents link
    when ``100 * shared shingles >= percent * all shingles of both``. ``component_id`` is the
    smallest ``doc_id`` reachable by links, the document itself included. Documents without
    words link with nothing. Every input row gives one output row: a null text has no words,
    rows that repeat an id keep their own sets, and a row without id takes part in links but
    never names a component (it is null if no member has an id).
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    small_batches(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = documents.mapInArrow(_profiles, _PROFILE).checkpoint()
    profiles = found.where("frequency IS NULL").select("doc_id", "n_shingles", "content")
    common = _common_shingles(spark, found.where("frequency IS NOT NULL"))

    rows = documents.select("text").mapInArrow(_incidence(common, percent), _INCIDENCE)
    column = Window.partitionBy("shingle", "part")
    rows = rows.withColumn("shared", F.min("content").over(column) != F.max("content").over(column))
    rows = rows.where("shared OR common").select("shingle", "part", "content", "n_shingles").distinct()
    # Shingles of the compared part that no other document holds have no row here and cannot be shared.
    most = F.ceil(percent * F.col("n_shingles") / 100) - 1 + F.count(F.lit(1)).over(Window.partitionBy("content"))
    parities = found.where("n_shingles > 0").select("content", "parity", "n_shingles").dropDuplicates(["content"])
    incidence = rows.select("shingle", "content", "n_shingles", most.alias("most"))
    path = scratch_path(spark, "shingle-incidence")
    incidence.write.parquet(path)
    incidence = spark.read.parquet(path)

    links, components = None, None
    for number in range(LEADER_ROUNDS):
        pairs = _within_reach(_leader_pairs(_open_rows(incidence, components), number), parities, percent).checkpoint()
        near = _similar_pairs(pairs, documents, profiles, percent)
        links = (near if links is None else links.unionByName(near)).checkpoint()
        components = connected_components(links)
    more = _open_pairs(_open_rows(incidence, components), parities, percent).checkpoint()
    if not more.isEmpty():
        components = connected_components(links.unionByName(_similar_pairs(more, documents, profiles, percent)))

    grouped = profiles.join(components.withColumnRenamed("node", "content"), "content", "left").withColumn(
        "component", F.coalesce("component", "content")
    )
    names = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(names, "component", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "n_shingles", own.alias("component_id"))


def _common_shingles(spark: SparkSession, counts: DataFrame):
    """The most frequent shingles with their counts, sorted by hash; at most ``COMMON_SHINGLES`` of them."""
    most = counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency")).orderBy(F.desc("frequency"), "shingle")
    table = most.limit(COMMON_SHINGLES).toArrow()
    shingles = table["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    known = np.append(shingles[order], np.uint64(2**64 - 1))
    return spark.sparkContext.broadcast((known, np.append(table["frequency"].to_numpy()[order], 0).astype(np.int64)))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near duplicates among the folder's documents."""
    return near_duplicate_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_per_group(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents that remain when each group of near duplicates keeps its smallest ``doc_id``.

    Repeated rows of the kept id count as copies of it, so one of them remains. Rows without an
    id cannot be told apart from their copies and are kept.
    """
    groups = near_duplicate_components(documents, percent).where("doc_id IS NOT NULL")
    ids = groups.groupBy("doc_id").agg(F.bool_or(F.col("component_id") != F.col("doc_id")).alias("dropped"), F.count(F.lit(1)).alias("rows"))
    # Most documents stay as they are, so whole texts are only shuffled where an id repeats.
    special = size_checked_broadcast(ids.where("dropped OR rows > 1").select("doc_id", "dropped").checkpoint())
    once = documents.join(special, "doc_id", "left_anti")
    repeated = documents.join(special.where("NOT dropped"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).select(*documents.columns)
