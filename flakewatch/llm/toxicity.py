"""Toxicity scores: a linear classifier on character n-grams.

A text's features are the distinct n-grams of three to five characters that it holds,
lower-cased, with any white space as one blank. Each feature is scaled by its naive Bayes
log-count ratio, how much likelier it is in toxic than in other texts, and a logistic
regression on the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAM_SIZES = (3, 4, 5)
# Labelled documents that the classifier learns from, at most; those with the smallest hashes of their ids.
TRAINING_DOCUMENTS = 20_000
# Features kept, at most, and the chi-square statistic each must reach against the label.
FEATURES = 512
MIN_CHI_SQUARE = 12.0

_BUCKET_BITS = 22
_CHARACTERS_AT_ONCE = 1 << 18
_ROWS_AT_ONCE = 500
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1], dtype=np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """Buckets of the chosen n-grams in ascending order, the weight of each, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def _pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of consecutive texts as characters: first row, characters, and the row of each character.

    A very long text is a run of its own.
    """
    rows, size, first = [], 0, 0
    slices = (texts.slice(start, _ROWS_AT_ONCE).to_pylist() for start in range(0, len(texts), _ROWS_AT_ONCE))
    for row, value in enumerate(chain.from_iterable(slices)):
        text = " ".join(["", *(value or "").lower().split(), ""])
        rows.append(text)
        size += len(text)
        if size >= _CHARACTERS_AT_ONCE or row == len(texts) - 1:
            characters = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            yield first, characters, np.repeat(np.arange(len(rows)), [len(x) for x in rows])
            rows, size, first = [], 0, row + 1


def _buckets(characters: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each character."""
    count = max(0, len(characters) - size + 1)
    mixed = np.full(count, size * 0x3C6EF372 & 0xFFFFFFFF, dtype=np.uint32)
    for place in range(size):
        mixed ^= characters[place : place + count] * _FACTORS[place]
        mixed *= np.uint32(0x2C1B3C6D)
        mixed ^= mixed >> np.uint32(15)
    return mixed >> np.uint32(32 - _BUCKET_BITS)


def _held(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct (row, bucket) pairs of the texts, of wanted buckets only if such a mask is given."""
    for first, characters, rows in _pieces(texts):
        found = []
        for size in NGRAM_SIZES:
            buckets = _buckets(characters, size)
            inside = rows[: len(buckets)] == rows[size - 1 :]
            places = np.flatnonzero(inside if wanted is None else wanted[buckets] & inside)
            found.append((rows[places] << _BUCKET_BITS) | buckets[places])
        pairs = np.concatenate(found)
        pairs.sort()
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        yield first + (pairs >> _BUCKET_BITS), pairs & ((1 << _BUCKET_BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of this task hold each n-gram."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), dtype=np.int32)
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for rows, buckets in _held(batch.column(0)):
            for label in (0, 1):
                np.add.at(counts[label], buckets[toxic[rows] == label], 1)
    some = np.flatnonzero(counts[0] | counts[1])
    yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(c[some].astype(np.int64)) for c in counts)], names=["bucket", "other", "toxic"])


def _chosen(buckets: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The chosen n-grams that each labelled text holds."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << _BUCKET_BITS, dtype=bool)
        wanted[buckets] = True
        for batch in batches:
            held: list[list[int]] = [[] for _ in range(batch.num_rows)]
            for rows, found in _held(batch.column(0), wanted):
                for row, bucket in zip(rows.tolist(), np.searchsorted(buckets, found).tolist(), strict=True):
                    held[row].append(bucket)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(held, pa.list_(pa.int64()))], names=["toxic", "held"])

    return rows_of


def _logistic_regression(held: list[list[int]], toxic: np.ndarray, scale: np.ndarray, penalty: float = 1.0):
    """Weights of the scaled features and the intercept, by Newton steps on the penalised likelihood."""
    matrix = np.zeros((len(held), len(scale) + 1), dtype=np.float32)
    matrix[:, -1] = 1
    for row, features in enumerate(held):
        matrix[row, features] = scale[features]
    weights = np.zeros(matrix.shape[1])
    ridge = np.full(matrix.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        chance = 1 / (1 + np.exp(-np.clip(matrix @ weights, -30, 30)))
        slope = matrix.T @ (chance - toxic) + ridge * weights
        curve = (matrix * (chance * (1 - chance))[:, None].astype(np.float32)).T @ matrix
        step = np.linalg.solve(curve + np.diag(ridge), slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from labelled documents: ``documents`` (doc_id, text), ``labels`` (doc_id, toxic 0 or 1).

    At most ``limit`` labelled documents are used. Labels without id or value are ignored; an id
    labelled twice is toxic if any of its labels says so. Without labelled documents of both kinds
    the model gives every text the same score, the smoothed share of toxic ones.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    sample = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = documents.select("doc_id", "text").join(sample, "doc_id").select("text", "toxic")
    counts = texts.mapInArrow(_count, "bucket long, other long, toxic long").groupBy("bucket").agg(F.sum("other"), F.sum("toxic"))
    others, toxics = texts.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    if not others or not toxics:
        share = (toxics + 0.5) / (others + toxics + 1)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    other, toxic = F.col("other"), F.col("toxic")
    rest_other, rest_toxic = F.lit(others) - other, F.lit(toxics) - toxic
    chi_square = (
        (others + toxics)
        * F.pow(toxic * rest_other - other * rest_toxic, F.lit(2.0))
        / ((toxic + other) * (rest_toxic + rest_other + 1e-9) * F.lit(float(others)) * F.lit(float(toxics)))
    )
    best = counts.toDF("bucket", "other", "toxic").withColumn("chi_square", chi_square).where(F.col("chi_square") >= MIN_CHI_SQUARE)
    table = best.orderBy(F.desc("chi_square"), "bucket").limit(FEATURES).toArrow().sort_by("bucket")
    buckets = table["bucket"].to_numpy()
    ratios = np.log((table["toxic"].to_numpy() + 1) / (toxics + 2)) - np.log((table["other"].to_numpy() + 1) / (others + 2))
    rows = texts.mapInArrow(_chosen(buckets), "toxic long, held array<long>").toArrow()
    weights, intercept = _logistic_regression(rows["held"].to_pylist(), rows["toxic"].to_numpy(), ratios)
    return ToxicityModel(buckets, weights * ratios, intercept)


def _score(texts: pa.Array, model: ToxicityModel, wanted: np.ndarray) -> np.ndarray:
    sums = np.full(len(texts), model.intercept)
    for rows, buckets in _held(texts, wanted):
        weights = model.weights[np.searchsorted(model.buckets, buckets)]
        sums += np.bincount(rows, weights, minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(sums, -50, 50)))


def _wanted(model: ToxicityModel) -> np.ndarray:
    wanted = np.zeros(1 << _BUCKET_BITS, dtype=bool)
    wanted[model.buckets] = True
    return wanted


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every row; a null text scores as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _wanted(model)
        for batch in batches:
            scores = pa.array(_score(batch.column(1), model, wanted))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def keep_harmless(documents: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose ``text`` scores below ``limit``."""
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _wanted(model)
        for batch in batches:
            yield batch.filter(pa.array(_score(batch.column(place), model, wanted) < limit))

    return documents.mapInArrow(keep, documents.schema)


def held_out(fold: int) -> F.Column:
    """Whether a document belongs to the given one of five folds, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == fold, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of the folder's documents, learned from four fifths of its labels; the rest is held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_toxicity(documents, labels.where(~held_out(0)))
    scores = toxicity_scores(documents, model)
    return scores.select("doc_id", held_out(0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
