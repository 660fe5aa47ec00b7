"""Language-model scores: a hashed maximum-entropy model with class-factored softmax.

A word's probability is that of its class given the words before it, times that of the word
within its class. The class comes from a softmax over hashed n-gram and skip features of the
preceding words, trained by gradient steps that tasks take on their own share of the corpus and
average in rounds. Within a class the softmax has one feature per word, whose best weights are
the logarithms of smoothed counts, so no gradient is needed there.

The vocabulary grows with the corpus and is never gathered: the most frequent words are
broadcast with their counts, and the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flakewatch.llm.text_hashing import mix, text_bytes, word_hashes, word_spans
from flakewatch.llm.toxicity import held_out
from flakewatch.session import checkpoint_dir

# Words that are broadcast with their counts, and the most frequent of them that are classes of their own.
FREQUENT_WORDS = 1 << 17
OWN_CLASSES = 32
# All other words share these classes by their last letters.
ENDING_CLASSES = 32
CLASSES = OWN_CLASSES + ENDING_CLASSES
# Weight rows of each feature, and passes that split the corpus between them.
FEATURE_ROWS = 1 << 11
ROUNDS = 3

_END = np.uint64(0x5851F42D4C957F2D)
_LETTERS = np.array([0, 0xFF0000, 0xFFFF00, 0xFFFFFF], dtype=np.uint32)
_FEATURES = 5
_TEXTS_AT_ONCE = 1000
_TOKENS_AT_ONCE = 1 << 13
# Tokens whose class scores are worked out at a time, so that they stay in the processor's cache.
_SCORES_AT_ONCE = 1 << 10
# Beyond it, scores are taken relative to the largest one, since ``exp`` would leave the range of single precision.
_LARGE_SCORE = 80
# Rows of one feature that are added up in a row; longer runs are summed up part by part.
_RUN_ROWS = 32
_PLACE_BITS = 22


@dataclass(frozen=True)
class Tokens:
    """Words of some texts with an end token after each text, as parallel arrays."""

    words: np.ndarray
    endings: np.ndarray
    ends: np.ndarray  # index after each text's end token


def read_tokens(texts: pa.Array) -> Tokens:
    data, offsets = text_bytes(texts)
    starts, finishes, firsts = word_spans(data, offsets)
    words = word_hashes(data, starts, finishes)
    # The last three letters as one number: four bytes are read at once, and those before the word are cleared.
    lower = np.zeros(len(data) + 4, dtype=np.uint8)
    np.add(data, (data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5), out=lower[4:])
    last_bytes = np.ndarray(len(data) + 1, dtype="<u4", buffer=lower, strides=(1,))
    ending = ((last_bytes[finishes] >> 8) & _LETTERS[np.minimum(finishes - starts, 3)]).astype(np.uint64)
    return Tokens(
        np.insert(words, firsts[1:], _END),
        np.insert(mix(ending + np.uint64(1)), firsts[1:], mix(np.array([_END]))[0]),
        firsts[1:] + np.arange(1, len(firsts)),
    )


def _ending_class(endings: np.ndarray) -> np.ndarray:
    return OWN_CLASSES + (endings % np.uint64(ENDING_CLASSES)).astype(np.int64)


class Frequent:
    """The most frequent words, found by their hashes; the first ones are classes of their own."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        self.words, self.counts = np.append(words, np.uint64(0)), np.append(counts, 0)
        self.places = np.full(1 << _PLACE_BITS, len(words), dtype=np.int32)
        self.places[(words[::-1] >> np.uint64(64 - _PLACE_BITS)).astype(np.int64)] = np.arange(len(words))[::-1]

    def find(self, words: np.ndarray) -> np.ndarray:
        """Each word's rank, or -1 for a word that has to be joined."""
        ranks = self.places[(words >> np.uint64(64 - _PLACE_BITS)).astype(np.int64)]
        return np.where(self.words[ranks] == words, ranks, -1)


def _classes(tokens: Tokens, ranks: np.ndarray) -> np.ndarray:
    return np.where((ranks >= 0) & (ranks < OWN_CLASSES), ranks, _ending_class(tokens.endings))


def _feature_row(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(40)) & np.uint64(FEATURE_ROWS - 1)).astype(np.int64)


def _features(tokens: Tokens) -> np.ndarray:
    """Weight rows of every token's features: the four words before it one by one, and the last two together."""
    size = len(tokens.words)
    starts = np.concatenate([[0], tokens.ends[:-1]])
    own, rows = _feature_row(tokens.endings), np.zeros((_FEATURES, size), dtype=np.int64)
    pair = np.zeros((2, size), dtype=np.uint64)
    for back in range(1, 5):
        # The first words of a text have fewer words before them.
        missing = (starts[:, None] + np.arange(back)).ravel()
        missing = missing[missing < np.repeat(tokens.ends, back)]
        rows[back - 1, back:] = own[:-back]
        rows[back - 1, missing] = 0
        if back <= 2:
            pair[back - 1, back:] = tokens.endings[:-back]
            pair[back - 1, missing] = back
    rows[4] = _feature_row(mix(pair[0] * np.uint64(31) + pair[1]))
    rows += np.arange(_FEATURES)[:, None] * FEATURE_ROWS
    return rows


def _scores(weights: np.ndarray, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """All classes' scores for a few tokens at a time, within the range of ``exp``; the last weight row is the bias."""
    taken = np.empty((_SCORES_AT_ONCE, weights.shape[1]), dtype=weights.dtype)
    for begin in range(0, rows.shape[1], _SCORES_AT_ONCE):
        part = slice(begin, min(begin + _SCORES_AT_ONCE, rows.shape[1]))
        scores = weights.take(rows[0, part], axis=0)
        for feature in rows[1:, part]:
            scores += weights.take(feature, axis=0, out=taken[: len(scores)], mode="clip")
        scores += weights[-1]
        if max(scores.max(), -scores.min()) > _LARGE_SCORE:
            scores -= scores.max(axis=1, keepdims=True)
        yield part, scores


def _log_chances(weights: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each token's class."""
    chances = np.empty(len(classes), dtype=np.float32)
    for part, scores in _scores(weights, rows):
        own = scores[np.arange(len(scores)), classes[part]]
        chances[part] = own - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], dtype=scores.dtype))
    return chances


def _sums_by_key(values: np.ndarray, rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different ``keys`` and, for each, the sum of those ``rows`` of ``values`` that stand beside it; equal keys are in a row."""
    while True:
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        place = np.arange(len(keys)) - np.repeat(firsts, np.diff(firsts, append=len(keys)))
        begins = np.flatnonzero(place % _RUN_ROWS == 0)
        lengths = np.diff(begins, append=len(keys))
        order = np.argsort((_RUN_ROWS - lengths).astype(np.uint8), kind="stable")  # longest runs first
        begins, longer = begins[order], len(begins) - np.cumsum(np.bincount(lengths, minlength=_RUN_ROWS + 1))
        sums = values.take(rows[begins], axis=0)
        taken = np.empty_like(sums)
        for step in range(1, _RUN_ROWS):
            count = longer[step]
            sums[:count] += values.take(rows[begins[:count] + step], axis=0, out=taken[:count], mode="clip")
        keys = keys[begins]
        if len(begins) == len(firsts):
            return keys, sums
        values, rows = sums, np.argsort(keys, kind="stable")
        keys = keys[rows]


def _move(weights: np.ndarray, squares: np.ndarray, touched: np.ndarray, sums: np.ndarray, rate: float) -> None:
    total = squares[touched]
    total += sums**2
    squares[touched] = total
    total += 1
    sums *= rate
    sums /= np.sqrt(total, out=total)
    weights[touched] += sums


def _descend(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray, rate: float = 0.3) -> None:
    """One gradient step on the given tokens, with a step size of its own for each weight."""
    slope = np.empty((len(classes), weights.shape[1]), dtype=weights.dtype)
    for part, scores in _scores(weights, rows):
        np.exp(scores, out=scores)
        sums = scores @ np.ones(scores.shape[1], dtype=scores.dtype)
        np.divide(scores, -sums[:, None], out=slope[part])
    slope[np.arange(len(classes)), classes] += 1
    order = np.argsort(rows.reshape(-1).astype(np.uint16), kind="stable")
    touched, sums = _sums_by_key(slope, order % len(classes), rows.reshape(-1)[order])
    _move(weights, squares, touched, sums, rate)
    _move(weights, squares, np.array([len(weights) - 1]), slope.sum(axis=0, keepdims=True), rate)


def train_classes(documents: DataFrame, frequent, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the class model, learned from all texts of ``documents`` (``doc_id``, ``text``).

    Each round takes the documents of one hash class. Every task starts from the common weights, descends
    on its own texts, and the new weights are the average of the tasks' weights by number of tokens.
    """
    context = documents.sparkSession.sparkContext
    weights = np.zeros((_FEATURES * FEATURE_ROWS + 1, CLASSES), dtype=np.float32)
    for number in range(rounds):
        start = context.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, squares, seen = start.value.copy(), np.zeros_like(start.value), 0
            for batch in batches:
                for first in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                    tokens = read_tokens(batch.column(0).slice(first, _TEXTS_AT_ONCE))
                    rows, classes = _features(tokens), _classes(tokens, frequent.value.find(tokens.words))
                    for begin in range(0, len(classes), _TOKENS_AT_ONCE):
                        part = slice(begin, begin + _TOKENS_AT_ONCE)
                        _descend(own, squares, rows[:, part], classes[part])
                    seen += len(classes)
            if seen:
                change = ((own - start.value) * np.float32(seen)).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([change], pa.binary())], names=["seen", "change"])

        share = documents.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == number).select("text")
        changes = share.mapInArrow(learn, "seen long, change binary").rdd.map(lambda r: (r[0], np.frombuffer(r[1], dtype=np.float32)))
        seen, change = changes.treeAggregate((0, np.float32(0)), _add, _add)
        if seen:
            weights = weights + (change / np.float32(seen)).reshape(weights.shape)
    return weights


def _add(one: tuple, two: tuple) -> tuple:
    return one[0] + two[0], one[1] + two[1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = read_tokens(batch.column(0))
        order = np.argsort(tokens.words)
        words = tokens.words[order]
        firsts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])) if len(words) else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(words[firsts].view(np.int64)),
                pa.array(_ending_class(tokens.endings[order[firsts]]).astype(np.int32)),
                pa.array(np.diff(firsts, append=len(words))),
            ],
            names=["word", "class", "n"],
        )


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts under a model of the ``training`` texts.

    Both have ``doc_id`` and ``text``; null texts are empty ones and consist of the end token. Returns per
    row doc_id, n_tokens, n_known (tokens that occur in training), train_tokens, base_score (independent
    words with counts smoothed by one half) and score. Unseen words count as one word of their class.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    counted = training.select("text").mapInArrow(_count_words, "word long, class int, n long")
    counts = counted.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")).checkpoint()
    most = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    known = most["word"].to_numpy().astype(np.int64).view(np.uint64), most["n"].to_numpy().astype(np.int64)
    frequent = spark.sparkContext.broadcast(Frequent(*known))

    # Smoothed size of each class: its tokens, and one half for each of its words and for all unseen ones.
    sizes = np.full(CLASSES, 0.5)
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        sizes[row["class"]] += row["n"] + 0.5 * row["words"]
    total = float(sizes.sum() - 0.5 * CLASSES)
    for rank, (n, ending) in enumerate(zip(known[1][:OWN_CLASSES].tolist(), most["class"].to_pylist(), strict=False)):
        sizes[ending] -= n + 0.5
        sizes[rank] = n + 0.5
    train_tokens = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    weights = spark.sparkContext.broadcast(train_classes(training, frequent))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, spread = np.log10(frequent.value.counts + 0.5), np.log10(sizes)
        for batch in batches:
            for first in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(first, _TEXTS_AT_ONCE)
                tokens = read_tokens(part.column(1))
                ranks = frequent.value.find(tokens.words)
                rows, classes = _features(tokens), _classes(tokens, ranks)
                chances = _log_chances(weights.value, rows, classes) / np.log(10) - spread[classes]
                starts = np.concatenate([[0], tokens.ends[:-1]])
                joined = ranks < 0
                words = tokens.words[joined].view(np.int64)
                cuts = np.concatenate([[0], np.cumsum(np.add.reduceat(joined.astype(np.int64), starts))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(tokens.ends - starts),
                        pa.array(np.add.reduceat((~joined).astype(np.int64), starts)),
                        pa.array(np.add.reduceat(np.where(joined, 0.0, logs[ranks]), starts)),
                        pa.array(np.add.reduceat(chances, starts)),
                        pa.ListArray.from_arrays(pa.array(cuts), pa.array(words)),
                    ],
                    names=["doc_id", "n_tokens", "found", "logs", "chances", "rare"],
                )

    schema = "doc_id long, n_tokens long, found long, logs double, chances double, rare array<long>"
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = texts.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("n").alias("rare_found"))
    whole = scored.drop("rare").join(rare, "row", "left").fillna(0, ["rare_logs", "rare_found"])
    logs = F.col("logs") + F.col("rare_logs")
    return whole.select(
        "doc_id",
        "n_tokens",
        (F.col("found") + F.col("rare_found")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.lit(float(np.log10(total + 0.5)))).alias("base_score"),
        (logs + F.col("chances")).alias("score"),
    )


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of the folder's documents, learned from four fifths of them; the rest is held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scores = score_texts(documents, documents.where(~held_out(1)))
    return scores.select("doc_id", held_out(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
