"""Packing tokenized documents into training sequences of a fixed length.

Only the number of pieces of each length decides which lengths share a sequence, so the
plan is made from a table of at most one row per length. It takes the longest piece left,
looks for one, two or three lengths that fill the gap exactly and are still available, and
uses that combination as often as the counts allow. A gap without such a complement gets
the longest piece that fits, and the search goes on with what remains of it. Pieces are then
numbered within their length and find their places by that number.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flakewatch.llm.text_hashing import text_bytes, word_hashes, word_spans
from flakewatch.session import checkpoint_dir

SEQUENCE_LENGTH = 4096
END_ID = 1

# Words whose ids a worker process remembers between batches and tasks.
_REMEMBERED_WORDS = 1_000_000
# Words that the tokenizer encodes at a time; what it returns takes far more memory than the ids.
_WORDS_AT_ONCE = 4096
# Parts in which the pieces of one length are numbered.
_PARTS = 64
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Encodes texts word by word, each distinct word once.

    It suits tokenizers whose tokens never hold white space: then a text's ids are the ids of its
    words in a row. Words are runs of bytes other than ASCII white space. Letter case counts, since
    special tokens keep theirs even where the tokenizer lower-cases all else.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, dtype=np.uint64)
        self.begins = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        sizes, flat = [np.zeros(0, dtype=np.int64)], [self.ids]
        for first in range(0, len(words), _WORDS_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words[first : first + _WORDS_AT_ONCE], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
            flat.append(np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes[-1].sum())))
        sizes = np.concatenate(sizes)
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        places = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, places, hashes)
        self.begins = np.insert(self.begins, places, begins)
        self.sizes = np.insert(self.sizes, places, sizes)
        self.ids = np.concatenate(flat)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (one more entry at the end)."""
        data, offsets = text_bytes(texts)
        starts, ends, firsts = word_spans(data, offsets)
        distinct, sample, which = np.unique(word_hashes(data, starts, ends, exact=True), return_index=True, return_inverse=True)
        if len(self.words) + len(distinct) > _REMEMBERED_WORDS:
            self._forget()
        known = np.isin(distinct, self.words, assume_unique=True)
        if not known.all():
            new = sample[~known]
            raw = data.tobytes()
            spans = zip(starts[new].tolist(), ends[new].tolist(), strict=True)
            self._learn(distinct[~known], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
        places = np.searchsorted(self.words, distinct)[which]
        sizes = self.sizes[places]
        after = np.cumsum(sizes)
        total = int(after[-1]) if len(after) else 0
        steps = np.repeat(self.begins[places] - (after - sizes), sizes)
        steps += np.arange(total)
        return self.ids[steps], np.concatenate([[0], after])[firsts]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every document's ids, ended by ``END_ID`` and cut into pieces of at most ``length`` ids.

    Columns: doc_id, piece (from 0), start (ids before it), length, ids_crc32 (of little-endian
    unsigned 32-bit ids). A null text is an empty one and has one piece, the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                ids, begins = tokenizer.encode(part.column(1))
                rows = []
                for doc_id, begin, end in zip(part.column(0).to_pylist(), begins[:-1].tolist(), begins[1:].tolist(), strict=True):
                    own = np.append(ids[begin:end], np.uint32(END_ID)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), length)):
                        taken = own[start : start + length]
                        rows.append((doc_id, piece, start, len(taken), zlib.crc32(taken.tobytes())))
                columns = zip(*rows, strict=True)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES)


def exact_complement(gap: int, available: np.ndarray) -> tuple[int, ...]:
    """One, two or three available lengths that add up to ``gap``, the longest possible first; else none.

    ``available`` holds the number of pieces of each length. A length is used at most as often as it is there.
    """
    if gap <= 0:
        return ()
    if available[gap]:
        return (gap,)

    def pair(total: int, at_most: int, taken: int) -> tuple[int, ...]:
        """Two lengths of the given sum, the longer at most ``at_most``; one piece of length ``taken`` is gone."""
        longer = np.arange(min(total - 1, at_most), (total - 1) // 2, -1)
        fits = (available[longer] > 0) & (available[total - longer] > 0)
        for one in longer[fits].tolist():
            two = total - one
            if available[one] >= 1 + (one == two) + (one == taken) and available[two] >= 1 + (one == two) + (two == taken):
                return (one, two)
        return ()

    if found := pair(gap, gap, 0):
        return found
    for one in (np.flatnonzero(available[: gap - 1])[::-1]).tolist():
        if 3 * one < gap:
            break
        if found := pair(gap - one, one, one):
            return (one, *found)
    return ()


def packing_plan(counts: np.ndarray, length: int = SEQUENCE_LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths that share a sequence, and how many sequences each fills.

    ``counts[n]`` is the number of pieces of length ``n``; every piece is used once.
    """
    left = counts.copy()
    plan = []
    longest = length
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return plan
        members, rest = [longest], left.copy()
        rest[longest] -= 1
        gap = length - longest
        while gap:
            if found := exact_complement(gap, rest):
                members += found
                break
            fitting = np.flatnonzero(rest[: gap + 1])
            if not len(fitting):
                break
            members.append(int(fitting[-1]))
            rest[members[-1]] -= 1
            gap -= members[-1]
        kinds, needs = np.unique(members, return_counts=True)
        times = int((left[kinds] // needs).min())
        left[kinds] -= needs * times
        plan.append((tuple(members), times))


def _places(plan: list[tuple[tuple[int, ...], int]], length: int) -> tuple[np.ndarray, ...]:
    """For each length, runs of piece numbers with their first sequence and their offset in it."""
    used = np.zeros(length + 1, dtype=np.int64)
    rows, sequence = [], 0
    for members, times in plan:
        offset = 0
        for member in members:
            rows.append((member, int(used[member]), sequence, offset))
            used[member] += times
            offset += member
        sequence += times
    rows.sort()
    return tuple(np.array(c, dtype=np.int64) for c in zip(*rows, strict=True)) if rows else (np.zeros(0, np.int64),) * 4


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with the sequence that each goes to and its offset there: ``sequence_id``, ``offset``.

    Needs the columns of :func:`token_pieces`. ``pieces`` must not change when it is read again.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_PARTS)).cast("int")
    pieces = pieces.withColumn("part", part)
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).toArrow().sort_by([("length", "ascending"), ("part", "ascending")])
    lengths, parts, n = (sizes[c].to_numpy().astype(np.int64) for c in ("length", "part", "n"))
    counts = np.bincount(lengths, n, minlength=length + 1).astype(np.int64)
    before = np.zeros((length + 1, _PARTS), dtype=np.int64)
    before[lengths, parts] = n
    before = np.cumsum(before, axis=1) - before
    members, firsts, sequences, offsets = _places(packing_plan(counts, length), length)
    shared = spark.sparkContext.broadcast((before, members, firsts, sequences, offsets))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, members, firsts, sequences, offsets = shared.value
        most = np.int64(1) << 40
        keys = members * most + firsts
        for batch in batches:
            own, part, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "part", "number"))
            number = before[own, part] + number - 1
            run = np.searchsorted(keys, own * most + number, side="right") - 1
            columns = [batch.column(i) for i in range(5)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequences[run] + number - firsts[run]), pa.array(offsets[run])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = pieces.withColumn("number", F.row_number().over(order).cast("long"))
    columns = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "part", "number")
    return columns.mapInArrow(place, f"{_PIECES}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``; other columns are ignored) and pack them into sequences.

    One row per piece: the columns of :func:`token_pieces`, ``sequence_id`` and ``offset``. Pieces lie
    in their sequence without gaps. Repeated rows and rows without id are packed like any other.
    """
    checkpoint_dir(documents.sparkSession)
    return pack_pieces(token_pieces(documents, tokenizer_path, length).checkpoint(), length)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The folder's documents, packed into sequences of ``SEQUENCE_LENGTH`` ids."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
