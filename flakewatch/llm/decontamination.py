"""Removing benchmark passages from documents with a suffix automaton of the test items.

The automaton accepts every run of words of every item. A document's words are streamed through
it; at each word it knows the longest run ending there that some item holds. A run of
``WINDOW_WORDS`` words or more is a copied passage, as is a shorter item that occurs whole.

Words are runs of letters and digits of any script, with A-Z lower-cased. The items are a curated
set, but their size is measured all the same: each automaton takes a bounded number of
words, and larger sets are looked for in several passes over the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flakewatch.llm.text_hashing import text_bytes, word_hashes, word_spans
from flakewatch.session import checkpoint_dir

WINDOW_WORDS = 10
# A document of which more than this share is copied goes as a whole.
COVERAGE_LIMIT = 0.5

# Words of test items in one automaton, about.
WORDS_PER_AUTOMATON = 100_000
# Longer items are cut into pieces that overlap by a window less one word.
_PIECE_WORDS = 20_000

_FOUND = "bits binary, items array<string>, n_words long, n_hit long, cleaned string"


def _normal_bytes() -> np.ndarray:
    """What each byte becomes: letters and digits of any script stay (A-Z in lower case), all else is a space."""
    table = np.full(256, ord(" "), dtype=np.uint8)
    for first, last in (("0", "9"), ("a", "z")):
        table[ord(first) : ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[128:] = np.arange(128, 256)
    return table


_NORMAL = _normal_bytes()


def normal_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of consecutive texts, each text's first word (one more entry at the end), and every word's start and end."""
    data = _NORMAL[data]
    starts, ends, firsts = word_spans(data, offsets)
    return word_hashes(data, starts, ends).view(np.int64), firsts, starts, ends


class SuffixAutomaton:
    """All runs of words of a set of items, and which items hold each window.

    States are numbered from 0 (the empty run). ``longest`` is the length of a state's longest run,
    ``shorter`` the state of its longest suffix that other places share, and ``next`` leads from a
    state and a word to the next state.
    """

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int):
        self.window = window
        self.words = np.unique(np.concatenate([np.zeros(0, np.int64), *(w for _, w in items)]))
        self.longest, self.shorter = [0], [-1]
        self.next: list[dict[int, int]] = [{}]
        coded = [(name, np.searchsorted(self.words, words).tolist()) for name, words in items if len(words)]
        for _, codes in coded:
            state = 0
            for code in codes:
                state = self._extend(state, code)
        self._full = self._window_states()
        # Windows of fewer words than ``window`` are whole items; ``held`` names a window by state and length.
        self.held: dict[tuple[int, int], set[str | None]] = {}
        short: dict[int, set[int]] = {}
        for name, codes in coded:
            size = min(window, len(codes))
            for state, length in self.walk(codes):
                if length >= size:
                    at = self._full[state] if size == window else state
                    self.held.setdefault((at, size), set()).add(name)
                    if size < window:
                        short.setdefault(at, set()).add(size)
        self._short = {state: sorted(sizes) for state, sizes in short.items()}
        self._next_short = self._nearest_short()
        self.least = min((length for _, length in self.held), default=window)
        pairs = [np.array(codes[:-1], np.int64) * len(self.words) + codes[1:] for _, codes in coded]
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]))

    def _extend(self, last: int, code: int) -> int:
        """Append a word to the run of state ``last``; the state of the longer run."""
        known = self.next[last].get(code)
        if known is not None and self.longest[known] == self.longest[last] + 1:
            return known
        if known is None:
            added = self._add(self.longest[last] + 1, {})
        before = last
        while before >= 0 and code not in self.next[before]:
            self.next[before][code] = added
            before = self.shorter[before]
        if before < 0:
            self.shorter[added] = 0
            return added
        target = self.next[before][code]
        if self.longest[target] > self.longest[before] + 1:
            target = self._split(before, code, target)
        if known is not None:
            return target
        self.shorter[added] = target
        return added

    def _add(self, longest: int, after: dict[int, int]) -> int:
        self.longest.append(longest)
        self.shorter.append(0)
        self.next.append(after)
        return len(self.longest) - 1

    def _split(self, before: int, code: int, target: int) -> int:
        """Give the shorter runs of ``target``, those up to ``before`` and the word, a state of their own."""
        own = self._add(self.longest[before] + 1, dict(self.next[target]))
        self.shorter[own] = self.shorter[target]
        self.shorter[target] = own
        while before >= 0 and self.next[before].get(code) == target:
            self.next[before][code] = own
            before = self.shorter[before]
        return own

    def _by_length(self) -> list[int]:
        return sorted(range(1, len(self.longest)), key=self.longest.__getitem__)

    def _window_states(self) -> list[int]:
        """For each state, that of the last ``window`` words of its runs (of whole runs where they are shorter)."""
        full = list(range(len(self.longest)))
        for state in self._by_length():
            if self.longest[self.shorter[state]] >= self.window:
                full[state] = full[self.shorter[state]]
        return full

    def _nearest_short(self) -> list[int]:
        """For each state, the closest one at or behind it whose runs are whole short items; 0 if there is none."""
        nearest = [0] * len(self.longest)
        for state in self._by_length():
            nearest[state] = state if state in self._short else nearest[self.shorter[state]]
        return nearest

    def walk(self, codes: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and the length of the longest run ending there that an item holds."""
        state = length = 0
        for code in codes:
            while state and code not in self.next[state]:
                state = self.shorter[state]
                length = self.longest[state]
            after = self.next[state].get(code)
            if after is None:
                state = length = 0
            else:
                state, length = after, length + 1
            yield state, length

    def windows(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """The windows that end where a run of this state and length ends, as state and number of words."""
        if length >= self.window:
            yield self._full[state], self.window
        state = self._next_short[state]
        while state:
            for size in self._short[state]:
                if size <= length:
                    yield state, size
            state = self._next_short[self.shorter[state]]

    def scan(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, dict[int, set[str | None]]]:
        """Which words of consecutive texts lie in copied passages, and the items found in each text.

        Two neighbouring words that are nowhere neighbours in an item end every run, so only
        stretches without such a pair are streamed.
        """
        hits = np.zeros(len(words), dtype=bool)
        found: dict[int, set[str | None]] = {}
        if not len(self.words) or not len(words):
            return hits, found
        codes = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[codes] == words
        joined = np.zeros(len(words), dtype=bool)  # the word continues the stretch of the word before
        both = np.flatnonzero(known[1:] & known[:-1]) + 1
        if len(self.pairs):
            keys = codes[both - 1] * len(self.words) + codes[both]
            places = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            joined[both[self.pairs[places] == keys]] = True
        joined[firsts[firsts < len(words)]] = False
        begins = np.flatnonzero(known & ~joined)
        ends = np.flatnonzero(known & ~np.append(joined[1:], False)) + 1
        long_enough = ends - begins >= self.least
        texts = np.searchsorted(firsts, begins[long_enough], side="right") - 1
        for text, begin, end in zip(texts.tolist(), begins[long_enough].tolist(), ends[long_enough].tolist(), strict=True):
            for place, (state, length) in enumerate(self.walk(codes[begin:end].tolist()), start=begin + 1):
                for window in self.windows(state, length) if length >= self.least else ():
                    if names := self.held.get(window):
                        hits[place - window[1] : place] = True
                        found.setdefault(text, set()).update(names)
        return hits, found


def _item_pieces(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, firsts, _, _ = normal_words(*text_bytes(batch.column(1)))
            names, pieces = [], []
            for name, first, last in zip(batch.column(0).to_pylist(), firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
                for start in range(first, max(last - window + 1, first + 1) if last > first else first, _PIECE_WORDS):
                    names.append(name)
                    pieces.append(words[start : min(start + _PIECE_WORDS + window - 1, last)])
            sizes = pa.array([len(p) for p in pieces], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), sizes, pa.array([p.tobytes() for p in pieces], pa.binary())], names=["item_id", "size", "words"]
            )

    return run


def automata(items: DataFrame, window: int = WINDOW_WORDS) -> Iterator[SuffixAutomaton]:
    """Automata that together hold all items, each of about ``WORDS_PER_AUTOMATON`` words."""
    columns = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    pieces = columns.mapInArrow(_item_pieces(window), "item_id string, size long, words binary").checkpoint()
    parts = -(-(pieces.agg(F.sum("size")).first()[0] or 0) // WORDS_PER_AUTOMATON) or 1
    for part in range(parts):
        own = pieces.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)) == part)
        yield SuffixAutomaton([(r.item_id, np.frombuffer(r.words, np.int64)) for r in own.select("item_id", "words").collect()], window)


def _without(data: np.ndarray, begin: int, end: int, starts: np.ndarray, ends: np.ndarray, hits: np.ndarray) -> str:
    """The text from ``begin`` to ``end`` without its runs of hit words, each from its first word to its last."""
    edges = np.diff(hits.astype(np.int8), prepend=0, append=0)
    kept = []
    for first, last in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True):
        kept.append(data[begin : starts[first]].tobytes())
        begin = ends[last - 1]
    return b"".join([*kept, data[begin:end].tobytes()]).decode()


def _search(shared, clean: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over documents: adds what this automaton finds to what earlier passes found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            words, firsts, starts, ends = normal_words(data, offsets)
            hits, found = shared.value.scan(words, firsts)
            names = ["bits", "items", "n_words", "n_hit", "cleaned"]
            columns: dict[str, list] = {name: [] for name in names}
            earlier = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            for text, (bits, items) in enumerate(earlier):
                first, last = int(firsts[text]), int(firsts[text + 1])
                own = hits[first:last]
                if bits:
                    own = own | np.unpackbits(np.frombuffer(bits, np.uint8), count=last - first).astype(bool)
                n_hit = int(np.count_nonzero(own))
                cleaned = None
                if clean and n_hit:
                    cleaned = _without(data, offsets[text], offsets[text + 1], starts[first:last], ends[first:last], own)
                row = (np.packbits(own).tobytes() if n_hit else None, sorted({*(items or ()), *found.get(text, ())} - {None}), last - first, n_hit, cleaned)
                for name, value in zip(names, row, strict=True):
                    columns[name].append(value)
            types = [pa.binary(), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.string()]
            added = [pa.array(columns[n], t) for n, t in zip(names, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *added], names=["row", "text", *names])

    return run


def _searched(documents: DataFrame, items: DataFrame, window: int, clean: bool) -> DataFrame:
    """Each document as a struct ``row``, its ``text`` and what all automata found in it."""
    spark = documents.sparkSession
    checkpoint_dir(spark)
    kept = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(documents.columns) if c != "text"]
    rows = documents.select(F.struct(*kept, F.lit(0).alias("none")).alias("row"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumns({"bits": F.lit(None).cast("binary"), "items": F.lit(None).cast("array<string>")})
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, {_FOUND}"
    for number, automaton in enumerate(automata(items, window)):
        if number:
            rows = rows.checkpoint()  # so that no task holds two automata
        shared = spark.sparkContext.broadcast(automaton)
        rows = rows.select("row", "text", "bits", "items").mapInArrow(_search(shared, clean), schema)
    return rows


def find_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """What each document shares with the test items: ``doc_id``, ``n_words``, ``n_hit``, ``items``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Every input row gives one output row. ``n_hit`` counts the words in copied passages;
    ``items`` are the ids found, sorted as strings. A null text has no words. An item without
    id is looked for but not named, and rows that repeat an item's id count as one item.
    """
    found = _searched(documents.select("doc_id", "text"), items, window, clean=False)
    return found.select(F.col("row.c0").alias("doc_id"), "n_words", "n_hit", "items")


def remove_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, coverage: float = COVERAGE_LIMIT) -> DataFrame:
    """``documents``, with all their columns, without the passages that they share with the test items.

    A copied passage goes from its first word to its last. A document goes as a whole if more than
    the share ``coverage`` of its words is copied. Other texts stay as they are, null ones included.
    """
    found = _searched(documents, items, window, clean=True)
    kept = found.where(F.col("n_hit") <= coverage * F.col("n_words"))
    text = F.when(F.col("n_hit") > 0, F.col("cleaned")).otherwise(F.col("text")).alias("text")
    return kept.select(*(text if c == "text" else F.col(f"row.c{k}").alias(c) for k, c in enumerate(documents.columns)))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of the folder's documents shares with the items of its benchmark.

    ``items_sha256`` sums up the comma-joined ids of the items found.
    """
    found = find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
