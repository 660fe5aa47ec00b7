"""Hashes of words and word shingles, computed for whole Arrow batches with numpy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. Equal words
have equal 64-bit hashes on every machine, so hashes can be joined and grouped on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_PLACES = np.random.default_rng(11).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


_EXACT_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES = np.concatenate([_EXACT_VALUES[:65], _EXACT_VALUES[97:123], _EXACT_VALUES[91:]])
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(max(size, _SLICE_BYTES), base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text; nulls are empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[places[0] : places[-1]], places - places[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more entry at the end)."""
    size = len(data)
    inside = np.zeros(size + 2, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    finishes = inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < size)]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a word must not run on into the next text
    begins[joined] = True
    finishes[joined] = True
    starts = np.flatnonzero(begins[: size + 1])
    ends = np.flatnonzero(finishes[: size + 1])
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, exact: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; ``exact`` tells A-Z from a-z."""
    byte_values = _EXACT_VALUES if exact else _BYTE_VALUES
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + _SLICE_BYTES)))
        up, down = _power_tables(int(ends[last - 1] - base) + 1)
        sums = np.zeros(int(ends[last - 1] - base) + 1, dtype=np.uint64)
        values = byte_values[data[base : ends[last - 1]]]
        values *= up[: len(values)]
        np.cumsum(values, out=sums[1:])
        begin, end = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = (sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64)
        first = last
    return mix(hashes)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string array, and the index of each text's first word."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets)
    return word_hashes(data, starts, ends), firsts


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct five-word shingles as sorted hashes.

    A text of one to four words has one shingle, its whole sequence; a text without words has none.
    """
    words, firsts = hashed_words(texts)
    runs = np.zeros(len(words), dtype=np.uint64)
    whole = np.zeros((SHINGLE_WORDS, len(firsts) - 1), dtype=np.uint64)
    lengths = np.diff(firsts)
    for place in range(SHINGLE_WORDS):
        runs[: len(words) - place] += words[place:] * _PLACES[place]
        has = lengths > place
        whole[place] = whole[place - 1] if place else 0
        whole[place][has] += words[firsts[:-1][has] + place] * _PLACES[place]
    runs = mix(runs)
    short = mix(whole[SHINGLE_WORDS - 2] + lengths.astype(np.uint64))
    sets = []
    for row, (first, length) in enumerate(zip(firsts[:-1].tolist(), lengths.tolist(), strict=True)):
        if length >= SHINGLE_WORDS:
            ordered = np.sort(runs[first : first + length - SHINGLE_WORDS + 1])
            keep = np.empty(len(ordered), dtype=bool)
            keep[0] = True
            np.not_equal(ordered[1:], ordered[:-1], out=keep[1:])
            sets.append(ordered[keep])
        else:
            sets.append(short[row : row + (length > 0)])
    return sets
