"""Whitening, Merkle proofs and benchmark passages against plain Python versions, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flakewatch.llm import decontamination, manifest, whitening

WORDS = "ba be bi bo bu da de di".split()


def prose(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(WORDS, k=pick.randint(1, 3))) for _ in range(size))


# Whitening


def vectors() -> list[tuple]:
    values = np.random.default_rng(4).normal(0.3, [1.0, 0.5, 0.2, 0.1, 2.0], (400, 5)).round(6)
    values[:, 1] += values[:, 0]
    rows = [(k, v.tolist()) for k, v in enumerate(values)]
    odd = [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0]), (502, [float("nan")] * 5), (503, [float("inf")] * 5), (504, []), (505, [1.0, 2.0])]
    return [*rows, rows[0], rows[0], *odd]


def test_whitening_matches_whole_number_covariance(spark):
    schema = "vec_id long, embedding array<double>"
    frame = spark.createDataFrame(vectors(), schema).withColumn("component", F.lit("x")).repartition(3)
    found = whitening.whiten(frame).collect()
    usable = [(i, [int(np.floor(1024 * c)) + 100_000 for c in v]) for i, v in vectors() if i < 500]
    n = len(usable)
    x = np.array([v for _, v in usable], dtype=object)
    sums = x.sum(axis=0)
    centred = n * x - sums
    covariance = (centred.T @ centred).astype(float) / n**3
    assert Counter(r.vec_id for r in found) == {i: 5 * k for i, k in Counter(i for i, _ in usable).items()}
    deviations = {i: sum(c * c for c in row) for (i, _), row in zip(usable, centred.tolist(), strict=True)}
    assert all(int(r.deviation) == deviations[r.vec_id] and r.n == n for r in found)
    values, directions = np.linalg.eigh(covariance)
    for r in found:
        at = -r.component
        white = np.dot((centred / n).astype(float)[[i for i, _ in usable].index(r.vec_id)], directions[:, at]) / np.sqrt(values[at])
        assert abs(r.whitened) == pytest.approx(abs(white), abs=1e-6)
        assert r.explained == pytest.approx(values[at] / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-9


def test_whitening_of_odd_tables(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.5]), (None, [0.5, 0.5])], schema)).collect()
    assert [(r.component, r.whitened, r.explained, int(r.deviation)) for r in same] == [(1, None, 0.0, 0), (2, None, 0.0, 0)] * 2
    large = whitening.whiten(spark.createDataFrame([(1, [1e12]), (2, [-1e12]), (3, [1e13])], schema)).collect()
    assert [(r.vec_id, abs(r.whitened)) for r in large] == [(1, 1.0), (2, 1.0)]
    assert int(large[0].deviation) == (2 * 1024 * 10**12) ** 2


# Merkle proofs


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple, lower: bool = False) -> str:
    doc_id, text, lang, source, n_chars = row
    if lower and text is not None:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over some nodes, and all siblings on the way of each."""
    own, ways = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        for k, at in enumerate(own):
            run = range(at // 8 * 8, min(at // 8 * 8 + 8, len(nodes)))
            ways[k] += "".join(nodes[m] for m in run if m != at)
        nodes = [sha("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
        own = [at // 8 for at in own]
    return nodes[0], ways


@pytest.mark.parametrize("sizes", [{"en": 700, "de": 65, None: 9, "fr": 1, "é": 8}, {"en": 1}, {"en": 73}])
def test_proofs_match_a_tree_built_in_order(spark, sizes):
    rows = [(k, ("Word %d " % k) * (k % 3), lang, None if k % 7 == 0 else "web", k % 50) for k, lang in enumerate(n for n, c in sizes.items() for _ in range(c))]
    rows += [(5, None, next(iter(sizes)), "a", None)] if len(rows) > 9 else []
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    frame = frame.withColumns({"digest": F.lit(1), "place": F.lit("x"), "lowered": manifest.leaf_hash(F.lower("text"))}).repartition(5)
    found = manifest.merkle_proofs(frame, keep=("lowered",))
    found = found.withColumns({"proof": manifest.proof_text(F.col("siblings")), "folded": manifest.folded_root(F.col("leaf"), F.col("siblings"))})
    found = found.withColumn("tampered", manifest.folded_root(F.col("lowered"), F.col("siblings"))).collect()

    languages = sorted(sizes, key=lambda n: (n is not None, (n or "").encode()))
    ordered = {n: sorted(((r[0], leaf(r), leaf(r, lower=True)) for r in rows if r[2] == n)) for n in languages}
    subroots = {n: tree([h for _, h, _ in ordered[n]]) for n in languages}
    root, tops = tree([subroots[n][0] for n in languages])
    expected = Counter()
    for language, top in zip(languages, tops, strict=True):
        subroot, ways = subroots[language]
        for (doc_id, own, lowered), way in zip(ordered[language], ways, strict=True):
            expected[doc_id, own, subroot, root, way + top, own == lowered] += 1
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.tampered == r.root) for r in found) == expected
    assert all(r.folded == root for r in found)


def test_proofs_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert manifest.merkle_proofs(empty).count() == 0


# Benchmark passages


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def passages(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    own, hits, found = words(text), set(), set()
    for name, item in items:
        test = words(item)
        size = min(10, len(test))
        windows = {tuple(test[k : k + size]) for k in range(len(test) - size + 1)} if size else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k : k + size]) in windows:
                hits |= set(range(k, k + size))
                found.add(name)
    return len(own), len(hits), sorted(str(n) for n in found if n is not None)


def passage_rows() -> tuple[list[tuple], list[tuple]]:
    repeated = " ".join(["da"] * 40)
    items = [(k, prose(k, 12 + k)) for k in range(12)]
    items += [(20, "Bube, dida!"), (21, "bo bu-bo"), (22, repeated), (23, None), (24, " ?! "), (None, prose(99, 15)), (3, prose(77, 11)), (25, "xé 7 ÉX")]
    items += [(26, items[5][1]), (27, items[5][1][5:])]
    texts = [prose(1000 + k, 30) + " " + (items[k % 12][1] or "")[: 20 * k] + ", " + prose(2000 + k, 5) for k in range(40)]
    texts += [None, "", " .", items[4][1].upper().replace(" ", "\n- "), "ba " * 5000 + items[7][1], repeated, "da " * 9, "bo BU bo bu", "XÉ xé 7 ÉX"]
    texts += [prose(k, 3000) for k in range(3)] + [prose(99, 15), prose(77, 11)[3:], "bube\x00dida"]
    rows = [(k % 60, text) for k, text in enumerate(texts)]
    return [*rows, rows[9], (None, texts[9])], items


@pytest.mark.parametrize("size", [decontamination.WORDS_PER_AUTOMATON, 60])
def test_passages_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(decontamination, "WORDS_PER_AUTOMATON", size)
    monkeypatch.setattr(decontamination, "_PIECE_WORDS", min(size, 20_000))
    rows, items = passage_rows()
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("items", F.lit(1)).repartition(3)
    found = decontamination.find_passages(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found.collect()) == Counter(
        (i, n, hit, tuple(names)) for i, text in rows for n, hit, names in [passages(text, items)]
    )


def test_passages_are_removed_and_copied_documents_go(spark):
    item = prose(5, 14)
    rows = [(1, f"Before it, {item.upper()}! After\nit: the rest stays, and there are more words after it than before it.", 1), (2, item + " too", 2), (3, None, 3), (4, "Whole text.", 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row int")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    cleaned = decontamination.remove_passages(documents, items).orderBy("doc_id")
    assert cleaned.columns == documents.columns
    assert [tuple(r) for r in cleaned.collect()] == [(1, "Before it, ! After\nit: the rest stays, and there are more words after it than before it.", 1), (3, None, 3), (4, "Whole text.", 4)]
    assert decontamination.remove_passages(documents, items.limit(0)).count() == 4
    assert decontamination.find_passages(documents.limit(0), items).count() == 0
