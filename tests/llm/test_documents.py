"""Document operators on small built tables, odd rows included, against plain Python versions."""

from __future__ import annotations

import functools
import hashlib
import random
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flakewatch.llm import (
    fingerprints,
    jaccard_join,
    language_model,
    license_scan,
    packing,
    source_mixing,
    toxicity,
)

# All texts here are made up for the tests. The extra columns have names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, component string, rate string, place string, row int"
WORDS = "ba be bi bo bu da de di do du fa fe fi fo fu ga ge gi go gu".split()


def prose(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(WORDS, k=pick.randint(1, 3))) for _ in range(size))


def changed(text: str, places: list[int]) -> str:
    words = text.split(" ")
    for place in places:
        words[place] = "changed"
    return " ".join(words)


def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 200)
    long = prose(2, 30_000)
    near = [(10 + k, changed(base, [7 * k + 3])) for k in range(12)]
    plain = [(100 + k, prose(50 + k, 60)) for k in range(30)]
    odd = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE  two"), (6, long), (7, long), (8, base), (8, base), (None, base)]
    return odd + near + plain + [(90, "  ΣαΣ é \U0001f600 'tis.")]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, ("en", "de", None)[k % 3], ("a", "a", "b", None)[k % 4], "x", "y", "z", 0) for k, (i, t) in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_brute_force(documents, nothing):
    rows = [(i, shingles(t)) for i, t in texts()]
    names = list(range(len(rows)))
    for _ in rows:
        for a, (_, one) in enumerate(rows):
            for b, (_, two) in enumerate(rows):
                if one and 100 * len(one & two) >= 75 * len(one | two):
                    names[a] = names[b] = min(names[a], names[b])
    smallest = {n: min((rows[k][0] for k in range(len(rows)) if names[k] == n and rows[k][0] is not None), default=None) for n in names}
    expected = Counter((i, len(s), smallest[n]) for (i, s), n in zip(rows, names, strict=True))
    assert Counter(map(tuple, jaccard_join.near_duplicate_components(documents).collect())) == expected
    kept = jaccard_join.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {None, 1, 2, 3, 4, 6, 8, 90, *range(100, 130)}
    assert jaccard_join.near_duplicate_components(nothing).count() == 0


def test_growing_versions_link_without_leaders(spark, monkeypatch):
    """Each version of a text keeps all words of the one before it and adds 30 %; versions lie in different batches."""
    monkeypatch.setattr(jaccard_join, "_leader_pairs", lambda rows, number: rows.selectExpr("content AS a", "content AS b").limit(0))
    draw = random.Random(5)
    chains, versions = 200, 4
    words = [[f"w{draw.randrange(1 << 40)}" for _ in range(200)] for _ in range(chains)]
    tables = []
    for version in range(versions):
        rows = [(version * chains + chain, " ".join(words[chain][: 4 + round(60 * 1.3**version)])) for chain in range(chains)]
        tables.append(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    documents = functools.reduce(DataFrame.unionByName, tables)
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicate_components(documents).collect()}
    assert sum(found[doc_id] != doc_id % chains for doc_id in range(chains * versions)) == 0


def test_fingerprints_estimate_similarity_of_edited_texts(spark, nothing):
    rows = sorted({i: t for i, t in texts() if i is not None}.items(), reverse=True)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(frame).collect()}
    assert len(found) == len(rows)
    for (doc_id, text), (_, behind) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, behind, row = text or "", behind or "", found[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + behind[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        one, two = shingles(text), shingles(edited)
        assert row.near_edited == pytest.approx(len(one & two) / len(one | two) if one | two else 1.0, abs=0.2)
    assert found[6].fingerprint == found[7].fingerprint and found[6].fingerprint != found[90].fingerprint
    assert fingerprints.fingerprint_edits(nothing).count() == 0


def test_fingerprints_of_very_short_texts_fill_every_bin(spark):
    """Texts of one to three shingles: unrelated ones are unlike, and sharing half of them shows."""
    rows = [(k, prose(k, 3)) for k in range(60)] + [(100, "ba be bi bo bu da"), (101, "ba be bi bo bu de"), (102, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    marks = dict(fingerprints.with_fingerprint(frame, F.col("text"), "marks").select("doc_id", "marks").collect())
    assert marks.pop(102) == [] and all(len(m) == fingerprints.BINS and None not in m for m in marks.values())
    pairs = spark.createDataFrame([(k, marks[k], marks[k + 1]) for k in [*range(59), 100]], "k long, one array<int>, two array<int>")
    near = dict(pairs.select("k", fingerprints.likeness(F.col("one"), F.col("two"))).collect())
    assert max(near[k] for k in range(59)) < 0.15
    assert near[100] == pytest.approx(1 / 3, abs=0.4)


def test_neighbours_across_ranges(spark):
    ids = random.Random(4).sample(range(10**12), 1000)
    frame = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(5)
    order = sorted(ids, reverse=True)
    found = dict(fingerprints.with_next(frame, ["text"]).select("doc_id", "next_text").collect())
    assert found == {a: str(b) for a, b in zip(order, order[1:] + order[:1], strict=True)}


def test_packing_places_every_id_once(documents, nothing):
    tokenizer = packing.WordTokenizer(packing.default_tokenizer()).tokenizer
    rows = packing.pack_documents(documents, packing.default_tokenizer(), 512).collect()
    expected = Counter()
    for doc_id, text in texts():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 512)):
            part = ids[start : start + 512]
            expected[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == expected
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 512
    assert len(ends) <= 1.02 * sum(ends.values()) / 512 + 1
    assert packing.pack_documents(nothing, packing.default_tokenizer()).count() == 0


def test_word_ids_do_not_depend_on_words_seen_before():
    texts = ["<|endoftext|> <|ENDOFTEXT|>", "<|ENDOFTEXT|> <|endoftext|>", "Word WORD word", "a<|endoftext|>b A<|EndOfText|>B"]
    for order in (texts, texts[::-1]):
        words = packing.WordTokenizer(packing.default_tokenizer())
        for text in order:
            ids, _ = words.encode(pa.array([text]))
            assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_exact_complements():
    available = np.bincount([30, 30, 25, 10, 5], minlength=101)
    assert packing.exact_complement(25, available) == (25,)
    assert packing.exact_complement(60, available) == (30, 30)
    assert packing.exact_complement(65, available) == (30, 30, 5)
    assert packing.exact_complement(75, available) == ()
    assert packing.exact_complement(20, available) == ()  # the only 10 cannot be used twice


def test_mixing_reaches_target_weights(spark, documents, nothing):
    many = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source")
    )
    weights = spark.createDataFrame([("small", 3.0), ("large", 1.0)], "source string, weight double")
    counts = dict(source_mixing.mix_sources(many, weights).groupBy("source").count().collect())
    assert counts["small"] == pytest.approx(4500, rel=0.08) and counts["large"] == pytest.approx(1500, rel=0.08)
    mixed = source_mixing.mix_sources(documents, source_mixing.flattened_weights(documents))
    assert mixed.columns == documents.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixed.collect()))
    assert source_mixing.mix_sources(nothing, source_mixing.flattened_weights(nothing)).count() == 0


def test_toxicity_on_held_out_texts(spark, documents, nothing):
    rows = [(k, prose(1000 + k, 80) + (" vexgrum" if k % 4 == 0 else " ") + prose(5000 + k, 20)) for k in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = frame.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 300")
    model = toxicity.fit_toxicity(frame, labels)
    scores = dict(toxicity.toxicity_scores(frame.where("doc_id >= 300"), model).collect())
    assert np.mean([(s >= 0.5) == (i % 4 == 0) for i, s in scores.items()]) > 0.95
    assert toxicity.toxicity_scores(documents, model).where("score BETWEEN 0 AND 1").count() == len(texts())
    assert toxicity.keep_harmless(documents, model).columns == documents.columns
    unlabelled = toxicity.fit_toxicity(nothing, labels.limit(0))
    assert toxicity.toxicity_scores(documents, unlabelled).select("score").distinct().count() == 1
    assert toxicity.toxicity_scores(nothing, model).count() == 0


def test_large_batches_are_worked_out_in_small_lots(monkeypatch):
    lots = []

    class Letters:
        def encode_batch_fast(self, words, add_special_tokens):
            lots.append(len(words))
            return [SimpleNamespace(ids=[ord(c) for c in word]) for word in words]

    tokenizer = object.__new__(packing.WordTokenizer)
    tokenizer.tokenizer = Letters()
    tokenizer._forget()
    batch = pa.array([prose(k, 20) for k in range(1200)])
    ids, begins = tokenizer.encode(batch)
    assert max(lots) <= 4096 < sum(lots)
    assert ["".join(map(chr, ids[a:b])) for a, b in zip(begins[:-1], begins[1:], strict=True)] == [t.replace(" ", "") for t in batch.to_pylist()]
    sizes = []
    whole = jaccard_join.shingle_sets
    monkeypatch.setattr(jaccard_join, "shingle_sets", lambda texts: sizes.append(len(texts)) or whole(texts))
    rows = pa.RecordBatch.from_arrays([pa.array(range(1200)), batch], names=["doc_id", "text"])
    assert next(jaccard_join._profiles(iter([rows])))["n_shingles"].to_pylist() == [len(s) for s in whole(batch)]
    assert max(sizes) <= 500 and sum(sizes) == 1200


def test_whole_texts_reach_python_in_small_batches(spark, documents):
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(limit)
    sizes = spark.range(0, 5000, 1, 1).mapInArrow(lambda batches: (pa.record_batch({"n": [b.num_rows]}) for b in batches), "n long")
    try:
        for own, most in (("10000", 1000), ("0", 1000), ("300", 300)):
            spark.conf.set(limit, own)
            jaccard_join.near_duplicate_components(documents)
            assert sizes.agg(F.max("n"), F.sum("n")).first() == (most, 5000)
    finally:
        spark.conf.set(limit, before)


def test_common_shingles_are_counted_across_batches():
    batches = [pa.record_batch({"doc_id": [k], "text": [f"{prose(1, 9)} end{k}"]}) for k in range(6)]
    counted = [n for rows in jaccard_join._profiles(iter(batches)) for n in rows["frequency"].to_pylist() if n]
    assert counted == [6] * 5


def test_one_row_of_each_repeated_id_remains_without_shuffling_other_texts(spark):
    rows = [(1, prose(1, 50)), (2, prose(1, 50)), (3, prose(3, 50)), (3, prose(4, 50)), (4, prose(5, 50)), (5, None), (5, None), (None, prose(1, 50)), (None, None)]
    kept = jaccard_join.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(r.doc_id for r in kept.collect()) == {1: 1, 3: 1, 4: 1, 5: 1, None: 2}


def test_gradient_sums_of_long_and_short_runs():
    draw = np.random.default_rng(3)
    keys = np.sort(np.concatenate([np.full(5000, 7), np.full(33, 8), np.full(32, 9), draw.integers(10, 400, 2000)])).astype(np.uint16)
    values, rows = draw.normal(size=(3000, 4)), draw.integers(0, 3000, len(keys))
    expected = np.zeros((400, 4))
    np.add.at(expected, keys, values[rows])
    found, sums = language_model._sums_by_key(values, rows, keys)
    assert sorted(found) == sorted(set(keys.tolist()))
    assert np.allclose(sums, expected[found])


def test_class_chances_of_very_large_weights():
    weights = np.zeros((language_model.FEATURE_ROWS * 5 + 1, language_model.CLASSES), dtype=np.float32)
    weights[0, 3], weights[1, 4] = 500, -500
    rows = np.array([[0, 0, 1, 2]] + [[2] * 4] * 4)
    chances = language_model._log_chances(weights, rows, np.array([3, 5, 4, 5]))
    others = language_model.CLASSES
    assert chances == pytest.approx([0, -500, -500 - np.log(others - 1), -np.log(others)], rel=1e-5)


def test_language_model_counts_and_beats_independent_words(spark, documents, nothing):
    rows = [(k, " ".join(["ga do fi"] * 20 if k % 2 else ["bu ba"] * 30)) for k in range(200)] + [(500, None), (501, "unseen")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r for r in language_model.score_texts(frame, frame.where("doc_id < 150")).collect()}
    counts = Counter(w for k, t in rows if k < 150 for w in [*t.split(), "\n"])
    total, size = sum(counts.values()), len(counts)
    for doc_id, text in rows:
        words = [*(text or "").split(), "\n"]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in words)
        row = scores[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base)
    assert all(scores[k].base_score < scores[k].score < 0 for k in range(150, 200))
    assert language_model.score_texts(documents, documents).count() == len(texts())
    assert language_model.score_texts(nothing, nothing).count() == 0


def test_license_notices_are_found_inside_texts(spark, documents, nothing):
    notices = license_scan.license_notices(spark)
    rows = [(k, f"{prose(k, 40 + k)} {notice} {prose(k + 1, 90)}") for k, (_, notice) in enumerate(license_scan.NOTICES)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.scan_licenses(frame, notices).collect()}
    assert found == {(k, name) for k, (name, _) in enumerate(license_scan.NOTICES)}
    assert license_scan.scan_licenses(documents, notices).count() == 0
    assert license_scan.scan_licenses(nothing, notices).count() == 0
    assert license_scan.scan_licenses(frame, notices.limit(0)).count() == 0


def test_related_licenses_are_told_apart(spark):
    notices = license_scan.license_notices(spark)
    gnu = {name: text for name, text in license_scan.NOTICES if "free software" in text}
    rows = [(k, f"{prose(k, 50)} {text.upper().replace(',', ' ')} {prose(k, 50)}") for k, text in enumerate(gnu.values())]
    rows += [(10, "Released under the MIT License, see below"), (11, "(released under the MIT License)"), (12, gnu["GPL-3.0"] + prose(3, 200) + gnu["AGPL-3.0"])]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices)
    assert {(r.doc_id, r.license) for r in found.collect()} == {*enumerate(gnu), (10, "MIT"), (11, "MIT"), (12, "GPL-3.0"), (12, "AGPL-3.0")}
