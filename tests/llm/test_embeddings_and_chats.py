"""Embedding links against all cosines, and transcripts with known speakers."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from flakewatch.llm import embedding_links
from flakewatch.llm.embedding_links import link_embeddings
from flakewatch.llm.transcripts import _seen, canonical_turns, fit_speakers, parse_transcripts


def test_links_match_all_cosines(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((150, 32))
    vectors = np.concatenate([centres, centres[:60] + 0.1 * random.standard_normal((60, 32)), centres[:20]])
    labels = np.arange(len(vectors)) % 2 * 0
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [1.0, None], 0), (903, [float("nan")] * 32, 0), (904, vectors[0].tolist(), None), (905, [1.0], 0)]
    rows = [(k, v.tolist(), int(n)) for k, (v, n) in enumerate(zip(vectors, labels, strict=True))] + odd
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in link_embeddings(frame).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    links = near.sum(axis=1) - 1
    assert sum(found[k].n_links for k in range(len(vectors))) >= 0.95 * links.sum()
    assert all(found[k].n_links <= links[k] for k in range(len(vectors)))
    assert all(near[k, found[k].component_id] or links[k] > 1 for k in range(len(vectors)))
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k in range(900, 906))
    assert link_embeddings(frame.limit(0)).count() == 0


@pytest.mark.parametrize("vectors", [20_000, 1_000_000, 30_000_000])
def test_close_vectors_share_filters_at_every_table_size(vectors):
    size = round((vectors * embedding_links.FILTERS_PER_VECTOR / embedding_links.VECTORS_PER_FILTER) ** (1 / 3))
    random = np.random.default_rng(8)
    one = embedding_links.code_vectors(64, 2, 5)[0][:, :2].T  # two vectors at a right angle
    turns = np.linalg.qr(random.standard_normal((1000, 64, 64)))[0]
    left = turns @ one[0]
    right = turns @ (0.98 * one[0] + np.sqrt(1 - 0.98**2) * one[1])
    met = np.zeros(len(left), dtype=bool)
    for code in range(embedding_links.codes_needed(64, size, 0.98)):
        own, other = (embedding_links.decode_filters(v, size, code) for v in (left, right))
        assert own.shape == (1000, embedding_links.FILTERS_PER_VECTOR)
        met |= (own[:, :, None] == other[:, None, :]).any(axis=(1, 2))
    assert met.mean() >= 0.995


def test_speakers_are_recovered_without_some_markers(spark):
    # Chat turns made up for the test.
    def chat(k: int, marked: bool) -> tuple[int, str, list[int]]:
        question = ("User: " if marked else "") + f"what is {k}?"
        return k, f"System: be brief\n{question}\nAssistant: it is {k}.\nmore about it.", [0, 2, 4, 5]

    rows = [chat(k, k % 5 != 0) for k in range(100)]
    labelled = spark.createDataFrame(rows, "conv_id long, text string, states array<int>")
    model = fit_speakers(labelled)
    odd = [(1000, chat(1000, False)[1]), (1001, None), (1002, "")]
    turns = canonical_turns(parse_transcripts(spark.createDataFrame(odd, "conv_id long, text string"), model)).orderBy("turn").collect()
    assert [(t.role, t.text) for t in turns] == [
        ("system", "be brief"), ("user", "what is 1000?"), ("assistant", "it is 1000.\nmore about it."),
    ]
    assert turns[1].rendered == "<|user|>\nwhat is 1000?\n<|end|>\n"
    assert parse_transcripts(labelled.limit(0), fit_speakers(labelled.limit(0))).count() == 0


def chats(count: int) -> list[tuple[int, str, list[int]]]:
    """Chat turns made up for the tests: no role ever speaks twice in a row, and some turns have no marker."""
    rows = []
    for k in range(count):
        mark = "User: " if k % 7 else ""
        text = f"System: be brief\n{mark}what is {k}?\nand why?\nAssistant: it is {k}.\nmore about it.\nUser: thanks"
        rows.append((k, text, [0, 2, 3, 4, 5, 2]))
    return rows


def test_marked_turns_stay_apart_and_keep_their_words(spark):
    model = fit_speakers(spark.createDataFrame(chats(200), "conv_id long, text string, states array<int>"))
    text = "User: compare them?\nboth of them\nUser: ok?\nAssistant: Note: they differ.\nSystem: stop"
    rows = [(1, text), (2, "Note: remember this\nAssistant: done."), (2, "Note: remember this\nAssistant: done."), (3, "x " * 200_000)]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], "conv_id long, text string, turn string, role string")
    found = sorted((t.conv_id, t.turn, t.role, t.text) for t in parse_transcripts(frame, model).collect())
    assert [t[2:] for t in found if t[0] == 1] == [
        ("user", "compare them?\nboth of them"), ("user", "ok?"), ("assistant", "Note: they differ."), ("system", "stop"),
    ]
    assert [t[3] for t in found if t[0] == 2] == ["Note: remember this"] * 2 + ["done."] * 2
    assert [len(t[3]) for t in found if t[0] == 3] == [399_999]


def test_states_are_the_most_likely_of_all_paths(spark):
    model = fit_speakers(spark.createDataFrame(chats(50), "conv_id long, text string, states array<int>"))
    for lines in (["User: a?", "b", "User: c"], ["d", "Note: e", "f.", "Assistant: g"], ["?", "?"], [""]):
        def chance(path, lines=lines):
            steps = model.first[path[0]] + sum(model.following[a, b] for a, b in itertools.pairwise(path))
            seen = (values.get(v, values[None])[s] for line, s in zip(lines, path, strict=True) for values, v in zip(model.features, _seen(line), strict=True))
            return steps + sum(seen)

        best = max(map(chance, itertools.product(range(6), repeat=len(lines))))
        assert chance(model.states(lines)) == pytest.approx(best)
