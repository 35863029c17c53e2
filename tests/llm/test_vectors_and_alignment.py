"""Top-k search, whitening and token alignment against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starsight.llm import alignment, top_matches, whitening

VECTORS = "vec_id long, embedding array<double>, label int"
ODD = [(900, None, 0), (901, [float("nan")] * 8, 0), (902, [None] * 8, 1), (903, [float("inf")] * 8, 1)]


@pytest.fixture(scope="module")
def vectors():
    """Few different vectors, so that scores tie; some several times under other ids."""
    rng = np.random.default_rng(4)
    return [(i, (rng.integers(-3, 4, 8) / 4).tolist(), 0) for i in range(300)] + [(i, [0.25] * 8, 1) for i in range(300, 420)]


def saved(spark, folder, rows, name="embeddings", schema=VECTORS):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("shard", [40, 4096])
def test_matches_equal_brute_force(spark, scratch_dir, vectors, monkeypatch, shard):
    monkeypatch.setattr(top_matches, "SHARD", shard)
    monkeypatch.setattr(top_matches, "BLOCK", 3)
    monkeypatch.setattr(top_matches, "FEW", 5)
    rows = vectors + ODD + [(None, [1.0] * 8, 0), (5, vectors[5][1], 7), (1000, [1.0, 2.0], 0), (1001, [3.0, 1.0], 0), (1050, [], 0)]
    got = top_matches.best_matches(spark, saved(spark, scratch_dir, rows)).collect()
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in vectors}
    expected = [(1000, 1, 1001, 256 * 256 * 5)]
    for query in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_no_vectors_give_no_matches_and_no_components(spark, scratch_dir):
    folder = saved(spark, scratch_dir, ODD)
    assert top_matches.best_matches(spark, folder).count() == 0
    assert whitening.whitened_embeddings(spark, folder).count() == 0
    alike = spark.createDataFrame([(1, [4, 5]), (2, [4, 5])], "vec_id long, components array<long>")
    assert whitening.whitened(alike).count() == 0


def test_whitening_equals_an_eigendecomposition(spark, scratch_dir):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(500, 30)) * np.linspace(2, 0.5, 30)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(values)] + [(500 + i, values[0].tolist(), 0) for i in range(400)]
    odd = [(i, v and v * 4, k) for i, v, k in ODD] + [(905, [1.0] * 3, 0)]
    out = whitening.whitened_embeddings(spark, saved(spark, scratch_dir, rows + odd)).toPandas().sort_values(["vec_id", "component"])
    assert len(out) == 4 * len(rows) and set(out.n) == {500} and set(out.component) == {1, 2, 3, 4}
    x = np.floor(256 * values).astype(int)
    away = x - x.mean(axis=0)
    eigenvalues, axes = np.linalg.eigh(away.T @ away / 500)
    found = out.whitened.to_numpy().reshape(-1, 4)[:500]
    expected = away @ axes[:, :-5:-1] / np.sqrt(eigenvalues[:-5:-1])
    assert np.allclose(found * np.sign(found[0] * expected[0]), expected, atol=1e-9)
    assert np.allclose(out.explained.to_numpy()[:4], eigenvalues[:-5:-1] / eigenvalues.sum(), rtol=1e-12)
    assert out.identity_error.max() < 1e-9
    assert out.deviation.to_numpy()[:2000:4].tolist() == [int(d) for d in np.square(500 * x - x.sum(axis=0)).sum(axis=1)]


@pytest.mark.parametrize("kind", ["flat", "steep", "equal"])
def test_leading_eigenvectors_of_wide_matrices(kind):
    rng = np.random.default_rng(7)
    turn, _ = np.linalg.qr(rng.normal(size=(300, 300)))
    values = {"flat": np.linspace(2, 1, 300), "steep": 1 / np.arange(1, 301), "equal": np.ones(300)}[kind]
    matrix = turn * values @ turn.T
    found, axes = whitening.leading_eigenvectors(lambda x: matrix @ x, rng.normal(size=(300, 16)), 4)
    assert np.allclose(found, values[:4], rtol=1e-12)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-11) and np.allclose(axes.T @ axes, np.eye(4), atol=1e-12)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, the rest follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def test_alignment_equals_brute_force(spark, scratch_dir):
    random.seed(8)
    words = ["the", "Übergrößen", "don't", "12345", "tokenization", "🙂", "漢字", "a\nb", "  ", "<|endoftext|>", "</s>", "\t", "naïveté"]
    texts = [" ".join(random.choices(words, k=random.randint(1, 60))) for _ in range(40)]
    # A piece's own space mark, as text, does not come back.
    texts += [None, "", " ", "a▁b", "x" * 3000, "same", "same"]
    got = {r.doc_id: r for r in alignment.token_alignment(spark, saved(spark, scratch_dir, list(enumerate(texts)), "documents", "doc_id long, text string")).collect()}
    assert len(got) == len(texts)

    bytes_of = byte_values()
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        a_bytes = {i: bytes(map(bytes_of.get, t)) for t, i in json.load(file)["model"]["vocab"].items() if all(c in bytes_of for c in t)}
    encoder = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    b_bytes = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()

    groups, links = {}, {}
    for doc, text in enumerate(texts):
        a = encoder.encode(" " + (text or ""), add_special_tokens=False).ids
        b = model.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(map(a_bytes.get, a)) != whole or b"".join(map(b_bytes, b)) != whole:
            groups[doc], links[doc] = "", []
            assert got[doc][1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        ends = [{sum(map(len, map(of, ids[: i + 1]))): i for i in range(len(ids))} for of, ids in ((a_bytes.get, a), (b_bytes, b))]
        parts, i, j = [], 0, 0
        links[doc] = [(a[ends[0][e]], b[ends[1][e]]) for e in sorted(ends[0].keys() & ends[1].keys())]
        for end in sorted(ends[0].keys() & ends[1].keys()):
            stop, other = ends[0][end] + 1, ends[1][end] + 1
            parts.append(",".join(map(str, a[i:stop])) + "|" + ",".join(map(str, b[j:other])))
            i, j = stop, other
        groups[doc] = ";".join(parts)
        assert got[doc][1:5] == (len(a), len(b), len(parts), len(links[doc]))
        assert got[doc].groups_sha256 == hashlib.sha256(groups[doc].encode()).hexdigest()
    counts = Counter(pair for found in links.values() for pair in found)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for doc, found in links.items():
        assert got[doc].n_best == sum(counts[p] == best[p[1]] for p in found)
        assert got[doc].count_sum == sum(map(counts.get, found))
