"""Whitening, shingle join and ranked search on small invented rows, against plain computations."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from changefold.llm import blocks, shingle_join
from changefold.llm.ranked_search import best_documents
from changefold.llm.shingle_join import similar_texts
from changefold.llm.whitening import fit_whitening, fixed_point, orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "doc_id long, text string, node string, score string, rank int"
A_TO_Z = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def prose(rng, n):
    return [rng.choice(["la", "mo", "NÉ", "日本", "x.", "to-do"]) + str(rng.randint(0, 40)) for _ in range(n)]


def rows():
    """Invented texts: chains of edits of a few texts, copies, and null, empty, blank and repeated ones."""
    rng, out = random.Random(7), []
    for length in (3, 12, 25, 70, 400):
        base = prose(rng, length)
        for _ in range(9):
            out.append(" ".join(base))
            base = list(base)
            base[rng.randrange(length)] = f"edit{rng.randint(0, 99)}"
    out += [out[5].upper(), "one", "ONE ", "a b", "z " * 50, "", " \n ", None, None]
    out = [(k * 3, text, "n", "s", 1) for k, text in enumerate(out)]
    rng.shuffle(out)
    return [*out, out[0], (None, out[1][1], None, None, None), (None, "alone without an id", None, None, None)]


@pytest.mark.parametrize(("piece", "whole"), [(4, 10_000), (4, 4)])
def test_similar_texts_against_all_pairs(spark, monkeypatch, piece, whole):
    monkeypatch.setattr(blocks, "PIECE", piece)
    monkeypatch.setattr(shingle_join, "WHOLE", whole)
    data = rows()
    sets = []
    for _, text, *_ in data:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(A_TO_Z))
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(data)))
    for a, one in enumerate(sets):
        for b, two in enumerate(sets[:a]):
            if one and group[a] != group[b] and 100 * len(one & two) >= 90 * len(one | two):
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for g, (doc_id, *_) in zip(group, data, strict=True):
        least[g] = min((x for x in (least.get(g), doc_id) if x is not None), default=None)
    want = Counter((doc_id, len(own), least[g]) for g, own, (doc_id, *_) in zip(group, sets, data, strict=True))
    got = similar_texts(spark.createDataFrame(data, SCHEMA).repartition(3))
    assert Counter(map(tuple, got.collect())) == want
    assert similar_texts(got.sparkSession.createDataFrame([], SCHEMA)).count() == 0


def test_best_documents_against_scoring_everything(spark):
    rng = random.Random(3)
    items = [(k, " ".join(prose(rng, rng.randint(1, 30)))) for k in range(40)] + [(90, None), (91, ""), (92, "unseen"), (0, "other text of item la7"), (None, "mo1 mo2")]
    docs = rows()
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(doc_id, Counter(term.findall((text or "").translate(A_TO_Z)))) for doc_id, text, *_ in docs]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    want = Counter()
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in term.findall((text or "").translate(A_TO_Z))}
            score = sum(w * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        want.update((item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:10], 1))
    found = best_documents(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame([*items, items[3]], "item_id long, text string"))
    assert Counter(map(tuple, found.collect())) == want
    assert best_documents(spark.createDataFrame([], SCHEMA), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert best_documents(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("rank", [1, 2, 7, 12])
def test_factor_and_rotations_give_eigenvectors(rank):
    half = np.random.default_rng(rank).normal(size=(12, rank)) * 10.0 ** -np.arange(rank)
    matrix = half @ half.T
    factor = pivoted_cholesky(matrix)
    assert np.allclose(factor @ factor.T, matrix, rtol=0, atol=1e-13 * matrix.trace())
    columns = orthogonal_columns(factor)
    lengths = np.sort((columns**2).sum(axis=0))[::-1]
    assert np.allclose(lengths, np.linalg.eigvalsh(matrix)[::-1][: len(lengths)], rtol=1e-9, atol=1e-15 * matrix.trace())


def test_whitening_learns_from_each_vector_once(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) * 3).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [1.0, 2.0], []]
    data = [(k, v, "x") for k, v in enumerate([*vectors, *vectors[:1] * 40, *odd])]
    table = fixed_point(spark.createDataFrame(data, "vec_id long, embedding array<double>, key string"))
    model = fit_whitening(table, keep=3)
    x = np.floor(np.array(vectors) * 64).astype(np.int64) + 1_000_000
    assert (model.count, model.sums.tolist()) == (60, x.sum(axis=0).tolist())
    assert model.identity_error < 1e-9
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.explained, values[::-1][:3] / values.sum())
    got = {r.vec_id: r for r in whiten(table, model).collect()}
    assert sorted(got) == [*range(100), 104, 105]
    assert got[104].whitened is None and got[105].deviation is None
    for k in (0, 59, 99):
        own = x[0 if k == 99 else k]
        assert got[k].deviation == int(((60 * own - x.sum(axis=0)) ** 2).sum())
        assert np.allclose(np.abs(got[k].whitened), np.abs((own - x.mean(axis=0)) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])))


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    for data, count in (([], 0), ([(1, [1.0, 2.0])] * 3, 1)):
        table = fixed_point(spark.createDataFrame(data, "vec_id long, embedding array<double>"))
        model = fit_whitening(table)
        assert (model.count, len(model.eigenvalues)) == (count, 0)
        assert whiten(table, model).count() == len(data)
