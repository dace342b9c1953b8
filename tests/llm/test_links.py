"""Linked documents and vectors against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from retentia.llm import near_texts, near_vectors, neighbours
from retentia.llm.graph import components
from retentia.llm.tables import shared_folder


def closure(keys, linked):
    low = list(range(len(keys)))
    for _ in keys:
        for i in range(len(keys)):
            for j in range(len(keys)):
                if low[j] > low[i] and linked(i, j):
                    low[j] = low[i]
    return [min(keys[j] for j in range(len(keys)) if low[j] == low[i]) for i in range(len(keys))]


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 300)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long"), shared_folder(spark)).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 300)}


def near_copies():
    draw = random.Random(2)
    rows = [(900, None), (901, ""), (902, " \t"), (903, "one two"), (904, "ONE two"), (905, "two one")]
    for group in range(6):
        words = [f"w{draw.randrange(60)}" for _ in range(120)]
        for copy in range(8):
            own = list(words)
            for _ in range(copy % 4):
                own[draw.randrange(120)] = f"x{draw.randrange(9999)}"
            rows.append((group * 10 + copy, " ".join(own).upper() if copy == 5 else "\n".join(own)))
    return rows


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("block", [near_texts.BLOCK, 200])
def test_near_texts_equal_all_pairs(spark, monkeypatch, block):
    # Small blocks: clusters are compared in tiles.
    monkeypatch.setattr(near_texts, "BLOCK", block)
    monkeypatch.setattr(near_texts, "SKETCHES", 10 * block)
    rows = near_copies()
    for rule in (near_texts.Similarity(3, 90), near_texts.Similarity(5, 80)):
        sets = [shingles(t, rule.words) for _, t in rows]
        linked = lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= rule.percent * len(sets[i] | sets[j])
        expected = dict(zip([k for k, _ in rows], closure([k for k, _ in rows], linked), strict=True))
        docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, same string")
        found = near_texts.near_duplicates(docs, rule).collect()
        assert {r.doc_id: r.component_id for r in found} == expected
        assert [r.n_shingles for r in sorted(found)] == [len(s) for _, s in sorted(zip([k for k, _ in rows], sets, strict=True), key=lambda x: x[0])]
        kept = near_texts.without_duplicates(docs.unionByName(docs), rule)
        assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
        assert kept.columns == docs.columns


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_texts.near_duplicates(docs, near_texts.Similarity(3, 90)).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((12, 16))
    vectors = [base[i % 12] + 0.12 * rng.standard_normal(16) for i in range(120)]
    vectors += [vectors[0]] * 5
    labels = [i % 2 for i in range(len(vectors))]
    units = np.array(vectors, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.93) & (np.array(labels)[:, None] == labels)
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, rows[0][1], None), (504, [1.0, None], 1)]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), 0.93).collect()
    expected = closure(list(range(len(rows))), lambda i, j: links[i, j])
    assert {r.vec_id: (r.n_links, r.component_id) for r in found if r.vec_id < 500} == {i: (links[i].sum() - 1, expected[i]) for i in range(len(rows))}
    assert all(r.n_links == 0 and r.component_id == r.vec_id and r.kept for r in found if r.vec_id >= 500)


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(6)
    points = rng.standard_normal((1500, 16)).astype(np.float32)
    points[100:140] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(7000, None), (7100, [0.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.search(vectors, vectors.filter("vec_id % 100 = 0"), 10).collect()
    hits = 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        distance[query] = np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], distance[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(1500), distance))[:10].tolist()))
    assert hits >= 0.9 * 150
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == list(range(100, 110))
