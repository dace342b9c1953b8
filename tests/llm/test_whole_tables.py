"""Exact copies, dataset manifests and whitened vectors against plain versions over small odd tables."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentia.llm import exact_texts, manifest, whitening


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def write(spark, tmp_path):
    """Writes a table below a folder and returns the folder."""

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return put


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, keeper string"


def documents():
    # Made up for the test: copies that differ in white space only, copies of one text in a third of all rows, odd values.
    texts = [None, "", " ", "\n\t ", "a b", "a \r\n b", "a b", "A b", "é " * 3000, "x" * 70_000]
    rows = [(i, t, [None, "", "en", "ß"][i % 4], None, i) for i, t in enumerate(texts * 3)]
    rows += [(100 + i, "common text", "en", "hot", None) for i in range(70)]
    rows += [(300 + i, f"Text {i % 55}", "en", "s", 5) for i in range(80)]
    return [(*r, "x") for r in rows] + [(900, "Alone", "zz", "s", 1, None)]


@pytest.mark.parametrize("limits", [None, (600, 1200)])
def test_exact_copies_equal_a_plain_grouping(spark, write, monkeypatch, limits):
    if limits:  # Small buckets: they overflow and are partitioned again.
        monkeypatch.setattr(exact_texts, "BUCKET_BYTES", limits[0])
        monkeypatch.setattr(exact_texts, "LARGEST_BYTES", limits[1])
    rows = documents()
    groups = defaultdict(list)
    normal = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows}
    for doc_id, text in normal.items():
        groups[text].append(doc_id)
    found = exact_texts.document_copies(spark, write("documents", rows, DOCUMENTS)).collect()
    expected = {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), sha(t)) for i, t in normal.items()}
    assert len(found) == len(rows) and set(map(tuple, found)) == expected


def test_rows_that_repeat_a_key_keep_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = exact_texts.exact_duplicates(docs, F.col("text")).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found) == [(0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]


def test_texts_with_one_hash_are_compared_in_full():
    import pyarrow as pa

    texts = pa.array(["a", "b", "a", "c", "b", "a"], pa.large_string())
    assert exact_texts.same_texts(np.full(6, -7), texts).tolist() == [0, 1, 0, 3, 1, 0]


def plain_manifest(rows):
    """For each document: leaf, subroot, root, digest of the siblings, root after lowering capitals of every third."""
    record = lambda values: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def climb(nodes, mark):
        """Root of the nodes and, for the marked place, the runs passed and the place in each."""
        steps = []
        while len(nodes) > 1:
            steps.append((nodes[mark // 8 * 8 : mark // 8 * 8 + 8], mark % 8))
            nodes, mark = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], mark // 8
        return nodes[0], steps

    groups = defaultdict(list)
    for doc_id, text, lang, source, n, _ in sorted(rows):
        groups[lang].append((doc_id, source, lang, n, text))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [record(r) for r in own] for g, own in groups.items()}
    subroots = [climb(leaves[g], 0)[0] for g in order]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for at, g in enumerate(order):
        root, upper = climb(subroots, at)
        for i, row in enumerate(groups[g]):
            steps = climb(leaves[g], i)[1] + upper
            proof = sha("".join(d for run, k in steps for d in run[:k] + run[k + 1 :]))
            altered = row[4] and row[4].translate(lower) if zlib.crc32(str(row[0]).encode()) % 3 == 0 else row[4]
            own = record((*row[:4], altered))
            for run, k in steps:
                own = sha("".join([*run[:k], own, *run[k + 1 :]]))
            yield row[0], leaves[g][i], subroots[at], root, proof, own, own == root


def test_manifest_equals_a_plain_tree(spark, write):
    rows = documents()
    found = manifest.document_manifest(spark, write("documents", rows, DOCUMENTS)).collect()
    expected = list(plain_manifest(rows))
    assert sorted(map(tuple, found)) == sorted(expected)
    assert {r.verified for r in found} == {True, False}


def test_manifest_of_one_and_of_repeated_rows(spark):
    build = lambda rows: manifest.build(spark.createDataFrame(rows, "k long, g string"), F.sha2(F.col("k").cast("string"), 256), F.col("g"), ["k"])
    one = build([(5, None)])
    assert one.root == sha("5") and one.proofs.first().path == []
    copies = build([(5, "a")] * 20)
    run = lambda n: sha(sha("5") * n)
    assert copies.root == sha(run(8) * 2 + run(4))
    assert copies.proofs.filter(manifest.folded(F.col("path"), F.col("leaf")) == copies.root).count() == 20


def test_whitened_vectors_equal_numpy(spark, write):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 12)) @ np.diag(np.linspace(3, 0.5, 12)) @ rng.standard_normal((12, 12)) / 5).astype(np.float32)
    vectors[300:] = vectors[7]
    odd = [None, [], [1.0, None] * 6, [float("inf")] * 12, [float("nan")] + [0.0] * 11, [3e38] * 12, [1.0] * 11]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = whitening.whitened_embeddings(spark, write("embeddings", rows, "vec_id long, embedding array<float>, component string")).collect()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    once = np.unique(x, axis=0)
    n, mean = len(once), once.mean(axis=0)
    values, directions = np.linalg.eigh((once - mean).T @ (once - mean) / n)
    white = (x - mean) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert {(r.vec_id, r.component) for r in found} == {(i, c) for i in range(400) for c in (1, 2, 3, 4)}
    for c in range(1, 5):
        own = sorted((r for r in found if r.component == c), key=lambda r: r.vec_id)
        sign = np.sign(own[0].whitened * white[0, c - 1])
        assert np.allclose([r.whitened for r in own], sign * white[:, c - 1], atol=1e-8)
        assert np.allclose([r.explained for r in own], values[-c] / values.sum())
        assert [r.deviation for r in own] == [sum((n * a - s) ** 2 for a, s in zip(row, once.sum(axis=0).tolist())) for row in x.tolist()]
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


def test_sums_stay_exact_for_large_entries():
    x = np.array([[1 << 40, -(1 << 39)], [3, 5]])
    assert whitening.pair_squares(x).tolist() == [(1 << 80) + 9, (1 << 78) + 64, (1 << 78) + 25]


def test_vectors_without_variance_and_empty_tables(spark, write):
    schema = "vec_id long, embedding array<float>"
    alone = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], schema)
    assert [(r.whitened, r.deviation) for r in whitening.whiten(alone, whitening.fit(alone)).collect()] == [([0.0, 0.0], 0)] * 2
    assert whitening.whitened_embeddings(spark, write("embeddings", [], schema)).count() == 0
    base = write("documents", [], DOCUMENTS)
    assert exact_texts.document_copies(spark, base).count() == 0
    assert manifest.document_manifest(spark, base).count() == 0
