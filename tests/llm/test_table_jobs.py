"""The jobs over whole tables keep their folds, digests, thresholds and built-in rules. All texts are made up."""

import hashlib
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from retentia.llm import byte_pairs, language_id, likelihood, near_texts, near_vectors, neighbours, packing, sharding, toxicity, url_rules
from retentia.llm.convolution import ConvolutionalClassifier

SYLLABLES = {"aa": ["tok", "rik", "mab", "sut", "lim"], "bb": ["ölen", "ünda", "ärge", "ßofi", "ëlta"]}


def crc(value):
    return zlib.crc32(str(value).encode())


def little(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents in two languages, a quarter with an invented insult, some with near copies; and their labels."""
    draw, texts = random.Random(8), []
    for i in range(400):
        lang = draw.choice(["aa", "bb"])
        words = ["".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(draw.randint(30, 90))]
        if i % 4 == 0:
            words.insert(draw.randrange(len(words)), "grumf")
        texts.append((" ".join(words), lang, int(i % 4 == 0)))
    texts += [(text + " ende", lang, toxic) for text, lang, toxic in texts[:30]] + [(None, None, 0), ("", "aa", 0), ("12 !?", "bb", 0)]
    rows = [(i, text, lang, "s", len(text or "")) for i, (text, lang, _) in enumerate(texts)]
    base = str(tmp_path_factory.mktemp("corpus"))

    def put(folder, names):
        spark.createDataFrame(names, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, toxic) for i, (_, _, toxic) in enumerate(texts)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")

    put(base, rows)
    return base, rows, [t[2] for t in texts]


def test_language_is_learned_without_the_held_out_fold(spark, corpus, tmp_path):
    base, rows, _ = corpus
    # Labels of the held-out fold name a third language, which must not be learned.
    spark.createDataFrame([(i, t, "zz" if crc(i) % 3 == 1 else lang) for i, t, lang, *_ in rows], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in language_id.document_languages(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows) and all(r.held_out == (crc(i) % 3 == 1) and 0 <= r.score <= 1 for i, r in found.items())
    right = [found[i].lang_pred == lang for i, text, lang, *_ in rows[:430]]
    assert np.mean(right) > 0.97
    assert [found[i].lang_pred for i in (430, 431, 432)] == ["und"] * 3


def test_toxicity_is_learned_without_the_held_out_fold(spark, corpus, tmp_path):
    base, rows, toxic = corpus
    os.symlink(f"{base}/documents.parquet", f"{tmp_path}/documents.parquet")
    # Turned labels in the held-out fold must not be learned.
    spark.createDataFrame([(i, 1 - t if crc(i) % 4 == 2 else t) for i, t in enumerate(toxic)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in toxicity.document_toxicity(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows) and all(r.held_out == (crc(i) % 4 == 2) and r.predicted == (r.score >= 0.3) for i, r in found.items())
    assert np.mean([found[i].predicted == toxic[i] for i in found]) > 0.95


def test_pooled_features_equal_plain_loops():
    network = ConvolutionalClassifier(20, 3, widths=(1, 3), filters=4, dimensions=5)
    ids = np.random.default_rng(1).integers(0, 20, (6, 9, 2))
    padded = np.pad(ids, [(0, 0), (0, 2), (0, 0)])
    for row, features in zip(padded, network.pooled(ids), strict=True):
        vectors = [sum(network.weights["embedding"][s] for s in place) for place in row]
        plain = []
        for w in network.widths:
            for f in range(4):
                weights = network.weights[f"filter{w}"][:, f].reshape(w, 5)
                plain.append(max(0, max(sum(vectors[at + k] @ weights[k] for k in range(w)) for at in range(9)) + network.weights[f"bias{w}"][f]))
        assert np.allclose(features, plain, atol=1e-5)


def test_digests_of_tokens_and_texts(spark, corpus):
    base, rows, _ = corpus
    folder = os.environ["TOKENIZER_DIR"]
    own, other = (Tokenizer.from_file(os.path.join(folder, n)) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    encode = lambda t, text: t.encode(text or "", add_special_tokens=False).ids
    trips = {r.doc_id: tuple(r)[1:] for r in byte_pairs.document_round_trips(spark, base).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()}
    pieces = packing.packed_documents(spark, base).collect()
    whole = {p.doc_id: p for p in pieces if p.length == p.doc_tokens}
    assert len(trips) == len(rows) and len(whole) > 300
    for i, text, *_ in rows:
        ids = encode(own, text)
        assert trips[i] == (len(ids), hashlib.sha256(little(ids)).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        if i in whole:
            assert (whole[i].start, whole[i].ids_crc32) == (0, zlib.crc32(little([*encode(other, text), 1])))
    assert max(p.offset + p.length for p in pieces) <= 2048


def test_shards_of_documents(spark, corpus):
    base, rows, _ = corpus
    found = {r.doc_id: r for r in sharding.document_shards(spark, base).collect()}
    for i, text, *_ in rows:
        text = (text or "").encode()
        assert (found[i].size, found[i].text_crc32, found[i].law, found[i].grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
    loads = np.bincount([r.shard for r in found.values()], [r.size for r in found.values()], 16)
    assert loads.max() - loads.min() < 0.1 * loads.mean() and found[430].shard == found[431].shard


def test_base_likelihood_of_documents(spark, corpus):
    base, rows, _ = corpus
    found = {r.doc_id: r for r in likelihood.document_likelihoods(spark, base).collect()}
    tokens = {i: [*(text or "").lower().split(), "\n"] for i, text, *_ in rows}
    known = [w for i, own in tokens.items() if crc(i) % 5 != 1 for w in own]
    counts = {w: known.count(w) for w in set(known)}
    for i, own in tokens.items():
        r, score = found[i], sum(math.log10((counts.get(w, 0) + 0.5) / (len(known) + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (crc(i) % 5 == 1, len(own), sum(w in counts for w in own), len(known))
        assert math.isclose(r.base_score, score, rel_tol=1e-9) and r.score < 0


def test_near_duplicate_documents_share_nine_tenths_of_three_word_shingles(spark, tmp_path):
    words = [f"w{i}" for i in range(40)]
    # 38 shingles. A changed last word leaves 37 of 39 (0.95), one in the middle 35 of 41 (0.85).
    texts = [" ".join(words), " ".join([*words[:-1], "x"]).upper(), " ".join([*words[:20], "x", *words[21:]])]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_texts.document_duplicates(spark, str(tmp_path)).collect()) == [(0, 38, 0), (1, 38, 0), (2, 38, 2)]


def test_vectors_link_from_their_threshold_on_and_every_hundredth_is_a_query(spark, tmp_path):
    turned = lambda cosine: [cosine, math.sqrt(1 - cosine**2)]
    rows = [(100, [1.0, 0.0], 1), (1, turned(0.9301), 1), (2, [*turned(0.9299)[:1], -turned(0.9299)[1]], 1), (3, [1.0, 0.0], 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    links = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.embedding_duplicates(spark, str(tmp_path)).collect()}
    assert links == {100: (1, 1, False), 1: (1, 1, True), 2: (0, 2, True), 3: (0, 3, True)}
    found = neighbours.embedding_neighbours(spark, str(tmp_path)).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(100, 1, 3), (100, 2, 1), (100, 3, 2)]


def test_built_in_rules_for_pages(spark, tmp_path):
    urls = ["http://a.NET/x", "http://example.net/en/x", "http://example.net/de/", "http://www.example.com/de/1", "http://example.com/en/", "http://b.org/fr/", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.page_verdicts(spark, str(tmp_path)).collect()}
    assert found == dict(enumerate([("net/", "block"), ("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), (None, "allow"), ("org/fr/", "allow"), (None, "allow")]))
