"""Tokens, packed sequences, shards, URL rules and likelihoods on small odd tables."""

import math
import os
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from retentia.llm import byte_pairs, likelihood, packing, sharding, url_rules
from retentia.llm.lattice import PieceLattice, vocabulary_pieces
from retentia.llm.word_table import word_counts

ODD = [None, "", " ", "a  b", "a   b \n c  ", "it's\tHER’S  ", "x" * 5000, "Ünï ç漢字 123 ²", "<|endoftext|> a<|endoftext|>", "<|ENDOFTEXT|>, Abc", "It'S, (YOU'RE). 12,5%!! a\t, é, É., ΑΣ. 's' x'", "é́\x1c\x85z", "word, " * 3000]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_byte_pairs_equal_the_tokenizer_and_come_back(spark):
    path = tokenizer("byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    own = Tokenizer.from_file(path)
    for row in byte_pairs.decode_documents(byte_pairs.encode_documents(docs, path), path).collect():
        assert numbers(row.ids) == own.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_packed_pieces_hold_every_token_once(spark):
    path = tokenizer("word_bpe_49k.json")
    texts = ODD + [f"document {i} " * (i % 90) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string").repartition(5)
    pieces = packing.pack(docs, path, length=256, open_windows=4).collect()
    own, documents, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        parts = sorted(documents[i], key=lambda p: p.start)
        assert sum((numbers(p.ids) for p in parts), []) == [*own.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
    filled = []
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        filled.append(sum(p.length for p in parts))
    assert max(filled) <= 256 and sum(f < 256 for f in filled) <= 1


def test_plain_words_are_encoded_without_normalising_them(monkeypatch):
    path = tokenizer("word_bpe_49k.json")
    own, normalised = Tokenizer.from_file(path), []

    def encode_batch_fast(words, **options):
        normalised.extend(words)
        return own.encode_batch_fast(words, **options)

    watched = SimpleNamespace(model=own.model, pre_tokenizer=own.pre_tokenizer, encode_batch_fast=encode_batch_fast)
    monkeypatch.setattr(packing, "Tokenizer", SimpleNamespace(from_file=lambda _: watched))
    monkeypatch.setattr(packing, "_words", {})
    texts = ["Unseen words, ÉCLAIRS (naïveté). Straße: ÿ×ÿ÷ǆ it's 12é", "e\u0301te\u0301 ñ\u0303 ΑΣ"]
    found = packing.word_ids(path).join(packing.split_words(pa.array(texts)))
    assert [numbers(ids) for ids in found] == [own.encode(t, add_special_tokens=False).ids for t in texts]
    assert not {"unseen", "words", "Éclairs", "naïveté", "straße"} & set(normalised)
    assert "ΑΣ" in {w.upper() for w in normalised}


def test_shards_are_even_and_keep_equal_keys_together(spark):
    rows = [(i, i % 400, 1 + i % 7, "x") for i in range(4000)] + [(i, -5, 4, "x") for i in range(4000, 7000)]
    rows += [(i, -6, 2, "x") for i in range(7000, 10_000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, key long, size long, shard string"), "key", "size", 4).collect()
    loads, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in placed:
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.key].add(r.shard)
    assert len(placed) == 10_000 and max(loads.values()) - min(loads.values()) < 0.02 * sum(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Key -5 is heavier than a shard, key -6 is most of one.
    assert all(len(h) == 1 for key, h in homes.items() if key != -5) and len(homes[-5]) > 1
    empty = sharding.assign_shards(spark.createDataFrame([], "key long, size long"), "key", "size", 4)
    assert empty.count() == 0


def test_longest_url_rule_wins(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block"), ("b.a.net", "/", "allow"), ("org", "/fr/", "allow")]
    urls = [None, "no scheme", "http://A.NET/en/1?q#f", "http://www.a.net/en/xy", "https://b.a.net/de", "https://xa.net/en/", "http://a.net", "ftp://c.org/fr/", "http://c.org/de/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 30)], "page_id long, url string, host string")
    found = url_rules.judge(pages, spark.createDataFrame(rules, "host string, path string, action string")).collect()

    def expected(url):
        host, path = url_rules_parts(url)
        fits = [(len(h + p), h + p, a) for h, p, a in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fits)[1:] if fits else (None, "allow")

    def url_rules_parts(url):
        rest = (url or "").partition("://")[2]
        rest = rest.split("?")[0].split("#")[0]
        return rest.split("/")[0].lower(), rest[len(rest.split("/")[0]) :]

    assert len(found) == len(urls) * 30
    assert all((r.rule, r.verdict) == expected(r.url) and (r.host, r.path) == url_rules_parts(r.url) for r in found)


def test_lattice_sums_all_segmentations():
    model = PieceLattice([b" a", b" ", b"a", b"b", b"ab", b" ab"], np.log([0.1, 0.2, 0.3, 0.1, 0.2, 0.1]))
    ways = [0.1 * 0.1, 0.2 * 0.3 * 0.1, 0.2 * 0.2, 0.1]
    assert math.isclose(math.exp(model.log_probabilities([b"ab"])[0]), sum(ways))
    counts = model.expected_counts([b"ab"], np.array([2.0]))
    assert np.allclose(counts * sum(ways) / 2, [ways[0], ways[1] + ways[2], ways[1], ways[0] + ways[1], ways[2], ways[3]])


def test_base_scores_equal_direct_counts(spark):
    texts = ["the cat The", "a cat", None, "dog\n\nthe é", "unseen WORDS cat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = likelihood.score_documents(docs, docs.doc_id < 4, tokenizer("piece_bpe_32k.model")).collect()
    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    known = [w for t in tokens[:4] for w in t]
    smallest = len(known) + 0.5 * (len(set(known)) + 1)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in known for w in own), len(known))
        assert math.isclose(r.base_score, sum(math.log10((known.count(w) + 0.5) / smallest) for w in own), rel_tol=1e-9)
        assert r.score < 0


def test_scores_mix_whole_words_and_their_segmentations(spark):
    texts = ["cat cat cat dog dog bird", "cat fish", None, "cat zebra"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training, path = docs.doc_id < 3, tokenizer("piece_bpe_32k.model")
    found = {r.doc_id: r.score for r in likelihood.score_documents(docs, training, path).collect()}
    pieces = likelihood.fit_pieces(word_counts(docs, training), vocabulary_pieces(path))
    # Two words occur once and one twice: a discount of 2 / (2 + 2 * 1). 8 words, 3 ends.
    counts, discount, total = {"cat": 4, "dog": 2, "bird": 1, "fish": 1}, 0.5, 8 + 3 + 1

    def word(w):
        split = math.exp(pieces.log_probabilities([w.encode()])[0])
        return (max(counts.get(w, 0) - discount, 0) + (discount * len(counts) + 0.5) * split) / total

    for i, text in enumerate(texts):
        assert math.isclose(found[i], sum(math.log10(word(w)) for w in (text or "").split()) + math.log10(3.5 / total), rel_tol=1e-5)
