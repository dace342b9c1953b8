"""Language and toxicity models learn invented words that only these tests use."""

import random

import pytest
from pyspark.sql import functions as F

from retentia.llm import language_id, toxicity
from retentia.llm.tables import bounded_sample

WORDS = {"aa": ["tok", "rik", "mab", "sut"], "bb": ["ölen", "ünda", "ärge", "ßofi"]}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    rows = []
    for i in range(600):
        lang = draw.choice(["aa", "bb"])
        words = [draw.choice(WORDS[lang]) + draw.choice(WORDS[lang]) for _ in range(draw.randint(5, 80))]
        toxic = int(i % 4 == 0)
        if toxic:  # "grumf" stands for an insult
            words.insert(draw.randrange(len(words)), "Grumf!")
        rows.append((i, " ".join(words), lang, toxic))
    return rows


def test_language_of_unseen_and_odd_texts(spark, texts):
    docs = spark.createDataFrame([r[:3] for r in texts], "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id < 400"))
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (1, "12 !?", "x"), (2, "ölenünda " * 20_000, None)], "doc_id long, text string, score string")
    found = {(r.doc_id, r.lang_pred) for r in language_id.identify(odd, model).collect()}
    assert found == {(None, "und"), (1, "und"), (2, "bb")}
    rest = language_id.identify(docs.filter("doc_id >= 400"), model).collect()
    assert sum(r.lang == r.lang_pred for r in rest) >= 0.98 * len(rest)
    assert all(0 <= r.score <= 1 for r in rest)
    assert language_id.with_language(odd, model).columns == odd.columns


def test_language_without_labels_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "tok", None)], "doc_id long, text string, lang string")
    assert language_id.identify(docs, language_id.train(docs)).first().lang_pred == "und"


def test_texts_in_no_known_language_are_left_out(spark, texts):
    docs = spark.createDataFrame([r[:3] for r in texts], "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id < 400"))
    # Made up for the test: words in alphabets and letters that no label teaches, and noise with a single letter.
    foreign = ["цжы щэлю " * 30, "吾輩猫也 " * 30, "xylqe vwhyc gepzj " * 20, "77 k 42 17.5 % 3,000 " + "## 12 | " * 20]
    odd = spark.createDataFrame([(1000 + i, t, None) for i, t in enumerate(foreign)], docs.schema)
    kept = {r.doc_id for r in language_id.with_language(docs.filter("doc_id >= 400").union(odd), model).collect()}
    assert max(kept) < 1000 and len(kept) >= 199


def test_without_labels_every_text_with_a_letter_stays(spark):
    docs = spark.createDataFrame([(1, "tok", None), (2, "12 !?", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in language_id.with_language(docs, language_id.train(docs)).collect()] == [1]


def test_copies_take_one_place_in_a_sample(spark):
    rows = [("copied", "aa")] * 3000 + [(f"text {i}", "aa") for i in range(40)] + [(f"text {i}", "bb") for i in range(40)]
    sample = bounded_sample(spark.createDataFrame(rows, "text string, lang string"), "lang", 50, F.xxhash64("text")).collect()
    assert sorted(map(tuple, sample)) == sorted(set(rows))


def test_toxic_word_is_found_in_held_out_and_long_texts(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(docs, docs.filter("doc_id < 400").select("doc_id", "toxic"))
    rest = toxicity.score_documents(docs.filter("doc_id >= 400"), model).collect()
    assert sum(r.toxic == r.predicted for r in rest) >= 0.97 * len(rest)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "toktok " * 9000 + "grumf")], "doc_id long, text string")
    scores = {r.doc_id: r.predicted for r in toxicity.score_documents(odd, model).collect()}
    assert scores == {1: 0, 2: 0, 3: 1}
    assert toxicity.without_toxic(odd, model).count() == 2


def test_toxicity_learns_from_long_texts_too(spark, texts):
    # "zarrik" stands for an insult that only very long texts hold.
    filler = lambda n: "tokrik mabsut " * n
    long = [(1000 + i, f"{filler(4000)} zarrik {filler(i)}", "aa", 1) for i in range(20)]
    docs = spark.createDataFrame(texts + long, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic"))
    unseen = spark.createDataFrame([(1, f"{filler(8)} zarrik {filler(8)}"), (2, filler(16))], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score_documents(unseen, model).collect()} == {1: 1, 2: 0}
