"""Language identification: a byte convolutional network over windows of the whole text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm.convolution import ConvolutionalClassifier
from retentia.llm.tables import bounded_sample, fold, map_texts, release_memory, table
from retentia.llm.text_arrays import text_bytes

#: Given to texts that are null or have no letter.
UNDETERMINED = "und"
#: Bytes of a window. Windows of a text follow one another and cover all of it.
WINDOW = 256
#: Windows classified at once.
BATCH = 256
#: Byte ids (byte + 1) of small letters, of bytes outside ASCII, and of digits and signs.
LETTERS, HIGH, SIGNS = np.arange(98, 124), np.arange(129, 257), np.r_[33:66, 92:98, 124:128]


@dataclass
class LanguageModel:
    languages: list[str]
    #: Its classes are the languages and, last, text in none of them.
    network: ConvolutionalClassifier
    #: For each language, the least probability of being in any known language with which a text is accepted.
    limits: np.ndarray

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which texts have a letter, and each text's probabilities: the mean of its windows', by window length."""
        flat, at = text_bytes(pc.utf8_lower(texts))
        lengths = np.diff(at)
        counts = -(-lengths // WINDOW)
        owner = np.repeat(np.arange(len(lengths)), counts)
        begin = at[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
        size = np.minimum(WINDOW, at[1:][owner] - begin)
        total = np.zeros((len(lengths), len(self.languages) + 1))
        for k in range(0, len(owner), BATCH):
            part = slice(k, k + BATCH)
            p = self.network.probabilities(self.network.pooled(windows(flat, begin[part], size[part])))
            np.add.at(total, owner[part], p * size[part, None])
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        return letters, np.clip(total / np.maximum(lengths, 1)[:, None], 0, 1)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Likeliest language of each text and its probability, which is low for a text in none of the languages."""
        letters, total = self.shares(texts)
        if not self.languages:
            return pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))
        best = np.where(letters, total[:, :-1].argmax(axis=1), len(self.languages))
        names = np.array([*self.languages, UNDETERMINED], object)
        return pa.array(names[best], pa.string()), pa.array(np.where(letters, total[:, :-1].max(axis=1), 0.0))

    def accepts(self, texts: pa.Array) -> np.ndarray:
        """Whether each text has a letter and is in a known language; with no known language a letter is enough."""
        letters, total = self.shares(texts)
        if not self.languages:
            return letters
        return letters & (1 - total[:, -1] >= self.limits[total[:, :-1].argmax(axis=1)])


def windows(flat: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Rows of byte ids (byte + 1), padded with 0."""
    spread = np.arange(WINDOW)
    at = np.minimum(begin[:, None] + spread, len(flat) - 1)
    return np.where(spread < size[:, None], flat[at].astype(np.int16) + 1, 0)


def unlike(ids: np.ndarray) -> np.ndarray:
    """Windows in no language: each exchanges its letters by a random table of its own, and keeps one byte.

    In turn the new bytes are some of the letters, of the digits and signs, of
    the bytes outside ASCII, or of all letters.
    """
    draw, old = np.random.default_rng(2), np.concatenate([LETTERS, HIGH])
    out, table = ids.copy(), np.arange(257)
    for i, row in enumerate(ids):
        new = (LETTERS, SIGNS, HIGH, SIGNS, old)[i % 5]
        table[old] = draw.choice(draw.choice(new, draw.integers(1, len(new))), len(old))
        out[i] = table[row]
        kept = draw.integers(max(1, np.count_nonzero(row)))
        out[i, kept] = row[kept]
    return out


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1500, epochs: int = 8) -> LanguageModel:
    """Fit on a sample of about per_language labelled texts of each language (at most 256 languages).

    From each sampled text one window is taken, at a place drawn from the whole
    text; only these windows reach the driver. Rows without text or language
    teach nothing; with no labelled rows the model knows no language.

    The network also learns to tell windows that are in no language. A fifth of
    each language's windows is kept out of the fit and sets how surely a text
    must be in a known language: half of what 99.5 % of them reach. A language
    with fewer than five windows has no such limit.
    """
    rows = labelled.filter(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))).cast("int") + 1
    sample = bounded_sample(rows, "lang", per_language, F.xxhash64("text")).select("lang", F.substring("text", start, F.lit(WINDOW)).alias("text")).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    languages = sorted(set(sample["lang"].to_pylist()))
    model = LanguageModel(languages, ConvolutionalClassifier(257, len(languages) + 1, widths=(2, 3, 4), filters=12, dimensions=6), np.zeros(len(languages)))
    if languages:
        flat, at = text_bytes(pc.utf8_lower(sample["text"]))
        ids = windows(flat, at[:-1], np.minimum(np.diff(at), WINDOW))
        labels = np.searchsorted(languages, sample["lang"].to_pylist())
        held_out = (np.arange(len(labels)) - np.searchsorted(labels, labels)) % 5 == 4
        other = unlike(ids[~held_out][::2])
        fitted, classes = np.concatenate([ids[~held_out], other]), np.concatenate([labels[~held_out], np.full(len(other), len(languages))])
        order = np.random.default_rng(1).permutation(len(fitted))
        batches = [(fitted[b], classes[b]) for b in np.array_split(order, -(-len(order) // 64))]
        model.network.fit(batches, max(epochs, min(40, 400 // len(batches))))
        _, shares = model.shares(sample["text"].combine_chunks().filter(pa.array(held_out)))
        for k in set(labels[held_out]):
            model.limits[k] = np.quantile(1 - shares[labels[held_out] == k, -1], 0.005) / 2
        release_memory()
    return model


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """docs with lang_pred and score for each row's whole text; columns of these names are replaced.

    Null texts and texts without a letter are 'und' with score 0. Every row stays.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score = model.predict(batch.column(text))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lang, score], names=[*kept, "lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return map_texts(docs, add, schema)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Rows of docs whose whole text the network takes to be in a known language. All columns stay as they are.

    Texts without a letter go. With no known language all others stay.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.accepts(batch.column(text))))

    return map_texts(docs, keep, docs.schema)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from two of three folds."""
    docs = table(spark, base, "documents").select("doc_id", "text", "lang")
    model = train(docs.filter(fold("doc_id", 3).isin(0, 2)))
    held_out = (fold("doc_id", 3) == 1).alias("held_out")
    return identify(docs.select("doc_id", "text", held_out), model).select("doc_id", "held_out", "lang_pred", "score")
