"""Toxicity scores: a convolutional classifier over hashed words, calibrated by language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm.convolution import ConvolutionalClassifier
from retentia.llm.tables import fold, map_texts, release_memory, shared_folder, table, written
from retentia.llm.text_arrays import NOT_ALPHANUMERIC, words

#: A score from here on counts as toxic, in every language.
THRESHOLD = 0.3
#: Hash buckets of words, and again of word beginnings.
BUCKETS = 1 << 15
#: A word is embedded as itself plus its first bytes, which inflected forms share.
STEM_BYTES = 5
#: Words of a window. Windows cover the whole text and overlap by a filter's width.
WINDOW = 126
OVERLAP = 2
#: Texts of more windows than this are learned from those windows that decide their score.
LONG = 32
#: Bytes of text that fit one copy of the network.
TOGETHER = 16 << 20
#: Changes of weights are added up in steps of 1 / SCALE.
SCALE = 1 << 24
#: Steps between 0 and 1 in which thresholds are looked for.
LEVELS = 10_000
#: Languages, the most frequent ones, that may have a threshold of their own. All others share one.
LANGUAGES = 256


def word_windows(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yields (first document, windows (n, WINDOW + OVERLAP, 2), windows of each document, its words' buckets and counts)."""
    for block in words(texts, NOT_ALPHANUMERIC):
        ids = np.zeros((len(block.hashes) + 1, 2), np.int32)
        ids[1:, 0] = block.hashes % np.uint64(BUCKETS) + np.uint64(1)
        ids[1:, 1] = block.prefix_hashes(STEM_BYTES) % np.uint64(BUCKETS) + np.uint64(1 + BUCKETS)
        counts = np.diff(block.offsets)
        many = np.maximum(1, -(-counts // WINDOW))
        owner = np.repeat(np.arange(len(counts)), many)
        begin = block.offsets[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)) * WINDOW
        at = begin[:, None] + np.arange(WINDOW + OVERLAP)
        yield block.first, ids[np.where(at < block.offsets[1:][owner][:, None], at + 1, 0)], many, counts


@dataclass
class ToxicityModel:
    network: ConvolutionalClassifier
    #: (languages, buckets): log-likelihood of a word in each language of the training texts.
    language: np.ndarray
    #: Raw score from which a text of each language counts as toxic.
    thresholds: np.ndarray

    def raw(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Uncalibrated probability and likeliest language (a number) of each whole text."""
        scores, languages = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for first, ids, many, counts in word_windows(texts):
            if not len(many):
                continue
            begin = np.cumsum(many) - many
            features = np.maximum.reduceat(self.network.pooled(ids), begin)
            part = slice(first, first + len(many))
            scores[part] = np.where(counts > 0, self.network.probabilities(features)[:, 1], 0)
            seen = np.stack([table[ids[:, :WINDOW, 0]].sum(axis=1) for table in self.language])
            languages[part] = np.add.reduceat(seen, begin, axis=1).argmax(axis=0)
        return scores, languages

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability-like scores, stretched so that each language's own threshold lies at THRESHOLD."""
        raw, languages = self.raw(texts)
        cut = self.thresholds[languages]
        return np.where(raw < cut, THRESHOLD * raw / cut, THRESHOLD + (1 - THRESHOLD) * (raw - cut) / (1 - cut))


def train(docs: DataFrame, labels: DataFrame, rounds: int = 3) -> ToxicityModel:
    """Learn from every labelled text, however many there are.

    docs: doc_id, text and lang (which names the groups that get a threshold
    each); labels: doc_id and toxic (0 or 1). Four fifths of the texts fit the
    network, the rest set the thresholds; equal texts are in the same part. The
    labelled texts are written to the shared folder. With no examples of both
    labels every text scores the share of toxic rows.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    known = docs.filter("text IS NOT NULL").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    # A merge deals the texts by their ids, so every part is a random share of them, and the same one when run again.
    known = _likely_in(known, labels).join(labels.hint("merge"), "doc_id").drop("doc_id")
    known = known.withColumns({"place": F.xxhash64("text"), "bytes": F.octet_length("text")}).withColumn("fitted", F.pmod("place", F.lit(5)) > 0)
    texts = written(known.sortWithinPartitions("place", "toxic", "lang"), shared_folder(docs.sparkSession), "labelled")
    sizes = {(r.fitted, r.toxic): r for r in texts.groupBy("fitted", "toxic").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).collect()}
    names = [r.lang for r in texts.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()] or [""]
    network = ConvolutionalClassifier(2 * BUCKETS + 1, 2, widths=(1, 2, 3), filters=8, dimensions=8)
    network.weights["embedding"] *= 0.1
    model = ToxicityModel(network, np.zeros((len(names), BUCKETS + 1), np.float32), np.full(len(names), 0.5))
    totals = np.array([sum(r.n for (_, toxic), r in sizes.items() if toxic == label) for label in (0, 1)])
    if not totals.all():
        network.weights["out"][:] = 0
        network.weights["out_bias"][1] = 20 * (totals[1] / totals.sum() - 0.5) if totals.any() else -20
        return model
    fitted = np.array([sizes[True, label].n if (True, label) in sizes else 0 for label in (0, 1)])
    seen, holds = _counted(texts, names)
    model.language = np.log(seen / seen.sum(axis=1, keepdims=True)).astype(np.float32)
    model.language[:, 0] = 0
    network.weights["embedding"][1:, 0] = _evidence(holds, fitted)
    # Small tables make one part, large ones many; a part too small would teach only its own texts.
    parts = max(1, sum(r.bytes for (own, _), r in sizes.items() if own) // TOGETHER)
    importance = fitted.sum() / (2 * np.maximum(fitted, 1))
    for k in range(rounds):
        _fit_round(network, texts.filter("fitted").select("text", "toxic").coalesce(parts), importance, 0.005 * (1 - k / rounds))
    _calibrate(model, texts.filter("NOT fitted"), names)
    release_memory()
    return model


def _likely_in(docs: DataFrame, others: DataFrame) -> DataFrame:
    """Docs whose doc_id occurs in others, and a few more. A join after it moves few texts in vain.

    One bit for each hash of an id is broadcast, 4 MB at most.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 25))
    bucket, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = others.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), 1)), 16, 10).cast("int")
    found = docs.withColumn("bucket", bucket).join(F.broadcast(marks), "bucket")
    return found.filter(F.getbit(byte, (place % 8).cast("int")) == 1).select(*docs.columns)


def _counted(texts: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of each word by language, and by label the fitted texts that hold each symbol; one is added to all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, holds = np.zeros((len(names), BUCKETS + 1), np.int64), np.zeros((2, 2 * BUCKETS + 1), np.int64)
        for batch in batches:
            group = np.array([number.get(name, -1) for name in batch.column("lang").to_pylist()])
            toxic, fitted = batch.column("toxic").to_numpy(), batch.column("fitted").to_numpy(zero_copy_only=False)
            for first, ids, many, _ in word_windows(batch.column("text")):
                owner = np.repeat(np.arange(first, first + len(many)), many)
                own = ids[:, :WINDOW]
                for g in set(group[owner].tolist()) - {-1}:
                    seen[g] += np.bincount(own[group[owner] == g, :, 0].ravel(), minlength=BUCKETS + 1)
                held = np.unique(owner[:, None, None] * holds.shape[1] + own)
                text, symbol = np.divmod(held, holds.shape[1])
                for label in (0, 1):
                    holds[label] += np.bincount(symbol[fitted[text] & (toxic[text] == label)], minlength=holds.shape[1])
        for kind, table in enumerate((seen, holds)):
            row, at = np.nonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), kind)), pa.array(row), pa.array(at), pa.array(table[row, at])], names=["kind", "row", "at", "n"])

    number = {name: i for i, name in enumerate(names)}
    parts = map_texts(texts.select("text", "lang", "toxic", "fitted"), count, "kind long, row long, at long, n long")
    found = parts.groupBy("kind", "row", "at").agg(F.sum("n").alias("n")).toArrow()
    kind, row, at, n = (found[c].to_numpy() for c in ("kind", "row", "at", "n"))
    seen, holds = np.ones((len(names), BUCKETS + 1)), np.ones((2, 2 * BUCKETS + 1))
    for k, table in enumerate((seen, holds)):
        table[row[kind == k], at[kind == k]] += n[kind == k]
    seen[:, 0] = 1
    return seen, holds


def _evidence(holds: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Starting value of one dimension: how much oftener, in logs, toxic texts hold each symbol than others do."""
    totals = texts + 2.0
    odds = np.log(holds[1] / totals[1]) - np.log(holds[0] / totals[0])
    unseen = np.log(totals[0] / totals[1])
    return np.maximum(odds - max(unseen, 0), 0)[1:] / 4


def _fit_round(network: ConvolutionalClassifier, texts: DataFrame, importance: np.ndarray, rate: float) -> None:
    """Change the network by what all texts teach: each TOGETHER bytes of them fit a copy of it, and the copies' changes are averaged.

    A row of weights is averaged over the copies that changed it, so a word that
    only few of them know keeps what they learned. Sums are of whole numbers and
    don't depend on the order of the tasks.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, copies = np.zeros(start.shape, np.int64), np.zeros(len(start), np.int64)
        for rows in _together(batches, network):
            own = replace(network, weights={k: w.copy() for k, w in network.weights.items()})
            parts = _by_length(rows)
            own.fit(parts, max(2, min(14, 134 // len(parts))), rate, importance=importance)
            change = np.rint((own.rows() - start) * SCALE).astype(np.int64)
            total += change
            copies += change.any(axis=1)
        at = np.flatnonzero(copies)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(copies[at]), *(pa.array(total[at, i]) for i in range(total.shape[1]))], names=["at", "copies", *columns])

    start = network.rows()
    columns = [f"change{i}" for i in range(start.shape[1])]
    parts = map_texts(texts, fit, ", ".join(f"{c} long" for c in ("at", "copies", *columns)))
    found = parts.groupBy("at").agg(*(F.sum(c).alias(c) for c in ("copies", *columns))).toArrow()
    change = np.stack([found[c].to_numpy() for c in columns], axis=1) / found["copies"].to_numpy()[:, None] / SCALE
    after = start.copy()
    after[found["at"].to_numpy()] += change.astype(np.float32)
    network.set_rows(after)


def _together(batches: Iterator[pa.RecordBatch], network: ConvolutionalClassifier) -> Iterator[list[tuple[np.ndarray, int]]]:
    """Lists of (word ids, label) of about TOGETHER bytes of text each; a last one of under half of that joins the one before."""
    held, size, ready = [], 0, []
    for batch in batches:
        labels = batch.column("toxic").to_pylist()
        for first, ids, many, _ in word_windows(batch.column("text")):
            for i, own in enumerate(np.split(ids, np.cumsum(many)[:-1])):
                held.append((_telling(own, network), labels[first + i]))
        size += batch.column("text").nbytes
        if size >= TOGETHER:
            if ready:
                yield ready
            held, size, ready = [], 0, held
    if size < TOGETHER // 2:
        held, ready = ready + held, []
    yield from (rows for rows in (ready, held) if rows)


def _telling(windows: np.ndarray, network: ConvolutionalClassifier) -> np.ndarray:
    """Word ids of a text. Of a very long one only the windows where some filter responds most: the others teach nothing."""
    if len(windows) <= LONG:
        return windows[:, :WINDOW].reshape(-1, 2)
    best = windows[np.unique(network.pooled(windows, rectified=False).argmax(axis=0))]
    return np.pad(best, [(0, 0), (0, OVERLAP), (0, 0)]).reshape(-1, 2)


def _by_length(rows: list[tuple[np.ndarray, int]], positions: int = 16_384) -> list[tuple[np.ndarray, np.ndarray]]:
    """Batches of texts of similar length, each padded to its longest."""
    rows, out = sorted(rows, key=lambda r: len(r[0])), []
    while rows:
        n = max(1, min(64, positions // len(rows[-1][0])))
        part, rows = rows[-n:], rows[:-n]
        ids = np.zeros((len(part), len(part[-1][0]), 2), np.int32)
        for i, (own, _) in enumerate(part):
            ids[i, : len(own)] = own
        out.append((ids, np.array([label for _, label in part])))
    return out


def _calibrate(model: ToxicityModel, texts: DataFrame, names: list[str]) -> None:
    """Give each language the threshold of best F1 over the texts, midway to the next lower score.

    The score's scale is shared by all languages, so one with few examples of a
    label starts from the threshold that is best over all.
    """

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level = np.minimum(model.raw(batch.column("text"))[0] * LEVELS, LEVELS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), pa.array(level)], names=["lang", "toxic", "level"])

    def best(counts: np.ndarray) -> float:
        level = np.flatnonzero(counts.any(axis=0))[::-1]
        hits, taken = np.cumsum(counts[1, level]), np.cumsum(counts[:, level].sum(axis=0))
        k = int((2 * hits / (taken + hits[-1])).argmax())
        below = level[k + 1] + 1 if k + 1 < len(level) else 0
        return float(np.clip((level[k] + below) / 2 / LEVELS, 0.02, 0.98))

    found = map_texts(texts.select("text", "lang", "toxic"), levels, "lang string, toxic int, level long")
    number = F.coalesce(F.array_position(F.lit(names), F.col("lang")), F.lit(0)).alias("number")
    counts = np.zeros((len(names) + 1, 2, LEVELS), np.int64)
    for r in found.groupBy(number, "toxic", "level").count().collect():
        counts[r.number, r.toxic, r.level] = r["count"]
    if counts.sum(axis=(0, 2)).all():
        model.thresholds[:] = best(counts.sum(axis=0))
    for i, own in enumerate(counts[1:]):
        if own.sum(axis=1).min() >= 20:
            model.thresholds[i] = best(own)


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """docs with score and predicted (1 from THRESHOLD on) for each whole text; columns of these names are replaced.

    Null texts and texts without words score 0. Every row stays.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(batch.column(text))
            new = [pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], names=[*kept, "score", "predicted"])

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    return map_texts(docs, add, docs.select(*kept).schema.add("score", "double").add("predicted", "integer"))


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Rows of docs that score below THRESHOLD. All columns stay as they are."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return score_documents(rows, model).filter("predicted = 0").select("row.*")


def training_labels(spark: SparkSession, base: str) -> DataFrame:
    """Toxic labels without the held-out fold; a document labelled twice counts as toxic if either says so."""
    return table(spark, base, "labels").filter(fold("doc_id", 4).isin(0, 1, 3)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds."""
    docs = table(spark, base, "documents")
    model = train(docs, training_labels(spark, base))
    return score_documents(docs.select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out")), model).select("doc_id", "held_out", "score", "predicted")
