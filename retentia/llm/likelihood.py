"""Language-model scores of documents from a subword lattice, beside a word-count baseline."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm.lattice import PRIOR, PieceLattice, vocabulary_pieces
from retentia.llm.tables import fold, map_texts, shared_folder, table, written
from retentia.llm.text_arrays import words
from retentia.llm.word_table import least_frequent, word_counts

#: Most frequent words, looked up in memory; the others are joined. 16 MB at most.
FREQUENT = 1_000_000
#: Times that piece probabilities are estimated from all training words.
ROUNDS = 2
#: Distinct words that go through the lattice together, and their bytes at most (unless one batch has more).
TOGETHER, BYTES = 100_000, 4 << 20


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Joins small batches: the lattice works on all words of one length at a time."""
    held, rows, size = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows, size = rows + len(batch), size + batch.column("word").nbytes
        if rows >= TOGETHER or size >= BYTES:
            yield pa.Table.from_batches(held)
            held, rows, size = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def _bytes(own: pa.Table) -> list[bytes]:
    return own.column("word").cast(pa.binary()).to_pylist()


def fit_pieces(counts: DataFrame, pieces: list[bytes], rounds: int = ROUNDS) -> PieceLattice:
    """Unigram probabilities of existing vocabulary pieces from all distinct training words.

    The vocabulary's order gives the first scores (the r-th piece weighs 1/r).
    Each round sums how often each piece is used when every segmentation of a
    word counts by its probability. Each distinct word counts once: the pieces
    are there for words that training lacks, and those resemble rare words.
    """
    first = 1 / np.arange(1, len(pieces) + 1)
    model = PieceLattice(pieces, np.log(first / first.sum()))
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], model: PieceLattice = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(model.pieces))
            for own in _together(batches):
                total += model.expected_counts(_bytes(own), np.ones(len(own)))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "used"])

        found = counts.filter("n > 0").select("word").mapInArrow(expect, "piece long, used double").groupBy("piece").agg(F.sum("used").alias("used")).toArrow()
        used = np.full(len(pieces), PRIOR)
        used[found["piece"].to_numpy()] += found["used"].to_numpy()
        model = PieceLattice(pieces, np.log(used / used.sum()))
    return model


def score_documents(docs: DataFrame, training: Column, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under two models of the rows where `training` holds.

    Texts are words between white space, A-Z taken as a-z, and one end. Returns
    for each row: key, n_tokens (with the end), n_known (those that occur in
    training), train_tokens, base_score (smoothed word counts) and score (the
    subword lattice over the pieces of the vocabulary at `path`). Null texts
    count as empty. Each row is scored on its own, also if its key repeats.

    In the lattice a word that training has is also a piece of its own. Its
    count less a discount gives that piece's probability; what all discounts
    free goes to the segmentations into vocabulary pieces. The probabilities of
    all words and the end sum to 1. The discount follows from how many words
    occur once and twice.

    All words of all texts are counted, and each distinct word is scored once.
    Documents look up the FREQUENT most frequent words in memory; what remains
    is joined by the word's hash and added.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark)
    counts = written(word_counts(docs, training, text), folder, "counts")
    texts = docs.filter(training).count()
    total, distinct, once, twice = counts.agg(F.sum("n"), *(F.count_if(c) for c in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2))).first()
    discount = once / (once + 2 * twice) if once else 0.0
    freed = discount * distinct + 0.5
    total, distinct = (total or 0) + texts, distinct + (texts > 0)
    model = fit_pieces(counts, vocabulary_pieces(path))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _together(batches):
            split = model.log_probabilities(_bytes(own)) + np.log(freed)
            with np.errstate(divide="ignore"):  # words that training lacks have no piece of their own
                whole = np.log(np.maximum(own.column("n").to_numpy() - discount, 0))
            score = (np.logaddexp(whole, split) - np.log(total + 1)) / np.log(10)
            yield from own.drop_columns("word").append_column("lattice", pa.array(score)).to_batches()

    rated = written(counts.mapInArrow(rate, "hash long, n long, total long, lattice double"), folder, "rated")
    least = least_frequent(rated, FREQUENT)
    top = rated.filter(F.col("total") >= least).select("hash", "n", F.col("lattice").cast("float")).toArrow()
    order = np.argsort(top["hash"].to_numpy())
    known = spark.sparkContext.broadcast(tuple(top[c].to_numpy()[order] for c in ("hash", "n", "lattice")))
    smallest, end = np.log10(total + 0.5 * (distinct + 1)), (np.log10(texts + 0.5), np.log10((texts + 0.5) / (total + 1)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, n, lattice = known.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in words(batch.column("text")):
                own = block.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
                hit = hashes[at] == own if len(hashes) else np.zeros(len(own), bool)
                sums = np.zeros((3, len(own) + 1))
                found = at[hit]
                for k, values in enumerate((n[found] > 0, np.log10(n[found] + 0.5), lattice[found]) if len(found) else ()):
                    sums[k, 1:][hit] = values
                sums = np.cumsum(sums, axis=1)[:, block.offsets]
                rest = np.concatenate([[0], np.cumsum(~hit)])[block.offsets]
                ids = row + np.arange(block.last - block.first)
                row += len(ids)
                columns = [ids, np.diff(block.offsets) + 1, *np.diff(sums, axis=1)]
                others = pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(own[~hit]))
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(block.first, len(ids)), *map(pa.array, columns), others], names=["key", "row", "n_tokens", "known", "base", "lattice", "others"])

    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {own.schema['key'].dataType.simpleString()}, row long, n_tokens long, known double, base double, lattice double, others array<long>"
    looked = written(map_texts(own, look_up, schema), folder, "looked")
    joined = looked.select("row", F.explode("others").alias("hash")).join(rated.filter(F.col("total") < least), "hash")
    more = joined.groupBy("row").agg(F.count_if(F.col("n") > 0).alias("known2"), F.sum(F.log10(F.col("n") + 0.5)).alias("base2"), F.sum("lattice").alias("lattice2"))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return looked.drop("others").join(more, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (plus("known", "known2") + int(texts > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (plus("base", "base2") + float(end[0]) - F.col("n_tokens") * float(smallest)).alias("base_score"),
        (plus("lattice", "lattice2") + float(end[1])).alias("score"),
    )


def document_likelihoods(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Scores of all documents by models of four of five folds."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = score_documents(table(spark, base, "documents"), fold("doc_id", 5).isin(0, 2, 3, 4), path)
    return scores.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
