"""Near-duplicate documents: a prefix join over groups, with exact Jaccard similarity of word shingles."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from retentia.llm.graph import components, in_blocks, in_tiles
from retentia.llm.tables import map_texts, shared_folder, table, written
from retentia.llm.text_arrays import mix, words
from retentia.llm.word_table import least_frequent, repeated_words

#: Words, and shingles, whose frequency orders the shingles; all others count as rare. 12 MB at most for each.
FREQUENT = 1_000_000
#: Shingles counted together before a task passes on those that several documents hold.
TOGETHER = 4_000_000
#: Shingles of a block of whole sets; a task holds two blocks.
BLOCK = 500_000
#: Shingles of a block of sketches, each of which counts as SKETCH more; a task holds two blocks.
SKETCHES, SKETCH = 8_000_000, 1_000
#: So many candidates, of 48 bytes each, may be sent to all executors, which spares shuffling the texts.
BROADCAST = 1_000_000
#: Stands for a null key in joins.
NO_KEY = -(1 << 63)


@dataclass(frozen=True)
class Similarity:
    """Two documents link when 100 * common shingles >= percent * all shingles of both."""

    words: int
    percent: int

    def prefix(self, n: np.ndarray) -> np.ndarray:
        """So many of a document's rarest shingles contain one of every document that it links to."""
        return n - -(-n * self.percent // 100) + (n > 0)


@dataclass
class Frequencies:
    """How many times the values of some 64-bit hashes occur; hashes are sorted."""

    hashes: np.ndarray
    counts: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each hash, 0 where it is unknown."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.float32)
        own = hashes.view(np.int64)
        at = np.minimum(np.searchsorted(self.hashes, own), len(self.hashes) - 1)
        return np.where(self.hashes[at] == own, self.counts[at], np.float32(0))


@dataclass
class ShingleSets:
    """Distinct shingles of some documents, one document after the other, each in order of its hashes."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def identities(self) -> np.ndarray:
        """64 bits that are the same for equal sets."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.hashes ^ np.uint64(0x5851F42D4C957F2D)))])
        return mix(np.diff(sums[self.offsets]) + self.sizes.astype(np.uint64)).view(np.int64)

    def sketches(self) -> pa.Array:
        """Per set, how many shingles each of some buckets has: a power of two of buckets, with two to four shingles on average.

        Two sets have at most the sum of their smaller counts in common. A set
        with a count too large for a byte gets the largest one everywhere.
        """
        many = np.left_shift(1, np.log2(np.maximum(self.sizes, 2)).astype(np.int64) - 1)
        starts, own = np.concatenate([[0], np.cumsum(many)]), np.repeat(np.arange(len(many)), self.sizes)
        counts = np.bincount(starts[own] + (self.hashes & (many[own] - 1).astype(np.uint64)).astype(np.int64), minlength=starts[-1])
        for i in np.unique(np.searchsorted(starts, np.flatnonzero(counts > 255), "right")) - 1:
            counts[starts[i] : starts[i + 1]] = 255
        data = counts.astype(np.uint8)
        return pa.array([data[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())

    def arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), pa.array(self.hashes.view(np.int64)))


def shingle_sets(texts: pa.Array, n: int, frequent: Frequencies | None = None) -> Iterator[tuple[int, ShingleSets]]:
    """Yields (first document, sets) block by block; a text of fewer than n words is one shingle.

    frequent: counts of words. A shingle weighs the count of its rarest word: it
    can't occur oftener, and the weight is the same everywhere.
    """
    for block in words(texts):
        count, hashes = np.diff(block.offsets), block.hashes
        weight = frequent.of(hashes) if frequent else np.zeros(len(hashes), np.float32)
        many = np.where(count >= n, count - n + 1, np.minimum(count, 1))
        owner = np.repeat(np.arange(len(count)), many)
        at = block.offsets[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
        mixed, weights, ends = np.zeros(len(owner), np.uint64), np.full(len(owner), np.inf, np.float32), block.offsets[1:][owner]
        for k in range(n):
            inside = at + k < ends
            place = np.where(inside, at + k, 0)
            mixed += np.where(inside, hashes[place] * np.uint64(mix(np.array([k + 1]))[0] | np.uint64(1)), np.uint64(k + 1))
            weights = np.minimum(weights, np.where(inside, weight[place], np.inf))
        mixed = mix(mixed)
        order = np.lexsort((mixed, owner))
        owner, mixed, weights = owner[order], mixed[order], weights[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (mixed[1:] != mixed[:-1])
        owner = owner[new]
        yield block.first, ShingleSets(mixed[new], weights[new], np.searchsorted(owner, np.arange(len(count) + 1)))


def repeated_shingles(docs: DataFrame, n: int) -> DataFrame:
    """(hash, total) of the shingles that several documents of some task hold, such as those of a common passage.

    A cheap count for ordering shingles: rare ones may be missing or counted too low.
    """

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes, total = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(hashes[total > 1].view(np.int64)), pa.array(total[total > 1])], names=["hash", "total"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, sets in shingle_sets(batch.column("text"), n):
                held.append(sets.hashes)
                size += len(sets.hashes)
                if size > TOGETHER:
                    yield repeated(held)
                    held, size = [], 0
        if held:
            yield repeated(held)

    return map_texts(docs.select("text"), count, "hash long, total long").groupBy("hash").agg(F.sum("total").alias("total"))


def _most_frequent(counts: DataFrame) -> Broadcast:
    """The FREQUENT most frequent hashes of (hash, total), for all tasks."""
    top = counts.filter(F.col("total") >= least_frequent(counts, FREQUENT)).select("hash", F.col("total").cast("float").alias("weight")).toArrow()
    order = np.argsort(top["hash"].to_numpy())
    return counts.sparkSession.sparkContext.broadcast(Frequencies(top["hash"].to_numpy()[order], top["weight"].to_numpy()[order]))


def _signatures(docs: DataFrame, rule: Similarity, frequent: Broadcast, repeated: Broadcast) -> DataFrame:
    """Per document: key, n (its shingles), same (equal for equal sets), prefix, the group of equal prefix and size, and sketch.

    The prefix takes shingles that documents are known to share last, so that a
    passage in many documents doesn't bring these together.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), rule.words, frequent.value):
                sizes, own = sets.sizes, np.repeat(np.arange(len(sets.sizes)), sets.sizes)
                order = np.lexsort((sets.hashes, sets.weights, repeated.value.of(sets.hashes), own))
                chosen = order[np.arange(len(order)) - sets.offsets[own] < rule.prefix(sizes)[own]]
                prefixes = ShingleSets(sets.hashes[chosen], sets.weights[chosen], np.concatenate([[0], np.cumsum(rule.prefix(sizes))]))
                group = mix(prefixes.identities().view(np.uint64) + sizes.astype(np.uint64)).view(np.int64)
                columns = [pa.array(sizes), pa.array(sets.identities()), prefixes.arrow(), pa.array(group), sets.sketches()]
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(first, len(sizes)), *columns], names=["key", "n", "same", "prefix", "group", "sketch"])

    return map_texts(docs, sign, "key long, n long, same long, prefix array<long>, group long, sketch binary")


def _bands(rule: Similarity) -> Column:
    """The two size bands of a set of n shingles; sets that link have a band in common."""
    size = F.floor(F.log("n") / -math.log(rule.percent / 100)) if rule.percent < 100 else F.col("n")
    return F.array(size, size + 1)


def _candidates(signed: DataFrame, rule: Similarity, folder: str) -> DataFrame:
    """(group, cluster): every two groups that may hold linked documents are in one cluster.

    Groups that share a prefix shingle and may be similar by size are chained to
    the smallest of them, so a shingle in many documents makes no pairs.
    """
    postings = signed.filter("n > 0").select("group", "n", F.explode("prefix").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("shingle")
    postings = written(postings.join(shared, "shingle").select("shingle", "group", F.explode(_bands(rule)).alias("size")).distinct(), folder, "postings")
    lowest = postings.groupBy("shingle", "size").agg(F.min("group").alias("low"))
    chained = postings.join(lowest, ["shingle", "size"]).filter("group <> low").select("group", "low").distinct()
    return components(chained, folder, "clusters").select(F.col("node").alias("group"), F.col("root").alias("cluster"))


def _met(rows: DataFrame) -> DataFrame:
    """Rows that share their cluster with others."""
    return rows.join(rows.groupBy("cluster").agg(F.count("*").alias("members")).filter("members > 1").select("cluster"), "cluster")


def _linked(tile: pa.Table, rule: Similarity, common: Callable[[int, np.ndarray], np.ndarray]) -> pa.Table:
    """(same, root) of the sets of a tile that link, directly or over others, without listing all pairs.

    common(i, others): how many shingles set i has in common with each of the others.
    """
    ids, sizes, block = (tile[c].to_numpy() for c in ("same", "n", "block"))
    across = tile["tile_a"][0].as_py() != tile["tile_b"][0].as_py()
    roots, unseen = ids.copy(), np.ones(len(ids), bool)
    for start in np.argsort(ids):
        front = [start] if unseen[start] else []
        unseen[start] = False
        while front:
            at = front.pop()
            roots[at] = ids[start]
            others = np.flatnonzero(unseen & (block != block[at]) if across else unseen)
            links = others[(100 + rule.percent) * common(at, others) >= rule.percent * (sizes[others] + sizes[at])]
            unseen[links] = False
            front.extend(links)
    some = roots != ids
    return pa.table({"same": ids[some], "root": roots[some]})


def _compare_sketches(rule: Similarity):
    """Finds the sets of a tile that may link: sketches tell how many shingles two sets have in common at most."""

    def compare(tile: pa.Table) -> pa.Table:
        sketches = tile["sketch"].to_pylist()
        buckets = min(map(len, sketches))
        # A sketch of more buckets folds onto fewer.
        counts = np.stack([np.frombuffer(x, np.uint8).reshape(-1, buckets).sum(0, dtype=np.uint16) for x in sketches])
        return _linked(tile, rule, lambda at, others: np.minimum(counts[others], counts[at]).sum(1, dtype=np.int64))

    return compare


def _verify(rule: Similarity):
    """Finds the sets of a tile that link."""

    def verify(tile: pa.Table) -> pa.Table:
        # Rows that repeat key and text come once each.
        tile = tile.take(np.unique(tile["same"].to_numpy(), return_index=True)[1])
        sizes = tile["n"].to_numpy()
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        _, tokens = np.unique(tile["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        order = np.argsort(tokens, kind="stable")
        holders = np.repeat(np.arange(len(sizes)), sizes)[order]
        begin = np.searchsorted(tokens[order], np.arange(tokens.max() + 2))

        def common(at: int, others: np.ndarray) -> np.ndarray:
            own = tokens[offsets[at] : offsets[at + 1]]
            own = own[begin[own + 1] - begin[own] > 1]
            many = begin[own + 1] - begin[own]
            places = np.repeat(begin[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
            return np.bincount(holders[places], minlength=len(sizes))[others]

        return _linked(tile, rule, common)

    return verify


def _to_verify(classes: DataFrame, rule: Similarity, folder: str) -> DataFrame:
    """Classes in clusters of those that may link by their sketches, directly or over others."""
    near = _met(classes.withColumn("cluster", F.explode(F.transform(_bands(rule), lambda band: F.xxhash64("cluster", band)))))
    tiles = in_tiles(in_blocks(near.select("cluster", "same", "n", "sketch"), ["cluster"], "same", SKETCHES, F.col("n") + SKETCH))
    possible = components(tiles.groupBy("cluster", "tile_a", "tile_b").applyInArrow(_compare_sketches(rule), "same long, root long"), folder, "possible")
    found = classes.select("same", "n", "key").join(possible.withColumnRenamed("node", "same"), "same", "left")
    return _met(found.select(F.coalesce("root", "same").alias("cluster"), "same", "n", "key"))


def near_duplicates(docs: DataFrame, rule: Similarity, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_shingles, component_id, same (equal for equal shingle sets) and root (of the linked sets).

    A document is the set of its word shingles, words lying between white space
    and A-Z taken as a-z; one of fewer words is one shingle. Documents link by
    `rule`, exactly; component_id is the smallest key that is reachable over
    links. Documents without words link with nothing. Rows that repeat a key are
    documents of their own. The key is a whole number; other columns aren't used.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark)
    own = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    counts = written(repeated_words(own), folder, "counts")
    shared = written(repeated_shingles(own, rule.words), folder, "shared")
    signed = written(_signatures(own, rule, _most_frequent(counts), _most_frequent(shared)), folder, "signed")

    clusters = _candidates(signed, rule, folder)
    classes = signed.filter("n > 0").groupBy("group", "same", "n").agg(F.min(F.coalesce("key", F.lit(NO_KEY))).alias("key"), F.first("sketch").alias("sketch"))
    classes = written(_met(classes.join(clusters, "group", "left").withColumn("cluster", F.coalesce("cluster", "group"))), folder, "met")
    classes = written(_to_verify(classes, rule, folder), folder, "classes")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(0, np.int64)
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), rule.words):
                part, found = batch.slice(first, len(sets.sizes)), sets.identities()
                # A key can repeat, with another text or with the same one, which a task sends once to each cluster.
                place = mix(found.view(np.uint64) ^ mix(part.column("cluster").to_numpy().view(np.uint64))).view(np.int64)
                right = np.flatnonzero((found == part.column("same").to_numpy()) & ~np.isin(place, sent))
                right = right[np.unique(place[right], return_index=True)[1]]
                sent = np.concatenate([sent, place[right]])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in placed), sets.arrow()], names=[*placed, "shingles"]).take(pa.array(right))

    placed = ["cluster", "same", "n", "block", "blocks"]
    wanted = in_blocks(classes, ["cluster"], "same", BLOCK, "n")
    if classes.count() <= BROADCAST:  # else both sides are shuffled by key
        wanted = F.broadcast(wanted)
    texts = own.select(F.coalesce("key", F.lit(NO_KEY)).alias("key"), "text").join(wanted, "key").select(*placed, "text")
    sets = map_texts(texts, collect, texts.select(*placed).schema.add("shingles", ArrayType(LongType())))
    links = in_tiles(sets).groupBy("cluster", "tile_a", "tile_b").applyInArrow(_verify(rule), "same long, root long")
    roots = components(links, folder, "links").withColumnRenamed("node", "same")

    known = signed.select("key", F.col("n").alias("n_shingles"), "same").join(roots, "same", "left").withColumn("root", F.coalesce("root", "same"))
    lowest = known.filter("n_shingles > 0").groupBy("root").agg(F.min("key").alias("low"))
    return known.join(lowest, "root", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("low", "key")).otherwise(F.col("key")).alias("component_id"), "same", "root"
    )


def without_duplicates(docs: DataFrame, rule: Similarity, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with one document of each group of linked ones: the one with the smallest key. All columns stay as they are.

    Documents without words stay. Rows that repeat both key and shingles are one document.
    """
    found = near_duplicates(docs, rule, key, text).select(F.coalesce(key, F.lit(NO_KEY)).alias("key"), "n_shingles", "same", "root")
    first = found.filter("n_shingles > 0").groupBy("root").agg(F.min(F.struct("key", "same")).alias("first")).select("first.*")
    chosen = first.unionByName(found.filter("n_shingles = 0").select("key", "same").distinct())

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sets in shingle_sets(batch.column("text"), rule.words):
                part = batch.slice(at, len(sets.sizes))
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("key"), pa.array(sets.identities())], names=["row", "key", "same"])

    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"))
    rows = map_texts(rows, identify, rows.select("row", "key").schema.add("same", "long"))
    return rows.join(chosen, ["key", "same"], "left_semi").dropDuplicates(["key", "same"]).select("row.*")


def document_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose sets of three-word shingles are similar by 0.9 or more."""
    return near_duplicates(table(spark, base, "documents"), Similarity(3, 90)).select("doc_id", "n_shingles", "component_id")
