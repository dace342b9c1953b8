"""Merkle manifest of a table: nodes labelled with the interval of leaves below them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia.llm.tables import shared_folder, table, written

#: Consecutive nodes under one parent.
RUN = 8
NO_PATH = "array<struct<left: string, right: string>>"
FAMILY = "array<struct<lo: long, hi: long, digest: string>>"


@dataclass
class Manifest:
    """root: digest of the whole table, null if it has no rows.

    proofs: row (the given columns), leaf, subroot (the digest of its group) and
    path: for each step up to the root the joined digests of the nodes to the
    left and right in the same run.
    """

    root: str | None
    proofs: DataFrame


def digest(*values: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the joined values."""
    return F.sha2(F.concat(*values), 256)


def record_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes, so that no two rows join to the same text."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def proof_digest(path: Column) -> Column:
    """Digest of all sibling digests of a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(path: Column, leaf: Column) -> Column:
    """The root that a leaf digest gives with the siblings of a path."""
    return F.aggregate(path, leaf, lambda own, step: digest(step["left"], own, step["right"]))


def build(rows: DataFrame, leaf: Column, group: Column, order: list[str]) -> Manifest:
    """Merkle tree of rows: a tree for each group, and one over the groups' roots.

    Leaves of a group stand in the order of the given columns, groups in the
    order of their text, null first. Every RUN consecutive nodes become one,
    until one is left. Repeated rows are leaves of their own; a group with one
    row has that leaf as its root.
    """
    folder = shared_folder(rows.sparkSession)
    # Null comes before the empty text, and both are ordinary keys of joins.
    named = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = rows.select(named.alias("group"), F.struct("*").alias("row"), leaf.alias("digest"))
    levels = _levels(_ranked(leaves, [F.col("row")[c] for c in order], folder, "leaves"), folder, "level")
    subroots = _roots(levels)
    above = subroots.select(F.lit("").alias("group"), F.struct("group", "level", "last").alias("row"), "digest")
    top = _levels(_ranked(above, [F.col("row.group")], folder, "subroots"), folder, "top")
    root = _roots(top).withColumn("subroot", F.lit("")).withColumn("path", F.array().cast(NO_PATH))
    starts = _paths(top, root).select("row.*", F.col("digest").alias("subroot"), "path")
    proofs = _paths(levels, written(starts, folder, "starts")).select("row", F.col("digest").alias("leaf"), "subroot", "path")
    found = root.first()
    return Manifest(found and found["digest"], proofs)


def _ranked(rows: DataFrame, order: list[Column], folder: str, name: str) -> DataFrame:
    """rows as nodes: lo = hi = place in their group, gapless from 0, and last, the largest place of the group.

    Rows are sorted over all tasks by ranges. Places within a task are then
    moved on by the number of rows that its group has in earlier tasks, so no
    group has to fit one task, nor do copies of one row.
    """
    keys = ["group", *order, "digest", "draw"]
    spread = rows.withColumn("draw", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = written(spread.drop("draw").withColumn("place", F.monotonically_increasing_id()), folder, name)
    placed = placed.withColumn("task", F.shiftright("place", 33))
    parts = placed.groupBy("group", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("group")
    earlier = F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("group", "task", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), (F.sum("n").over(whole) - 1).alias("last"))
    lo = F.col("place") + F.col("shift")
    return placed.join(parts, ["group", "task"]).select("group", lo.alias("lo"), lo.alias("hi"), "last", "digest", "row")


WHOLE = "lo = 0 and hi = last"


def _levels(leaves: DataFrame, folder: str, name: str) -> list[DataFrame]:
    """The leaves and each level above them; a node holds its interval and the run of nodes that it joins."""
    levels, width = [leaves], 1
    longest = leaves.agg(F.max("last")).first()[0] or 0
    while width <= longest:
        width *= RUN
        runs = levels[-1].filter(f"not ({WHOLE})").groupBy("group", F.expr(f"lo div {width}L").alias("bucket"))
        run = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("run")
        nodes = runs.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max("last").alias("last"), run)
        levels.append(written(nodes.drop("bucket").withColumn("digest", F.sha2(F.array_join("run.digest", ""), 256)), folder, f"{name}-{len(levels)}"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The node of each group that covers all its leaves."""
    found = [nodes.filter(WHOLE).select("group", F.lit(k).alias("level"), "last", "digest") for k, nodes in enumerate(levels)]
    out = found[0]
    for nodes in found[1:]:
        out = out.union(nodes)
    return out


def _paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Leaves with the subroot and path of their group's root, prolonged by one step for each level below it.

    From the top down each node joins the one whose interval contains its own.
    Candidates share a bucket of leaves as wide as the parent. The siblings are
    the parent's run without the node's own interval.
    """
    held = None
    for k in reversed(range(len(levels))):
        # A root is held by itself: it has no family, and its path is known.
        own = roots.filter(F.col("level") == k).select("group", F.lit(0).cast("long").alias("from"), F.col("last").alias("to"), F.array().cast(FAMILY).alias("family"), "subroot", "path")
        holders = own if held is None else own.union(held.select("group", "lo", "hi", "run", "subroot", "path"))
        bucket = lambda c, width=RUN ** (k + 1): F.expr(f"{c} div {width}L")
        pairs = levels[k].withColumn("bucket", bucket("lo")).join(holders.withColumn("bucket", bucket("`from`")), ["group", "bucket"]).filter("`from` <= lo and hi <= to")
        joined = lambda keep: F.array_join(F.transform(F.filter("family", keep), lambda node: node["digest"]), "")
        step = F.struct(joined(lambda node: node["hi"] < F.col("lo")).alias("left"), joined(lambda node: node["lo"] > F.col("hi")).alias("right"))
        path = F.when(F.size("family") == 0, F.col("path")).otherwise(F.concat(F.array(step), F.col("path")))
        held = pairs.select("group", "lo", "hi", "digest", "subroot", path.alias("path"), "run" if k else "row")
    return held


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Digests and proofs of all documents, and which of them verify after a third had their capitals lowered."""
    docs, columns = table(spark, base, "documents"), ["doc_id", "source", "lang", "n_chars"]
    leaf = lambda text: record_digest(*(F.col(c) for c in columns), text)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), F.when(altered, leaf(lowered)).alias("altered"))
    tree = build(rows, F.col("leaf"), F.col("lang"), ["doc_id"])
    found = tree.proofs.withColumn("folded_root", folded(F.col("path"), F.coalesce("row.altered", "leaf")))
    root = F.lit(tree.root).cast("string")
    return found.select("row.doc_id", "leaf", "subroot", root.alias("root"), proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == root).alias("verified"))
