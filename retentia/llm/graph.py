"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.llm.tables import written


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame, folder: str, name: str = "components") -> DataFrame:
    """(node, root) for every node of a link but the roots themselves; a root is its component's smallest node.

    links: two long columns; direction, repeated links and links to itself don't
    matter. Alternates two steps until nothing changes: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours. Both are
    a grouped minimum and a join, so a node with very many links is split over
    tasks. Each round is written to `folder`, and their number grows with the
    logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns)
    links = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct(), folder, f"{name}-0")
    state, turn = None, 0
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state, turn = now, turn + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(_lowest(large), "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        links = written(small.select("link.*").filter("a > b").distinct(), folder, f"{name}-{turn}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def in_blocks(rows: DataFrame, group: list[str], key: str, per_block: int, weight: Column | str | None = None) -> DataFrame:
    """rows with blocks, the number of blocks that their group is dealt into, and block, their own.

    A block has about per_block rows, or so much weight.
    """
    total = F.count("*") if weight is None else F.sum(weight)
    sizes = rows.groupBy(*group).agg(F.ceil(total / per_block).cast("int").alias("blocks"))
    return rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(key), "blocks").cast("int"))


def in_tiles(rows: DataFrame) -> DataFrame:
    """Copies of rows for comparing all pairs of a group in tasks of bounded size.

    Every pair of blocks, and each block with itself, is a tile: tile_a <= tile_b.
    Group by these and the group's columns; two rows of a group then meet in a tile.
    """
    other = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return other.withColumns({"tile_a": F.least("block", "other"), "tile_b": F.greatest("block", "other")}).drop("other", "blocks")
