"""Allow and block rules for URLs, matched in one sorted sweep."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm.tables import table

#: host, path, action. A rule covers its host and all subdomains where the path begins with the rule's.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Sorts after every continuation of a prefix.
LAST = "\U0010ffff"
#: Keys sampled for each range.
SAMPLED = 50


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next / ? or #, with A-Z in lower case; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each with a dot after it: a domain's key begins the keys of its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """pages with host, path, rule (host + path, or null) and verdict; columns of these names are replaced.

    rules: host, path, action. The longest matching rule wins, then the one with
    the longer host, then 'block' over 'allow'. Every row stays, also those with
    a null url, which no rule covers.

    Host keys turn each rule into an interval. Rules and pages are dealt into key
    ranges by sampled splitters, a rule into each range that it touches, and read
    in key order. A host that fills several ranges is spread over them.
    """
    spark = pages.sparkSession
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    keyed = pages.select(F.struct(*kept).alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).withColumn("key", host_key(F.col("host")))
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sample = sorted(r[0] for r in keyed.select("key").orderBy(F.rand(5)).limit(ranges * SAMPLED).collect())
    splitters = sample[SAMPLED - 1 :: SAMPLED][: ranges - 1]

    @F.pandas_udf("int")
    def range_of(keys: pd.Series, draw: pd.Series) -> pd.Series:
        low = [bisect_left(splitters, k) for k in keys]
        high = [bisect_right(splitters, k) for k in keys]
        return pd.Series([a + int(d * (b - a + 1)) for a, b, d in zip(low, high, draw, strict=True)], dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_of(keys: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_left(splitters, k), bisect_right(splitters, k + LAST) + 1)) for k in keys])

    wanted = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "action").withColumn("key", host_key(F.col("host")))
    wanted = wanted.withColumn("range", F.explode(ranges_of("key"))).withColumn("kind", F.lit(0))
    both = keyed.withColumn("range", range_of("key", F.rand(6))).withColumn("kind", F.lit(1)).unionByName(wanted, allowMissingColumns=True)
    ordered = both.repartition(ranges, "range").sortWithinPartitions("range", "key", "kind", "path", "action")
    schema = ordered.select("row", "host", "path").schema.add("rule", "string").add("verdict", "string")
    return ordered.mapInArrow(lambda batches: _sweep(batches, default), schema).select("row.*", "host", "path", "rule", "verdict")


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Read rules and pages in key order. The stack holds the rules of the domains around the current key, outermost first."""
    current, stack = None, []
    for batch in batches:
        rules, verdicts = [], []
        columns = (batch.column(c).to_pylist() for c in ("range", "key", "kind", "host", "path", "action"))
        for where, key, kind, host, path, action in zip(*columns, strict=True):
            if where != current:
                current, stack = where, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if kind == 0:
                if not stack or stack[-1][0] != key:
                    stack.append((key, host, [], []))
                stack[-1][2].append(path)
                stack[-1][3].append(action)
                continue
            found = [(len(host) + len(paths[i]), len(host), host + paths[i], actions[i]) for _, host, paths, actions in stack if (i := _longest_prefix(paths, path)) is not None]
            best = max(found, default=(0, 0, None, default))
            rules.append(best[2])
            verdicts.append(best[3])
        pages = batch.filter(pc.equal(batch.column("kind"), 1))
        yield pa.RecordBatch.from_arrays([*(pages.column(c) for c in ("row", "host", "path")), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], names=["row", "host", "path", "rule", "verdict"])


def _longest_prefix(paths: list[str], path: str) -> int | None:
    """Place of the longest entry of the sorted paths that begins path."""
    at = bisect_right(paths, path)
    while at and not path.startswith(paths[at - 1]):
        path = commonprefix((path, paths[at - 1]))
        at = bisect_right(paths, path, 0, at)
    return at - 1 if at else None


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    return judge(table(spark, base, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
