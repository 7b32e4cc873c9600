"""Allow and block rules for URLs, matched by a sort-merge sweep over reversed hosts.

Writing a host's labels backwards (``com.example.www.``) turns "this host and all its
subdomains" into one interval of the sorted key space, and nested rules into nested
intervals.  Each task sorts its own URLs by that key and walks them together with the
sorted rules, keeping the rules whose interval is still open on a stack.  URLs are never
shuffled, so a host with a third of all pages is no harder than any other.
"""

from __future__ import annotations

from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOUND = ("rule", "verdict", "length", "host_length")
URL_PARTS = r"^(?s).*?://([^/?#]*)([^?#]*)"


def reversed_host(host):
    """``www.example.com`` as ``com.example.www.``; every label ends with a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


class _Sweep:
    """Meets sorted keys with sorted rules; the stack holds the rules open at the last key."""

    def __init__(self, rules: list):
        self.rules, self.next, self.stack = rules, 0, []

    def open_at(self, key: str) -> list:
        while self.next < len(self.rules) and self.rules[self.next][0] <= key:
            rule = self.rules[self.next]
            self._close(rule[0])
            self.stack.append(rule)
            self.next += 1
        self._close(key)
        return self.stack

    def _close(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()


def _longest(stack: list, path: str):
    """Rule, verdict, length and host length of the longest open rule whose path fits."""
    best = None
    for key, lengths, paths in stack:
        for n in lengths:
            if (hit := paths.get(path[:n])) and len(path) >= n:
                found = (*hit, len(key) - 1 + n, len(key))
                best = found if best is None or found[2:] > best[2:] else best
                break
    return best


def judge_urls(urls: DataFrame, rules: DataFrame, *, id_col: str = "page_id",
               url_col: str = "url", default: str = "allow",
               rules_per_block: int = 200_000) -> DataFrame:
    """The verdict of the longest fitting rule for every URL.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains of it
    when the URL's path starts with the rule's path.  The longest rule (host and path
    together) wins, then the one with the longer host; if one rule is given both
    verdicts, block holds.  URLs that no rule fits get ``default``.

    Returns one row per input row: ``id_col``, host, path, rule, verdict.  A null URL or
    one without ``://`` has an empty host and path.  Repeated rows stay, other columns of
    the input are not read, and a null rule host is skipped.

    Rules reach the tasks in sorted blocks of ``rules_per_block``, one pass for each, so a
    list of any length uses bounded memory.
    """
    spark = urls.sparkSession
    url = F.col(url_col)
    judged = urls.select(
        F.col(id_col).alias("id"),
        F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER).alias("host"),
        F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit("")).alias("path"),
        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"),
        F.lit(0).alias("length"), F.lit(0).alias("host_length"),
    ).withColumn("key", reversed_host("host"))
    ordered = (
        rules.where("host is not null")
        .select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .select(reversed_host("host").alias("key"), "host", "path", "verdict").orderBy("key", "path")
    )
    rows, first = ordered.toLocalIterator(), True
    while block := list(islice(rows, rules_per_block)):
        if not first:
            judged = judged.checkpoint()
        first = False
        nested = []
        for key, same in groupby(block, key=lambda r: r["key"]):
            paths = {r["path"]: (r["host"] + r["path"], r["verdict"]) for r in same}
            nested.append((key, sorted({len(p) for p in paths}, reverse=True), paths))
        shared = spark.sparkContext.broadcast(nested)

        def sweep(batches, shared=shared):
            rules = _Sweep(shared.value)
            for batch in batches:
                found = []
                for key, path, rule, verdict, length, host_length in zip(*(batch.column(c).to_pylist() for c in ("key", "path", *FOUND)), strict=True):
                    best = _longest(rules.open_at(key), path)
                    if best is None or best[2:] <= (length, host_length):
                        best = (rule, verdict, length, host_length)
                    found.append(best)
                new = {c: [f[n] for f in found] for n, c in enumerate(FOUND)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema], schema=batch.schema)

        judged = judged.sortWithinPartitions("key").mapInArrow(sweep, judged.schema)
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule",
                         F.coalesce("verdict", F.lit(default)).alias("verdict"))
