"""Exact components of documents whose word shingles overlap by a Jaccard threshold.

The join follows set relations instead of comparing pairs:

* Equal sets are one set from the start.
* The hash range of shingles is cut into blocks.  Two sets over the threshold differ in few
  shingles, fewer than there are blocks, so they agree on whole blocks; index lists are kept
  for each block's content and position, and all lists whose block differs are skipped.
  A passage that many documents share fills no block by itself, so it links nothing.
* The sets of a list meet in one neighbourhood.  There each set's overlaps are derived from
  those of the set before, by the shingles in which the two differ, and every posting
  list is entered only in the stretch of sizes that can reach the threshold.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwise.llm.components import connected_components
from anchorwise.llm.storage import small_side, stored

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
ODD = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Sorted 64-bit hashes of a text's distinct word shingles."""

    def __init__(self, width: int, max_words: int = 100_000):
        self.width, self.max_words, self.known = width, max_words, {}

    def __call__(self, text: str | None) -> np.ndarray:
        return np.unique(self.in_order(text))

    def in_order(self, text: str | None) -> np.ndarray:
        """One hash for each position where a shingle begins."""
        words = (text or "").encode().translate(LOWER).split()  # at white space of ASCII only
        if new := [w for w in set(words) if w not in self.known]:
            if len(self.known) > self.max_words:
                self.known, new = {}, [*set(words)]
            for word in new:
                self.known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        codes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words))
        if not width:
            return codes
        total = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            total = _mix(total * ODD[k % 3] + codes[k:len(words) - width + 1 + k])
        return total


def size_class(size: int) -> tuple[int, int]:
    """The first and last size of the class that holds ``size``; each is half as wide as it is low."""
    low = 1
    while size > (high := low + low // 2):
        low = high + 1
    return low, high


@lru_cache(maxsize=4096)
def _classes(size: int, least: Fraction) -> list[tuple[int, int, np.uint64]]:
    """Blocks, spare blocks and name of each class where the set can meet a linked one."""
    low, top = size_class(size)
    tops = [top]
    while low > 1 and size * least <= low - 1:
        low, top = size_class(low - 1)
        tops.append(top)
    out = []
    for top in tops:
        low_end = size_class(top)[0]
        if differ := int((1 - least) / (1 + least) * (top + top / least)):  # else only equal sets link
            empty = differ * math.exp(-low_end / differ)  # blocks that the smallest set of the class leaves empty
            spare = min(differ, 3 + max(differ // 100, int(1.5 * empty)))
            out.append((differ + 1 + spare, spare, _mix(np.array([top], np.uint64))[0]))
    return out


def block_lists(codes: np.ndarray, least: Fraction) -> np.ndarray:
    """Names of the index lists in which a set has to be.

    Of two sets over the threshold, the smaller one's class fixes the number of blocks, so
    a set also joins lower classes when sets there can reach it.  Some spare blocks stand
    for empty ones: sets with more empty blocks than that are listed under those, too.
    """
    names = [np.zeros(0, np.uint64)]
    for blocks, spare, salt in _classes(len(codes), least):
        block = ((codes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)  # ascending, as the codes are
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        names.append(_mix(np.add.reduceat(_mix(codes), starts) + _mix(block[starts] + salt)))
        if blocks - len(starts) > spare:
            names.append(_mix(np.setdiff1d(np.arange(blocks, dtype=np.uint64), block[starts]) - salt))
    return np.concatenate(names)


def _links(ids: np.ndarray, sets: list[np.ndarray], least: Fraction, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs that join all linked sets of a neighbourhood into their components.

    With ``sides`` only sets of different sides are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sizes = ids[order], np.array([len(sets[n]) for n in order])
    _, codes = np.unique(np.concatenate([sets[n] for n in order]), return_inverse=True)
    many = len(sets)
    index = np.sort(codes * many + np.repeat(np.arange(many), sizes))  # posting lists, each from small to large sets
    sets, sides = np.split(codes, np.cumsum(sizes)[:-1]), None if sides is None else sides[order]

    def listed(codes: np.ndarray, start: int, stop: int) -> np.ndarray:
        """How many of the codes' lists hold each set, entered from set start to set stop only."""
        first, last = np.searchsorted(index, codes * many + start), np.searchsorted(index, codes * many + stop)
        length = last - first
        at = np.repeat(last - np.cumsum(length), length) + np.arange(length.sum())
        return np.bincount(index[at] % many, minlength=many)

    group, links = np.arange(many), []
    overlap, before, reach = np.zeros(many, np.int64), codes[:0], 0
    for n, own in enumerate(sets):
        end = int(np.searchsorted(sizes, int(sizes[n] / least), "right"))  # larger sets cannot reach the threshold
        if end > n + 1:
            reach = max(reach, n)
            overlap += listed(np.setdiff1d(own, before, assume_unique=True), n, end) - listed(np.setdiff1d(before, own, assume_unique=True), n, reach)
            if end > reach:  # nothing is known yet of sets that come into reach now
                overlap += listed(np.intersect1d(before, own, assume_unique=True), reach, end)
            before, reach = own, end
            shared = overlap[n + 1:end]
            near = n + 1 + np.flatnonzero(shared * least.denominator >= least.numerator * (sizes[n] + sizes[n + 1:end] - shared))
            for other in near if sides is None else near[sides[near] != sides[n]]:
                if group[other] != group[n]:
                    links.append((int(ids[n]), int(ids[other])))
                    group[group == group[other]] = group[n]
    return links


def link_neighbourhoods(hoods: DataFrame, texts: DataFrame, *, width: int, least: Fraction, sets_per_task: int) -> DataFrame:
    """Links a and b that hold together all texts over the threshold within each neighbourhood.

    ``hoods`` has hood and id, ``texts`` one id and text each.  A neighbourhood of more than
    ``sets_per_task`` texts is cut into parts, and every two parts meet in a task of their own.
    """
    parts = hoods.groupBy("hood").agg(F.ceil(F.count("*") / sets_per_task).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(k, part).alias("a"), F.greatest(k, part).alias("b")))
    placed = hoods.join(parts, "hood").select("hood", "id", part.alias("part"), F.explode(meetings).alias("at"))

    def compare(table: pa.Table) -> pa.Table:
        shingle = Shingler(width)
        side = table.column("part").to_numpy()
        links = _links(table.column("id").to_numpy(), [shingle(t.as_py()) for t in table.column("text")], least, side if len(set(side)) > 1 else None)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return placed.join(texts, "id").groupBy("hood", "at").applyInArrow(compare, "a bigint, b bigint")


def shingle_components(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                       least: Fraction = Fraction(9, 10), sets_per_task: int = 3000) -> DataFrame:
    """For every row: id, n_shingles and component_id, the smallest id reachable by links.

    Two texts link when the Jaccard index of their shingle sets is at least ``least``.
    Words end at ASCII white space, A-Z counts as lower case, and a text of fewer than
    ``width`` words is one shingle.  Texts without words, and null ones, link with nothing.
    Repeated rows stay and share one answer.  Shingles are compared by 64-bit hashes.

    A neighbourhood of more than ``sets_per_task`` sets is compared part by part in
    several tasks; no pair is skipped.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def describe(batches):
        shingle = Shingler(width)
        for batch in (b.slice(low, 500) for b in batches for low in range(0, len(b), 500)):  # a task holds few lists at once
            sizes, prints, lists = [], [], []
            for text in batch.column("text"):
                codes = shingle(text.as_py())
                sizes.append(len(codes))
                prints.append(hashlib.blake2b(codes.tobytes(), digest_size=16).digest() if len(codes) else None)
                lists.append(block_lists(codes, least).view(np.int64) if len(codes) else [])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(lists, pa.list_(pa.int64()))],
                                             names=["id", "n", "print", "lists"])

    kind = docs.schema[id_col].dataType.simpleString()
    sets = stored(rows.mapInArrow(describe, f"id {kind}, n bigint, print binary, lists array<bigint>"), "shingles")
    equal = sets.where("print is not null").groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    named = sets.drop("lists").join(equal, "print", "left").select("id", "n", F.coalesce("first", "id").alias("set"))

    # One set for all equal ones in the index lists, and the smallest id of a list to name it.
    entries = (sets.join(equal, "print", "left").where(F.col("first").isNull() | (F.col("first") == F.col("id")))
               .select("id", F.explode("lists").alias("list")))
    shared = stored(entries.groupBy("list").agg(F.min("id").alias("hood"), F.max("id").alias("last")).where("hood < last").drop("last"), "lists")
    hoods = stored(entries.join(small_side(shared), "list").select("hood", "id").distinct(), "hoods")

    texts = rows.join(small_side(hoods.select("id").distinct()), "id", "left_semi").dropDuplicates(["id"])
    links = link_neighbourhoods(hoods, texts, width=width, least=least, sets_per_task=sets_per_task)
    reached = connected_components(links)
    return (named.join(reached, named["set"] == reached["node"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "set").alias("component_id")))


def drop_near_copies(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without all but the smallest id of each component; options as above."""
    found = shingle_components(docs, id_col=id_col, **options)
    others = stored(found.where(F.col(id_col) != F.col("component_id")).select(id_col), "near-copies")
    return docs.join(small_side(others), id_col, "left_anti").select(*docs.columns)
