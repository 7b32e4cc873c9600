"""Test-set passages inside documents, found with one Aho-Corasick automaton."""

from __future__ import annotations

from functools import lru_cache
from uuid import uuid4

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are ASCII letters and digits, A-Z in lower case, and every character beyond ASCII.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))
MARK_TYPE = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                       ("items", pa.list_(pa.string()))])


def words(text: str | None) -> list[bytes]:
    """Words in UTF-8; the delimiters are all ASCII, so bytes can be split safely."""
    return (text or "").encode().translate(FOLD).split()


def _windows(batches, size: int):
    for batch in batches:
        found = {}
        for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist(), strict=True):
            w = words(text)
            for k in range(max(1, len(w) - size + 1) if w else 0):
                found[b" ".join(w[k:k + size]).decode("latin-1"), item] = None
        yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in found], pa.string()) for i in (0, 1)], names=["window", "item"])


class _Block:
    """A broadcast block of windows, equal to another by its name alone."""

    def __init__(self, shared: Broadcast):
        self.shared, self.name = shared, uuid4().hex

    def __eq__(self, other):
        return self.name == other.name

    def __hash__(self):
        return hash(self.name)


@lru_cache(maxsize=1)
def _automaton(block: _Block) -> ahocorasick.Automaton:
    """Built once in each Python worker, which keeps the last one for its next tasks."""
    machine = ahocorasick.Automaton()
    for window, items in block.shared.value:
        machine.add_word(f" {window} ", (window.count(" ") + 1, items))
    machine.make_automaton()
    return machine


def mark_overlap(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", window: int = 10, out_col: str = "overlap",
                 block_chars: int = 40_000_000) -> DataFrame:
    """``docs`` with a struct column: n_words, hits (merged word ranges) and items.

    A window is ``window`` consecutive words of an item; an item with fewer words is one
    window, an item without words has none.  ``hits`` counts words of the whole document
    from 0, end exclusive; ``items`` holds, sorted, the ids of items with a window in it
    as strings (rows without an id add hits but no item).  A null text has no words.

    Each document is scanned once for each block of ``block_chars`` window characters,
    which bounds a task's memory for test sets of any size; usual ones fit in one block.
    """
    spark = docs.sparkSession
    pairs = (benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
             .mapInArrow(lambda b: _windows(b, window), "window string, item string")
             .groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items")))
    blocks, held, chars = [], [], 0

    for row in pairs.toLocalIterator():
        held.append((row["window"], list(row["items"])))
        chars += len(row["window"])
        if chars >= block_chars:
            blocks.append(_Block(spark.sparkContext.broadcast(held)))
            held, chars = [], 0
    if held:
        blocks.append(_Block(spark.sparkContext.broadcast(held)))

    def scan(texts: pa.Array) -> pa.Array:
        sizes, cover, items = [0] * len(texts), {}, {}
        for block in blocks or [None]:
            machine = _automaton(block) if block else None
            for n, text in enumerate(texts):  # only one text at a time is held as words
                w = words(text.as_py())
                sizes[n] = len(w)
                if not w or not machine:
                    continue
                ends = None
                for end, (size, ids) in machine.iter(f" {b' '.join(w).decode('latin-1')} "):
                    if ends is None:  # position of the blank after each word
                        ends = np.cumsum([len(x) + 1 for x in w])
                        seen = cover.setdefault(n, np.zeros(len(w), bool))
                    last = int(np.searchsorted(ends, end))
                    seen[last - size + 1:last + 1] = True
                    items.setdefault(n, set()).update(ids)
        out = []
        for n, size in enumerate(sizes):
            edges = np.flatnonzero(np.diff(np.concatenate(([0], cover[n], [0])))).tolist() if n in cover else []
            out.append({"n_words": size, "hits": [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)],
                        "items": sorted(items.get(n, ()))})
        return pa.array(out, MARK_TYPE)

    kind = "struct<n_words: bigint, hits: array<struct<start: int, end: int>>, items: array<string>>"
    return docs.withColumn(out_col, F.arrow_udf(scan, kind)(F.col(text_col)))
