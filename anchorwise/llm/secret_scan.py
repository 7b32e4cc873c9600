"""Credentials in text: fixed patterns, plus random-looking strings by Markov models.

Two first-order character models, one of random strings and one of ordinary identifiers,
are trained from labelled samples.  A long run of key characters is a secret when the
random model explains it better by a margin of log-likelihood.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS, HEX = re.compile("AKIA[A-Z0-9]{12,}"), re.compile("[0-9a-f]{32,}")
RUN = re.compile("[A-Za-z0-9+/_-]{16,}={0,2}")  # every access key and long hex number lies in one
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="


def train_ratio(samples: DataFrame, value_col: str = "value", label_col: str = "secret") -> np.ndarray:
    """Log-likelihood ratio, random to ordinary, of each character after each other.

    ``samples`` holds strings with a boolean label.  Only pair counts leave the
    executors, at most 2 x 67 x 68 of them.  Nulls and characters outside the alphabet are
    passed over.  Without samples every ratio is zero.
    """
    value = F.concat(F.lit(" "), value_col)
    pairs = (samples.where(F.col(value_col).isNotNull() & F.col(label_col).isNotNull())
             .select(F.col(label_col).alias("label"), F.explode(F.transform(
                 F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(value) - 1)), lambda n: value.substr(n, F.lit(2)))).alias("pair"))
             .where(F.col("pair").rlike("^[ A-Za-z0-9+/_=-][A-Za-z0-9+/_=-]$")).groupBy("label", "pair").count())
    counts = np.zeros((2, len(ALPHABET) + 1, len(ALPHABET)))
    for label, pair, n in pairs.collect():
        counts[int(label), ALPHABET.find(pair[0]), ALPHABET.index(pair[1])] += n  # a blank is the last row, -1
    single = counts.sum(axis=1, keepdims=True) + 1  # pairs seen too rarely fall back on how common the character is
    single /= single.sum(axis=2, keepdims=True)
    chance = np.log((counts + 10 * single) / (counts.sum(axis=2, keepdims=True) + 10))
    return chance[1] - chance[0]


def find_secrets(text: Column | str, ratio: np.ndarray, *, margin: float = 12.0, min_length: int = 20) -> Column:
    """Array of kind, start and end (characters, end exclusive) for a whole text.

    ``assign`` is a value of 8 or more characters given to a name such as password,
    ``access`` a key id that begins with AKIA, ``hex`` 32 or more lower-case hex digits.
    ``random`` is a run of ``min_length`` or more key characters that overlaps none of
    these and whose log-likelihood ratio exceeds ``margin``.  Spans are sorted by start,
    then in this order of kinds.  A null text has none.
    """
    place = np.full(128, 0, np.int64)
    place[[ord(c) for c in ALPHABET]] = range(len(ALPHABET))

    def score(run: str) -> float:
        at = place[np.frombuffer(run.encode(), np.uint8)]
        return float(ratio[np.concatenate(([-1], at[:-1])), at].sum())

    def spans(text: str) -> list[tuple[int, int, int]]:
        found = []
        folded = text.lower()
        if any(name in folded for name in NAMES):
            found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        runs = [m.span() for m in RUN.finditer(text)]
        for start, end in runs:
            found += [(m.start(), kind, m.end()) for kind, rule in ((1, ACCESS), (2, HEX)) for m in rule.finditer(text, start, end)]
        base = sorted(found)
        for start, end in runs:
            if end - start >= min_length and not any(a < end and start < b for a, _, b in base) and score(text[start:end]) > margin:
                found.append((start, 3, end))
        return sorted(found)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans(t or "")] for t in texts.to_pylist()],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(scan, "array<struct<kind: string, start: int, end: int>>")(text)
