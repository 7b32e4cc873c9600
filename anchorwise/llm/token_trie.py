"""Byte-pair encoding of whole corpora by walking a trie of distinct words.

Cutting the last token off a word's encoding leaves the encoding of the rest.  One token
for each trie node, the last of its prefix, therefore describes every word: the encoding
is read off by stepping back from node to node.  A node's last token is the one that ends
there and can follow the last token of the node where it begins.  Sorted words are the
trie in depth-first order, so only the tokens on the way to the current word are held,
words that share a prefix share its work, and every distinct word is encoded once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


WHITE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def _lists(ends, values: pa.Array) -> pa.ListArray:
    """Consecutive stretches of the values, each up to its end."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), values)


class WordTrie:
    """Encodes words for a vocabulary with an end-of-word mark.

    Remembers at most ``max_words`` words and starts afresh beyond that, so its memory is
    bounded however many distinct words a corpus has.
    """

    def __init__(self, spec: str, max_words: int = 400_000):
        spec = json.loads(spec)
        model = spec["model"]
        self.end, self.vocab, self.max_words = model["end_of_word_suffix"], model["vocab"], max_words
        merges = (tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])
        self.rank = {pair: n for n, pair in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.inner = {t: t for t in self.vocab if not t.endswith(self.end)}
        self.final = {t.removesuffix(self.end): t for t in self.vocab if t.endswith(self.end)}
        self.longest = max(map(len, self.inner | self.final))
        self.letters = _byte_letters()
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern + r"|\n").findall
        self.marks = re.compile("(" + ("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)") + ")")
        self.odd = "|".join([r"[\x1c-\x1f]", *map(re.escape, self.special)])
        self.edges: dict[str, tuple] = {}
        self.codes: dict[str, bytes] = {"\n": b""}
        self.can_follow = lru_cache(maxsize=150_000)(self._can_follow)  # few pairs of tokens make up most words

    def _edges(self, token: str) -> tuple | None:
        """How merging builds the token: the pieces at its right and at its left end.

        Each piece comes with the ranks of the merges that make it and use it up, the
        whole token first.  None if merging the token's letters gives something else.
        """
        if token not in self.edges:
            letters = token.removesuffix(self.end) or token
            symbols = [(s, -1, None, None) for s in [*letters[:-1], letters[-1] + token[len(letters):]]]
            while len(symbols) > 1:
                rank, at = min((self.rank.get((a[0], b[0]), len(self.rank)), n) for n, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)))
                if rank == len(self.rank):
                    break
                left, right = symbols[at:at + 2]
                symbols[at:at + 2] = [(left[0] + right[0], rank, left, right)]
            ends = []
            for side in (3, 2):
                piece, used, pieces = symbols[0], len(self.rank), []
                while piece:
                    pieces.append((piece[0], piece[1], used))
                    piece, used = piece[side], piece[1]
                ends.append(pieces)
            self.edges[token] = tuple(ends) if len(symbols) == 1 else None
        return self.edges[token]

    def _can_follow(self, before: str | None, token: str) -> bool:
        """Whether merging keeps the border between two tokens.

        Goes back in time from the finished tokens: at each moment one pair of pieces
        touches at the border, and no merge of that pair may come before its pieces are
        used up.  Equal merges go from left to right.
        """
        if not (after := self._edges(token)) or before is None:
            return bool(after)
        lefts, rights = self._edges(before)[0], after[1]
        m = n = 0
        while True:
            left, born, used = lefts[m]
            right, born_right, used_right = rights[n]
            rank = self.rank.get((left, right))
            if rank is not None and rank < used and rank <= used_right:
                return False
            if born < 0 > born_right:
                return True
            if born > born_right:
                m += 1
            else:
                n += 1

    def _last_token(self, letters: str, stop: int, lasts: list, table: dict) -> str:
        """The last token of the first ``stop`` letters; lasts[n] is that of the first n.

        Only one token fits, so the likeliest is tried first: the last one, longer by a letter.
        """
        likely = stop - 1 - len(lasts[stop - 1] or "")
        token = table.get(letters[likely:stop])
        if token and self.can_follow(lasts[likely], token):
            return token
        for start in range(stop - 1, max(-1, stop - 1 - self.longest), -1):
            token = table.get(letters[start:stop])
            if token and start != likely and self.can_follow(lasts[start], token):
                return token
        raise ValueError(f"the vocabulary has no token for {letters[:stop]!r}")

    def add(self, words: set[str]) -> None:
        """Encode new words in one depth-first walk of their trie."""
        before, lasts = "", [None]
        for letters, word in sorted(("".join([self.letters[b] for b in word.encode()]), word) for word in words):
            del lasts[len(commonprefix((before, letters))) + 1:]
            for n in range(len(lasts), len(letters)):
                lasts.append(self._last_token(letters, n, lasts, self.inner))
            token = self._last_token(letters, len(letters), lasts, self.final)
            ids, at = [self.vocab[token]], len(letters) - len(token) + len(self.end)
            while at:
                token = lasts[at]
                ids.append(self.vocab[token])
                at -= len(token)
            self.codes[word] = np.array(ids[::-1], np.int32).tobytes()
            before = letters

    def _chunk_ids(self, chunks: str) -> pa.ListArray:
        """The ids of stretches without white space, each with a line feed at its end.

        All are normalised (form C, lower case letter by letter) and cut into words at once;
        a line feed, which is no part of any word, ends each and has no ids.
        """
        words = self.words(unicodedata.normalize("NFC", chunks).replace("Σ", "σ").lower())
        if len(self.codes) > self.max_words:
            self.codes = {"\n": b""}
        if new := set(words).difference(self.codes):
            self.add(new)
        codes = [*map(self.codes.__getitem__, words)]
        size = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        return _lists(np.cumsum(size)[size == 0], pa.array(np.frombuffer(b"".join(codes), np.int32)))

    def encode(self, texts: pa.Array, chars: int = 2_000_000) -> pa.ListArray:
        """Each text's token ids; takes about ``chars`` bytes at once, so that few words are held apart."""
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        cuts = {*(np.flatnonzero(np.diff(ends // chars)) + 1).tolist()}
        # Texts with marks, or with controls that only look like white space, are taken one by one.
        odd = {*np.flatnonzero(pc.match_substring_regex(texts, self.odd).to_numpy(zero_copy_only=False)).tolist()}
        cuts = sorted({0, len(texts)} | cuts | odd | {n + 1 for n in odd})
        parts = [self._odd_ids(texts[a].as_py()) if a in odd else self._ids(texts.slice(a, b - a)) for a, b in pairwise(cuts)]
        return pa.concat_arrays([_lists([], pa.array([], pa.int32())), *parts])

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        split = pc.utf8_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        ids = self._chunk_ids(pc.binary_join(_lists([len(coded.dictionary)], coded.dictionary), "\n")[0].as_py() + "\n").take(coded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(split.offsets), ids.values)

    def _odd_ids(self, text: str) -> pa.ListArray:
        ids = [pa.array([self.special[part]], pa.int32()) if n % 2 else self._chunk_ids("\n".join([*WHITE.split(part), ""])).flatten()
               for n, part in enumerate(self.marks.split(text))]
        return _lists([sum(map(len, ids))], pa.concat_arrays(ids))


@lru_cache(maxsize=1)
def _trie(spec: str) -> WordTrie:
    """One trie for each Python worker; later tasks find the words of earlier ones."""
    return WordTrie(spec)


@lru_cache(maxsize=1)
def _names(spec: str) -> pa.Array:
    """The token of each id, null for numbers that are not in use."""
    spec = json.loads(spec)
    names = {n: token for token, n in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([names.get(n) for n in range(max(names) + 1)], pa.string())


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The tokenizer file's JSON text, from any store that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def encode_text(text: Column | str, spec: str) -> Column:
    """Token ids of a whole text as an array; a null text has none.

    ``spec`` is a tokenizer's JSON: byte-level pairs with an end-of-word mark, texts
    normalised to NFC and lower case.  Marks such as ``<|endoftext|>`` inside a text become
    their own id.
    """
    def ids(texts: pa.Array) -> pa.Array:
        return _trie(spec).encode(texts)

    return F.arrow_udf(ids, "array<int>")(text)


def decode_ids(ids: Column | str, spec: str) -> Column:
    """Tokens of the ids joined by blanks, marks included; null becomes an empty text.

    The vocabulary file names no decoder, and this is how such tokens are written out.
    """
    def texts(rows: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
        return pc.binary_join(_lists(np.cumsum(sizes), _names(spec).take(rows.flatten())), " ")

    return F.arrow_udf(texts, "string")(ids)
