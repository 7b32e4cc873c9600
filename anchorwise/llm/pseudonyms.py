"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

A keyed Feistel network permutes all values of a format among themselves.  Equal values get
equal pseudonyms in every document, different ones stay different, and whoever holds the key
can turn them back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import date
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()
LETTERS = "abcdefghijklmnopqrstuvwxyz"
KINDS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "date": r"(?<![\w.-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\w-])",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "social": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?![\w-])",
    # Last, and never on into a value of another format, whatever its check digit says.
    "card": r"(?<![\w.-])\d(?:(?:-| (?!(?:19|20)\d\d-[01]\d-[0-3]\d(?![\w-])|\d{3}-\d\d-\d{4}(?![\w-])|\d{3}-\d{3}[ -]\d{4}(?![\w-])))?\d){12,18}(?![\w-])",
}
ANY = re.compile("|".join(f"(?P<{kind}>{rule})" for kind, rule in KINDS.items()), re.ASCII)
MAYBE = re.compile("[0-9@]")
NUMBER = re.compile("[0-9]+")


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """The keyed permutation of 0 ... size - 1; numbers outside are walked on until one is inside."""
    if size < 2:
        return value
    half = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, half)
        for turn in (range(7, -1, -1) if back else range(8)):
            mix = int.from_bytes(hashlib.blake2b(b"%d %d %d" % (size, turn, left if back else right), key=key, digest_size=16).digest())
            left, right = ((right - mix) % half, left) if back else (right, (left + mix) % half)
        value = left * half + right
        if value < size:
            return value


def check_digit(digits: str) -> int:
    """The digit that makes a card number valid."""
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return -(sum(twice) + sum(map(int, digits[-2::-2]))) % 10


def _refill(value: str, key: bytes, back: bool, fixed: int = 0) -> str:
    """Permute a value's letters and digits within their places; the first ``fixed`` digits stay."""
    places, number, size = [], 0, 1
    for at, c in enumerate(value):
        wheel = "0123456789" if c.isdigit() else LETTERS if c in LETTERS else LETTERS.upper() if c in LETTERS.upper() else ""
        if wheel and (fixed := fixed - 1) < 0:
            places.append((at, wheel))
            number, size = number * len(wheel) + wheel.index(c), size * len(wheel)
    number, out = permute(number, size, key, back), list(value)
    for at, wheel in reversed(places):
        number, place = divmod(number, len(wheel))
        out[at] = wheel[place]
    return "".join(out)


def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str | None:
    """The value's pseudonym, or None if it is not valid: an impossible date, address or card."""
    if kind == "date":
        try:
            day = date.fromisoformat(value).toordinal() - FIRST_DAY
        except ValueError:
            return None
        return date.fromordinal(FIRST_DAY + permute(day, DAYS, key, back)).isoformat()
    if kind == "address":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in value.split(".")):
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, key, back).to_bytes(4)))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        if check_digit(digits[:-1]) != int(digits[-1]):
            return None
        new = _refill(digits[:-1], key, back, fixed=1)
        new = iter(new + str(check_digit(new)))
        return re.sub(r"\d", lambda _: next(new), value)
    if kind == "email":
        name, _, host = value.partition("@")
        return f"{_refill(name, key, back)}@{host}"
    return _refill(value, key, back, fixed=len(re.match(r"(?:\+(\d+))?", value)[1] or "") if kind == "phone" else 0)


def _values(text: str, key: bytes, back: bool) -> Iterator[tuple[str, int, int, str]]:
    """Kind, start, end and pseudonym of each valid value, from left to right.

    A card number that fails its check can hold a valid one: it is tried again without its
    last numbers, then the search goes on from its second number.
    """
    at = 0
    while m := ANY.search(text, at):
        kind, value = m.lastgroup, m[0]
        new = pseudonym(kind, value, key, back)
        while new is None and kind == "card" and " " in value:
            value = value.rpartition(" ")[0]
            if sum(map(str.isdigit, value)) < 13:
                break
            new = pseudonym(kind, value, key, back)
        if new is not None:
            at = m.start() + len(value)
            yield kind, m.start(), at, new
        else:
            at = NUMBER.match(text, m.start()).end()


def pseudonymize(text: Column | str, key: bytes, *, back: bool = False) -> Column:
    """A struct of the whole text with pseudonyms, and ``found``: kind, start and end of each in it.

    Covers e-mail names, ISO dates from 1900 to 2099, IPv4 addresses, card numbers with a
    right check digit, social security and phone numbers.  Values that fail their check stay.
    With ``back`` pseudonyms become the values again, except that a card number among other
    numbers can by chance form a valid longer one with them.  A null text stays null with none found.
    """
    def replace(text: str) -> dict:
        out, at, length, found = [], 0, 0, []
        for kind, start, end, new in _values(text, key, back) if MAYBE.search(text) else ():
            out += [text[at:start], new]
            length += start - at + len(new)
            found.append({"kind": kind, "start": length - len(new), "end": length})
            at = end
        return {"text": "".join([*out, text[at:]]) if found else text, "found": found}

    result = pa.struct([("text", pa.string()), ("found", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([{"text": None, "found": []} if t is None else replace(t) for t in texts.to_pylist()], result)

    return F.arrow_udf(scan, "struct<text: string, found: array<struct<kind: string, start: int, end: int>>>")(text)
