"""Format-preserving pseudonyms for personal data in text.

A value is first validated, then read as a number within the set of all values of its
format, moved to another place in that set by a keyed Feistel network, and written back in
the same format. Equal values get equal pseudonyms everywhere, so documents stay linked;
without the key the originals can't be told.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: Dates outside these years are taken for something other than a personal date.
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

#: Characters that may stand for each other in names and keys.
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
_ALPHABET = {c: alphabet for alphabet in ALPHABETS for c in alphabet}

_NUMBERS = re.compile(r"""
    (?P<iban>\b[A-Z]{2}\d{2}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?\b)
  | (?P<key>\b(?:AKIA[A-Z0-9]{16}|[0-9a-f]{32,64})\b)
  | (?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d))
  | (?P<date>(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?!\d|[./-]\d))
  | (?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
  | (?P<card>(?<![\d-])(?:\d{13,19}|\d{4}(?:\ \d{4}){2}\ \d{1,7}|\d{4}(?:-\d{4}){2}-\d{1,7}
            |\d{4}[\ -]\d{6}[\ -]\d{5})(?!\d))
  | (?P<phone>(?:(?<![\d+])\+\d{1,3}[\ .-]?(?:\(\d{1,5}\)[\ .-]?)?\d{2,12}  # after a country code,
            |\(\d{2,5}\)[\ .-]?\d{2,9}|(?<![\d(.,])0\d{1,4}[\ .-]\d{2,9})     # or an area code,
             (?:[\ .-]\d{2,9}){0,4}(?!\d)                                    # groups may be long
            |(?<![\d(])(?<!\d[.,-])[2-9]\d{2}(?:-\d{3}-|\.\d{3}\.)\d{4}(?![.,-]?\d))
  | (?P<called>(?<![\d(])(?:\d{3}\ \d{3}\ \d{4}|\d{2,5}(?:[\ .-]\d{2,9}){1,4})(?!\d))
""", re.VERBOSE | re.ASCII)
_EMAIL = re.compile(r"(?<![\w.+-])(?P<email>[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})*)(?=\.[A-Za-z]{2,24}\b)")
_PASSWORD = re.compile(r"(?i)\b(?:password|passwd|pwd)\s?[=:]\s?(?P<password>[^\s\"']{4,})")

#: What stands before digits that are a telephone number, though nothing in them says so.
_CALL = re.compile(r"""(?i)\b(?:(?:tele|smart)?phone|tel|telefon|tél|téléphone|teléfono|mobile?|móvil|portable|handy
    |cell|fax|call|ring|dial|text|sms|whatsapp|rufnummer|appelez|llame|llamar)
    (?:\W{1,3}(?:me|us|him|her|them|at|on|or|now|is|number|no|nr|unter|au|al))*\W{1,3}$""", re.VERBOSE)

#: Characters that are permuted at once; more would exceed what the network mixes.
_PIECE = 64


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """Another place for ``value`` among 0 .. size - 1; a different one for every value.

    A Feistel network over the smallest rectangle that holds ``size`` cells, applied
    again while its result lies outside.
    """
    left = isqrt(size - 1) + 1
    right = -(-size // left)
    while True:
        a, b = divmod(value, right)
        for i in range(0, ROUNDS, 2):
            a = (a + _noise(b, i, key, kind)) % left
            b = (b + _noise(a, i + 1, key, kind)) % right
        value = a * right + b
        if value < size:
            return value


def _noise(value: int, turn: int, key: bytes, kind: str) -> int:
    text = f"{kind}/{turn}/{value}".encode()
    return int.from_bytes(blake2b(text, key=key, digest_size=32).digest())


def swapped_characters(text: str, key: bytes, kind: str) -> str:
    """Permute letters and digits within their alphabets; other characters stay.

    In a long text, how a piece is permuted depends on all that stands before it.
    """
    if len(text) > _PIECE:
        out, before = [], blake2b(key=key, digest_size=16)
        for at in range(0, len(text), _PIECE):
            piece = text[at:at + _PIECE]
            out.append(swapped_characters(piece, key, f"{kind}{before.hexdigest() if at else ''}/"))
            before.update(piece.encode())
        return "".join(out)
    places = [(i, _ALPHABET[c]) for i, c in enumerate(text) if c in _ALPHABET]
    size = prod(len(alphabet) for _, alphabet in places)
    value = 0
    for i, alphabet in places:
        value = value * len(alphabet) + alphabet.index(text[i])
    shape = "".join(str(ALPHABETS.index(alphabet)) for _, alphabet in places)
    value = permuted(value, size, key, f"{kind}{shape}")
    out = list(text)
    for i, alphabet in reversed(places):
        value, digit = divmod(value, len(alphabet))
        out[i] = alphabet[digit]
    return "".join(out)


def _luhn_digit(digits: str) -> str:
    """The last digit that makes ``digits`` and it valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refilled(text: str, characters: str) -> str:
    """``text`` with its letters and digits replaced in order by ``characters``."""
    following = iter(characters)
    return "".join(next(following) if c.isalnum() else c for c in text)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if _luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
        return None
    body = swapped_characters(digits[:-1], key, "card")
    return _refilled(text, body + _luhn_digit(body))


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if not 15 <= len(plain) <= 34 or plain[2:4] != _iban_check(country, account):
        return None
    account = swapped_characters(account, key, "iban" + country)
    return _refilled(text, country + _iban_check(country, account) + account)


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    moved = permuted(int.from_bytes(bytes(parts)), 1 << 32, key, "ip")
    return ".".join(map(str, moved.to_bytes(4)))


def _date(text: str, key: bytes) -> str | None:
    mark = next(c for c in text if not c.isdigit())
    parts = text.split(mark)
    order = {"-": (0, 1, 2), ".": (2, 1, 0), "/": (2, 0, 1)}[mark]  # where year, month and day stand
    if mark == "/" and int(parts[0]) > 12:
        order = (2, 1, 0)
    try:
        day = dt.date(*(int(parts[i]) for i in order)).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    day_first = mark == "/" and order[0] == 2 and order[2] == 0
    while True:
        day = FIRST_DAY + permuted(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
        moved = dt.date.fromordinal(day)
        if not day_first or moved.day > 12:  # else it would be read as month first
            break
    values = dict(zip(("year", "month", "day"), (f"{moved.year:04}", f"{moved.month:02}", f"{moved.day:02}")))
    names = {i: name for i, name in zip(order, values)}
    return mark.join(values[names[i]] for i in range(3))


def _ssn(text: str, key: bytes) -> str | None:
    def valid(area: int, group: int, serial: int) -> bool:
        return area not in (0, 666) and area < 900 and group > 0 and serial > 0

    value = tuple(map(int, text.split("-")))
    if not valid(*value):
        return None
    while True:
        moved = permuted(int(text.replace("-", "")), 10**9, key, "ssn")
        text = f"{moved // 10**6:03}-{moved // 10**4 % 100:02}-{moved % 10**4:04}"
        if valid(*map(int, text.split("-"))):
            return text


def _phone(text: str, key: bytes) -> str | None:
    digits = sum(c.isdigit() for c in text)
    if not 9 <= digits <= 15:
        return None
    country = re.match(r"\+\d{1,3}(?=\D)", text)
    kept = country.group() if country else ""
    return kept + swapped_characters(text[len(kept):], key, "phone")


def _key(text: str, key: bytes) -> str:
    if text.startswith("AKIA"):
        return "AKIA" + swapped_characters(text[4:], key, "key")
    return f"{permuted(int(text, 16), 16 ** len(text), key, f'hex{len(text)}'):0{len(text)}x}"


_KINDS: dict[str, Callable[[str, bytes], str | None]] = {
    "iban": _iban, "key": _key, "ip": _ip, "date": _date, "ssn": _ssn, "card": _card, "phone": _phone,
    "email": lambda text, key: swapped_characters(text, key, "email"),
    "password": lambda text, key: swapped_characters(text, key, "password"),
}


#: Kinds whose pattern may take in a word or number that follows the value.
_OPEN_ENDED = ("iban", "phone")


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of one value, or None if it isn't a valid value of that kind."""
    return _KINDS[kind](value, key)


def pseudonymise(text: str, key: bytes) -> tuple[str, list[dict]]:
    """Replace the personal data in a text; also where it now stands, and of what kind."""
    spans: list[tuple[int, int, str, str]] = []
    wanted = [_EMAIL] if "@" in text else []
    if re.search("(?i)passw|pwd", text):
        wanted.append(_PASSWORD)
    if re.search("[0-9]", text):
        wanted.append(_NUMBERS)
    for pattern in wanted:
        at = 0
        while found := pattern.search(text, at):
            kind = found.lastgroup
            start, at = found.span(kind)
            if any(a < at and start < b for a, b, *_ in spans):
                continue
            value = found[kind]
            valid = True
            if kind == "called":
                kind, valid = "phone", bool(_CALL.search(text, max(0, start - 40), start))
            new = pseudonym(kind, value, key) if valid else None
            while valid and new is None and kind in _OPEN_ENDED and (shorter := re.match(r".*(?=[ .-])", value)):
                value = shorter.group()
                new = pseudonym(kind, value, key)
            at = start + len(value)
            if new is None:
                at = re.compile(r"\w+|\W").match(text, start).end()  # what follows may be valid
            else:
                spans.append((start, at, kind, new))
    if not spans:
        return text, []
    out, marks, at, length = [], [], 0, 0
    for start, end, kind, new in sorted(spans):
        out += text[at:start], new
        length += start - at
        marks.append({"kind": kind, "start": length, "length": len(new)})
        length += len(new)
        at = end
    return "".join([*out, text[at:]]), marks


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """Documents with personal data replaced by pseudonyms.

    Reads ``doc_id`` and ``text`` and ignores other columns; returns ``doc_id``, ``text`` and
    ``replaced``, the kind, start and length (in characters) of every pseudonym. Replaced
    are e-mail addresses but for their last label, card numbers (Luhn), IBANs (mod 97),
    US social security numbers, telephone numbers (those with a country or area code, grouped
    like 555-123-4567, or after a word like "call"), IPv4 addresses, dates of the years 1900
    to 2099, access keys and passwords. A null text stays null and an empty one empty, each
    without pseudonyms; repeated rows give repeated results.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")
    schema = "doc_id long, text string, replaced array<struct<kind: string, start: int, length: int>>"
    marks = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [(None, []) if t is None else pseudonymise(t, key) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([t for t, _ in found], pa.string()),
                     pa.array([m for _, m in found], marks)], ["doc_id", "text", "replaced"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(replace, schema)
