"""Format-preserving pseudonyms for personal data.

E-mail addresses, phone numbers, IP addresses, card and account numbers, IBANs, social
security numbers and dates are found and validated, read as a number in the range of their
format, and mapped by a keyed Feistel permutation of that range. Equal values get equal
pseudonyms in all documents, whatever separators they are written with; different values
stay different; check digits and calendar dates stay valid.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Iterator
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripline.llm.common import free_name

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

MAILBOX = ascii_letters + digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
# Tried in this order where several could start at the same character.
NUMBERS = re.compile(r"""(?<![0-9A-Za-z])(?:
    (?P<iban>[A-Z]{2}[0-9]{2}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?(?![0-9A-Za-z]))
  | (?P<ip>(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9]))
  | (?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])|[0-9]{1,2}([./])[0-9]{1,2}\4[0-9]{4}(?![0-9]))
  | (?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-]))
  | (?P<number>[0-9](?:[\ -]?[0-9]){12,18}(?![0-9]))
  | (?P<phone>(?:\+[0-9]{1,3}[\ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\ .-][0-9]{3,4}[\ .-][0-9]{3,4}(?![0-9])
             |\+[0-9](?:[\ .-]?[0-9]){7,13}(?![0-9]))
)""", re.VERBOSE)


class Permutation:
    """Keyed permutations of the ranges 0 .. size - 1, one for each kind and size."""

    def __init__(self, key: bytes):
        self.key = key

    def __call__(self, value: int, size: int, kind: str) -> int:
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        mask, width = (1 << half) - 1, (half + 7) // 8
        while True:  # the network permutes a power of four; walk on until back inside the range
            left, right = value >> half, value & mask
            for i in range(ROUNDS):
                data = b"%s|%d|%d|%d" % (kind.encode(), size, i, right)
                left, right = right, left ^ self._digest(data, width) & mask
            value = left << half | right
            if value < size:
                return value

    def _digest(self, data: bytes, width: int) -> int:
        out = b""
        while len(out) < width:
            out += hashlib.blake2b(data + b"|%d" % len(out), key=self.key).digest()
        return int.from_bytes(out[:width], "big")


def _refill(shape: str, characters: str, kind: str = "0") -> str:
    """``shape`` with its digits (or, for kind "a", letters and digits) replaced in order."""
    new = iter(characters)
    return "".join(next(new) if c.isdigit() or kind == "a" and c.isalpha() else c for c in shape)


def _luhn(digits: str) -> int:
    """Sum modulo 10 of a number with its check digit: 0 if it is valid."""
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(c), 10)) for c in even)) % 10


def _mixed(value: str, permute: Permutation, kind: str) -> str:
    """Permute letters among letters and digits among digits, keeping capitals."""
    signs = [c for c in value if c.isalnum()]
    sizes = [10 if c.isdigit() else 26 for c in signs]
    number, size = 0, 1
    for c, n in zip(signs, sizes, strict=True):
        number, size = number * n + (int(c) if n == 10 else ord(c.lower()) - 97), size * n
    number, out = permute(number, size, kind), []
    for c, n in zip(reversed(signs), reversed(sizes), strict=True):
        number, digit = divmod(number, n)
        out.append(str(digit) if n == 10 else chr(digit + (65 if c.isupper() else 97)))
    return _refill(value, "".join(reversed(out)), "a")


def _digits(value: str, permute: Permutation, kind: str) -> str:
    own = re.sub("[^0-9]", "", value)
    return _refill(value, str(permute(int(own), 10 ** len(own), kind)).zfill(len(own)))


def _number(value: str, permute: Permutation) -> str:
    own = re.sub("[^0-9]", "", value)
    if _luhn(own):
        return _digits(value, permute, "account")
    body = str(permute(int(own[:-1]), 10 ** (len(own) - 1), "card")).zfill(len(own) - 1)
    return _refill(value, body + str(-_luhn(body + "0") % 10))


def _iban(value: str, permute: Permutation) -> str | None:
    plain = value.replace(" ", "")
    check = lambda text: int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97
    if not 15 <= len(plain) <= 34 or check(plain) != 1:
        return None
    body = _mixed(plain[4:], permute, "iban" + plain[:2])
    new = plain[:2] + f"{98 - check(plain[:2] + '00' + body):02d}" + body
    return _refill(value, new, "a")


def _ip(value: str, permute: Permutation) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip").to_bytes(4, "big")))


def _date(value: str, permute: Permutation) -> str | None:
    """Year first, or day and month in the order that makes a date (month first with slashes)."""
    a, b, c = (int(p) for p in re.split("[-./]", value))
    orders = [(a, b, c)] if value[4:5] == "-" else [(c, a, b), (c, b, a)] if "/" in value else [(c, b, a)]
    for year, month, day in orders:
        try:
            at = dt.date(year, month, day).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= at <= LAST_DAY:
            return None
        new = dt.date.fromordinal(FIRST_DAY + permute(at - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
        if value[4:5] == "-":
            return new.isoformat()
        first, second = (new.month, new.day) if (year, month, day) == (c, a, b) else (new.day, new.month)
        return f"{first:02d}{value[-5]}{second:02d}{value[-5]}{new.year}"
    return None


_KINDS = {"iban": _iban, "ip": _ip, "date": _date, "number": _number,
          "ssn": lambda v, p: _digits(v, p, "ssn"),
          # The country code stays, the subscriber's number changes.
          "phone": lambda v, p: (code := re.match(r"\+[0-9]{1,3}(?=[ .(-])|", v)[0]) + _digits(v[len(code):], p, "phone")}


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every e-mail address, found from its @ in both directions."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(MAILBOX))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def pseudonymise(text: str, permute: Permutation) -> tuple[str, list[str]]:
    """The text with pseudonyms, and the kinds of the replaced values."""
    kinds: list[str] = []

    def email(address: str) -> str:
        kinds.append("email")
        name, _, end = address.rpartition(".")
        return _mixed(name, permute, "email") + "." + end

    def numbers(piece: str) -> str:
        out, done, at = [], 0, 0
        while m := NUMBERS.search(piece, at):
            kind, value = m.lastgroup, m[0]
            new = _KINDS[kind](value, permute)
            # An IBAN's match can take in words that follow it; what it gives back is searched again.
            while new is None and kind == "iban" and " " in value:
                value = value.rpartition(" ")[0]
                new = _iban(value, permute)
            at = m.start() + len(value)
            if new is not None:
                kinds.append(kind)
                out += [piece[done:m.start()], new]
                done = at
        return "".join([*out, piece[done:]])

    # Numbers inside addresses are the addresses' own, so both are replaced piece by piece.
    parts, at = [], 0
    for start, end in addresses(text):
        parts += [numbers(text[at:start]), email(text[start:end])]
        at = end
    return "".join([*parts, numbers(text[at:])]), kinds


def replace_personal_data(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and the kinds of replaced values in a last column.

    That column is called ``replaced``, or ``replaced_`` if ``docs`` has one of that name.
    Texts are processed whole. Null texts stay null, repeated rows get equal results.
    """
    name = free_name(docs, "replaced")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute, marked = Permutation(key), re.compile("[0-9@]")
        for batch in batches:
            done = [(t, []) if t is None or not marked.search(t) else pseudonymise(t, permute)
                    for t in batch.column(text).to_pylist()]
            at = batch.schema.get_field_index(text)
            yield (batch.set_column(at, batch.schema.field(at), pa.array([t for t, _ in done], pa.string()))
                   .append_column(name, pa.array([k for _, k in done], pa.list_(pa.string()))))

    fields = [*docs.schema.fields, T.StructField(name, T.ArrayType(T.StringType()))]
    return docs.mapInArrow(run, T.StructType(fields))
