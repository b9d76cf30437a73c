"""Replaces personal numbers, dates and addresses by pseudonyms of the same format.

Each value is found by its pattern, validated (check digits, number ranges, the calendar) and read as a
number below the count of valid values of its format. A keyed Feistel network permutes these numbers, and
the result is written back in the format of the original. So a pseudonym passes the same checks as a real
value, equal values get equal pseudonyms in all documents without any table of them, different values
never share one, and whoever has the key can restore the text.

A day has one pseudonym, however it is written. That is written in the order and with the separators of the original,
but year first if it was month first and the new day is no greater than 12, since that would read as
day first. A restored date is the same day; leading zeros may differ from the original if none of its fields shows them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.columns import extended, packed, unpacked

_ROUNDS = 10
_DIGITS, _LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()

#: Countries by the length of their account numbers (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Numbers of their country's length, so that no following word is taken along; else any length."""
    known = [
        rf"(?:{'|'.join(names.split())})\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf"[ ]?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
        for length, names in _IBAN_COUNTRIES.items()
    ]
    return rf"\b(?=[A-Z]{{2}}\d{{2}})(?:{'|'.join(known)}|[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{2,7}}(?:[ ]?[A-Z0-9]{{1,3}})?)\b"


_PATTERN = re.compile(
    r"""(?P<email>(?<![\w.+-])[\w.+-]+(?=@[\w-]+(?:\.[\w-]+)+))
    |(?P<iban>""" + _iban_pattern() + r""")
    |(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))
    |(?P<card>(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\5\d{4}\5\d{4}|\d{4}([ -])\d{6}\6\d{5})(?!\d))
    |(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
    |(?P<phone>(?<![\d(])\(\d{3}\)[ ]?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])\d{3}([ .-])\d{3}\9\d{4}(?![\d-])|(?<=\+)\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,4}(?!\d))
    |(?P<day>(?<![\d/.-])(?:\d{4}([/.-])\d{1,2}\11\d{1,2}|\d{1,2}([/.-])\d{1,2}\12\d{4})(?![\d/-]))""",
    re.VERBOSE | re.ASCII,
)


class Pseudonyms:
    """Replaces and restores the values of texts under one key."""

    def __init__(self, key: str):
        self.key = key.encode()

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced."""
        return self._each(text, 1)

    def restore(self, text: str) -> str:
        """The text that ``replace`` was given."""
        return self._each(text, -1)[0]

    def _each(self, text: str, way: int) -> tuple[str, int]:
        done = 0

        def one(found: re.Match) -> str:
            nonlocal done
            new = getattr(self, f"_{found.lastgroup}")(found[0], way)
            done += new is not None
            return found[0] if new is None else new

        return _PATTERN.sub(one, text), done

    def _permuted(self, kind: str, value: int, size: int, way: int, valid: Callable[[int], bool] = lambda _: True) -> int:
        """Where the network moves a number below ``size``; numbers that aren't valid are stepped over."""
        a = isqrt(size - 1) + 1
        b = -(-size // a)

        def noise(i: int, half: int) -> int:
            return int.from_bytes(blake2b(f"{kind} {size} {i} {half}".encode(), key=self.key[:64], digest_size=16).digest())

        while True:
            left, right = divmod(value, b)
            for i in range(_ROUNDS)[::way]:
                if i % 2:
                    right = (right + way * noise(i, left)) % b
                else:
                    left = (left + way * noise(i, right)) % a
            value = left * b + right
            if value < size and valid(value):
                return value

    def _characters(self, kind: str, text: str, alphabets: list[str], way: int) -> str:
        """Permutes a text among all whose characters come from the same alphabets."""
        value, size = 0, 1
        for c, alphabet in zip(text, alphabets, strict=True):
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
        value, out = self._permuted(kind, value, size, way) if size > 1 else value, ""
        for alphabet in reversed(alphabets):
            value, at = divmod(value, len(alphabet))
            out = alphabet[at] + out
        return out

    def _email(self, text: str, way: int) -> str:
        lower = text.lower()
        new = self._characters("email", lower, [_DIGITS if c in _DIGITS else _LETTERS if c in _LETTERS else c for c in lower], way)
        return "".join(n.upper() if c.isupper() else n for c, n in zip(text, new, strict=True))

    def _iban(self, text: str, way: int) -> str | None:
        plain = text.replace(" ", "")
        if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 != 1:
            return None
        own = plain[4:]
        new = self._characters(f"iban {plain[:2]}", own, [_DIGITS if c in _DIGITS else _LETTERS.upper() for c in own], way)
        rest = int("".join(str(int(c, 36)) for c in new + plain[:2] + "00")) % 97
        return _into(text, f"{plain[:2]}{98 - rest:02d}{new}")

    def _ip(self, text: str, way: int) -> str | None:
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255 or text != ".".join(map(str, parts)):
            return None
        return ".".join(map(str, self._permuted("ip", int.from_bytes(bytes(parts)), 1 << 32, way).to_bytes(4)))

    def _card(self, text: str, way: int) -> str | None:
        digits = [c for c in text if c in _DIGITS]
        if _luhn(digits[:-1]) != int(digits[-1]):
            return None
        new = digits[0] + self._characters(f"card {digits[0]}", "".join(digits[1:-1]), [_DIGITS] * (len(digits) - 2), way)
        return _into(text, f"{new}{_luhn(list(new))}")

    def _ssn(self, text: str, way: int) -> str | None:
        def valid(n: int) -> bool:
            return 0 < n // 1_000_000 < 900 and n // 1_000_000 != 666 and 0 < n // 10_000 % 100 and 0 < n % 10_000

        number = int(text.replace("-", ""))
        return _into(text, f"{self._permuted('ssn', number, 900_000_000, way, valid):09d}") if valid(number) else None

    def _phone(self, text: str, way: int) -> str | None:
        digits = "".join(c for c in text if c in _DIGITS)
        if not 8 <= len(digits) <= 15:
            return None
        code, own = (digits[:-10], digits[-10:]) if len(digits) in (10, 11) else (digits[:2], digits[2:])
        # Area and exchange codes start with 2 to 9; other numbers keep to their own kind.
        alphabets = [(_DIGITS[2:] if c >= "2" else _DIGITS[:2]) if i in (0, 3) else _DIGITS for i, c in enumerate(own)]
        return _into(text, code + self._characters("phone", own, alphabets, way))

    def _day(self, text: str, way: int) -> str | None:
        sep = next(c for c in text if c not in _DIGITS)
        fields = text.split(sep)
        order = "ymd" if len(fields[0]) == 4 else "dmy" if int(fields[1]) <= 12 else "mdy"
        own = dict(zip(order, map(int, fields), strict=True))
        try:
            day = date(own["y"], own["m"], own["d"]).toordinal() - _FIRST_DAY
        except ValueError:
            return None
        if not 0 <= day < _DAYS:
            return None
        new = date.fromordinal(self._permuted("day", day, _DAYS, way) + _FIRST_DAY)
        if order == "mdy" and new.day <= 12:
            order = "ymd"
        width = 2 if all(len(field) > 1 for field in fields) else 1
        parts = {"y": str(new.year), "m": f"{new.month:0{width}d}", "d": f"{new.day:0{width}d}"}
        return sep.join(parts[x] for x in order)


def _luhn(digits: list[str]) -> int:
    """The check digit for the digits before it."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _into(text: str, characters: str) -> str:
    """Writes the characters in place of the letters and digits of ``text``."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in text)


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replaces the values in ``text`` of every row and adds n_replaced; other columns stay as they are.

    Null texts stay null, with nothing replaced. Whole texts are read, and each row is handled alone. An input
    column named n_replaced is left out. Values that fail their check are no personal data and stay.
    """
    kept = packed(documents, "n_replaced")
    pseudonyms, telling = Pseudonyms(key), re.compile("[0-9@]")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            done = [pseudonyms.replace(t) if t and telling.search(t) else (t, 0) for t in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array([t for t, _ in done], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in done], pa.int32())], [*batch.schema.names, "n_replaced"])

    return kept.mapInArrow(replace, extended(kept.schema, "n_replaced int")).select(*unpacked(documents, "n_replaced"), "n_replaced")
