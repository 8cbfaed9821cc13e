"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Every value found is checked first (card numbers by their check digit, IP numbers and
dates by their ranges). A keyed Feistel network then permutes all values of that format,
so a pseudonym is as valid as what it replaces, equal values get equal pseudonyms in
every document, and whoever holds the key can turn them back.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dumpworks.llm.rows import free_prefix, with_results

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DAY = r"(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d/-])"
NATIONAL = r"\d{3}-\d{2}-\d{4}(?![\d-])"

FOUND = re.compile(rf"""
    (?P<mail>(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?P<phone>\+\d{{1,3}}[ .-]?\(?\d{{2,4}}\)?(?:[ .-]?\d{{2,4}}){{2,3}}(?!\d))
  | (?P<secret>(?<![A-Za-z0-9])(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{{32,128}}(?![A-Za-z0-9]))
  | (?P<address>(?<![\d.]){ADDRESS})
  | (?P<day>(?<![\d/-]){DAY})
  | (?P<national>(?<![\d-]){NATIONAL})
  | (?P<cards>(?<![\d.])\d(?:-?\d|[ ](?!{ADDRESS}|{DAY}|{NATIONAL})\d){{12,}})
""", re.VERBOSE)


MAY_HOLD = re.compile("[0-9@]")

CARD_DIGITS = range(13, 20)
PRINTED = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4)}
"""Digits in each group of a card number as cards show it."""


DOUBLED = str.maketrans("0123456789", "0246813579")
"""Each digit doubled, and the digits of that added up."""


class Permutation:
    """A keyed permutation of the numbers below ``size`` in which no number stays in place."""

    def __init__(self, key: bytes, kind: str, size: int):
        self.size = size
        self.half = max(1, (max(2, size - 1).bit_length() + 1) // 2)
        self.key = hashlib.blake2b(f"{kind}:{size}".encode(), key=key[:64], digest_size=32).digest()

    def _mask(self, turn: int, value: int) -> int:
        data = turn.to_bytes(1, "big") + value.to_bytes(self.half // 8 + 1, "big")
        digest = hashlib.blake2b(data, key=self.key, digest_size=64).digest()
        return int.from_bytes(digest, "big") & ((1 << self.half) - 1)

    def _feistel(self, value: int, turns: range) -> int:
        low = (1 << self.half) - 1
        while True:  # walk on until the value is inside the domain again
            left, right = value >> self.half, value & low
            if turns.step > 0:
                for turn in turns:
                    left, right = right, left ^ self._mask(turn, right)
            else:
                for turn in turns:
                    left, right = right ^ self._mask(turn, left), left
            value = left << self.half | right
            if value < self.size:
                return value

    def __call__(self, value: int, step: int = 1) -> int:
        """The pseudonym of ``value``; with ``step=-1`` the value of a pseudonym."""
        place = self._feistel(value, range(ROUNDS))
        return self._feistel((place + step) % self.size, range(ROUNDS - 1, -1, -1))


def check_digit(digits: str) -> str:
    """The digit that makes a card number of these first digits valid."""
    total = sum(map(int, digits[-2::-2])) + sum(map(int, digits[::-2].translate(DOUBLED)))
    return str(-total % 10)


def is_card(digits: str) -> bool:
    """Whether the digits have the check digit of a card number."""
    return check_digit(digits[:-1]) == digits[-1] and bool(digits.strip("0"))


def card_places(sizes: list[int]) -> dict[int, list[int]]:
    """For each digit group of a run, after which groups a card number that begins there may end.

    Only the groups' sizes decide. Unbroken numbers and groups as printed on cards come first. Elsewhere the first
    few groups that have enough digits may be a card, of three digits or more each, as any list of small numbers
    would hold a card otherwise; and so may the whole run.
    """
    places: dict[int, list[int]] = {}
    taken = [size in CARD_DIGITS for size in sizes]
    for first, size in enumerate(sizes):
        if taken[first]:
            places[first] = [first + 1]
    for first in range(len(sizes)):
        for form in PRINTED:
            if tuple(sizes[first:first + len(form)]) == form:
                places.setdefault(first, []).append(first + len(form))
                taken[first:first + len(form)] = [True] * len(form)
    whole = not places and sum(sizes) in CARD_DIGITS
    for first in range(len(sizes)):
        end, digits = first, 0
        while end < len(sizes) and not taken[end] and sizes[end] > 2 and digits < CARD_DIGITS.start:
            digits += sizes[end]
            end += 1
        if digits in CARD_DIGITS:
            places.setdefault(first, []).append(end)
    if whole:
        places.setdefault(0, []).append(len(sizes))
    return places


class Pseudonyms:
    """Pseudonyms under one secret key; ``step=-1`` turns them back into the values."""

    def __init__(self, key: bytes, step: int = 1):
        self.key, self.step = key, step
        self.permutations: dict[tuple[str, int], Permutation] = {}
        self.kinds: dict[str, Callable[[str], str | None]] = {
            "mail": self.mail, "phone": lambda v: self.digits("phone", v, len(v.split(" ")[0]) if " " in v else 2),
            "secret": self.secret, "address": self.address, "day": self.day,
            "national": lambda v: self.digits("national", v, 0)}

    def permute(self, kind: str, value: int, size: int) -> int:
        if (kind, size) not in self.permutations:
            self.permutations[kind, size] = Permutation(self.key, kind, size)
        return self.permutations[kind, size](value, self.step)

    def characters(self, kind: str, value: str) -> str:
        """Permute letters among letters and digits among digits; other characters stay."""
        sizes = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in value]
        number, size = 0, 1
        for char, base in zip(value, sizes, strict=True):
            number = number * base + (int(char) if base == 10 else ord(char.lower()) - 97 if base == 26 else 0)
            size *= base
        if size == 1:
            return value
        number, out = self.permute(kind, number, size), []
        for char, base in zip(reversed(value), reversed(sizes), strict=True):
            number, digit = divmod(number, base)
            out.append(char if base == 1 else str(digit) if base == 10 else chr(digit + (65 if char.isupper() else 97)))
        return "".join(reversed(out))

    def digits(self, kind: str, value: str, fixed: int) -> str:
        return value[:fixed] + self.characters(kind, value[fixed:])

    def mail(self, value: str) -> str:
        name, domain = value.rsplit("@", 1)
        return f"{self.characters('mail', name)}@{domain}"

    def secret(self, value: str) -> str:
        number = self.permute("secret", int(value, 16), 16 ** len(value))
        return f"{number:0{len(value)}x}"

    def address(self, value: str) -> str | None:
        parts = [int(part) for part in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, self.permute("address", int.from_bytes(bytes(parts)), 2**32).to_bytes(4)))

    def day(self, value: str) -> str | None:
        style = {"-": "%Y-%m-%d", ".": "%d.%m.%Y"}.get(next(c for c in value if not c.isdigit()))
        for form in [style] if style else ["%d/%m/%Y", "%m/%d/%Y"]:
            try:
                number = datetime.datetime.strptime(value, form).toordinal() - FIRST_DAY
            except ValueError:
                continue
            if 0 <= number <= LAST_DAY - FIRST_DAY:
                return self._day_text(value, number, form)
        return None

    def _day_text(self, value: str, number: int, form: str) -> str:
        size = LAST_DAY - FIRST_DAY + 1
        while True:  # month-first dates stay above the 12th, where they can't be read day-first
            number = self.permute("day", number, size)
            found = datetime.date.fromordinal(FIRST_DAY + number)
            if form != "%m/%d/%Y" or found.day > 12:
                return found.strftime(form)

    def card(self, digits: str) -> str:
        body = self.characters("card", digits[:-1])
        return body + check_digit(body)

    def cards(self, run: str) -> tuple[str, int]:
        """The run with all card numbers replaced, and how many there were.

        Cards are taken from left to right. With its pseudonym a card must still be the first one found there, or the
        result couldn't be turned back. If digits before it would now form a card with its first ones, the
        pseudonym's own pseudonym is tried, and so on; turning back walks the same way.
        """
        groups = re.findall(r"\d+", run)
        places = card_places([len(group) for group in groups])

        def first_card(start: int, stop: int) -> tuple[int, int] | None:
            for first in range(start, stop):
                for end in places.get(first, ()):
                    if is_card("".join(groups[first:end])):
                        return first, end
            return None

        free = count = at = 0
        while at < len(groups):
            found = first_card(at, at + 1)
            at += 1
            if found:
                first, end = found
                near = max(free, first - CARD_DIGITS.stop)  # a card has no more groups than digits
                while True:
                    digits = iter(self.card("".join(groups[first:end])))
                    groups[first:end] = ["".join(next(digits) for _ in group) for group in groups[first:end]]
                    if first_card(near, first + 1) == found:
                        break
                free = at = end
                count += 1
        new = iter("".join(groups))
        return "".join(next(new) if c.isdigit() else c for c in run) if count else run, count

    def replace(self, text: str) -> tuple[str, int]:
        """The text with all valid values replaced, and how many there were."""
        count = 0

        def new(match: re.Match) -> str:
            nonlocal count
            if match.lastgroup == "cards":
                run, n = self.cards(match[0])
                count += n
                return run
            value = self.kinds[match.lastgroup](match[0])
            count += value is not None
            return match[0] if value is None else value

        return (FOUND.sub(new, text), count) if MAY_HOLD.search(text) else (text, 0)


def pseudonymize(docs: DataFrame, key: bytes, keep: list[str] | None = None, step: int = 1) -> DataFrame:
    """Replace personal values in ``text`` and add ``n_replaced``; ``step=-1`` turns a result back.

    A NULL text stays NULL with 0 replacements. Values that fail their check, such as a 16-digit
    number with a wrong check digit, stay as they are. The columns ``keep`` (all by default) stay.
    """
    keep = docs.columns if keep is None else keep
    count = free_prefix(docs) + "count"
    source = docs.select(*[f"`{name}`" for name in dict.fromkeys([*keep, "text"])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key, step)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            done = [(None, 0) if text is None else names.replace(text) for text in batch.column(at).to_pylist()]
            columns = batch.columns
            columns[at] = pa.array([text for text, _ in done], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([n for _, n in done], pa.int64())], names=[*batch.schema.names, count])

    rows = source.mapInArrow(run, StructType([*source.schema.fields, StructField(count, LongType())]))
    return rows.select(*with_results([name for name in keep if name != "text"],
                                     {"text": F.col("text"), "n_replaced": F.col(count)}))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``documents`` table under the key in ``spark.dumpworks.pseudonymKey``.

    Without that setting the key is drawn for this run alone, and nobody can turn the result back.
    """
    key = spark.conf.get("spark.dumpworks.pseudonymKey", None)
    secret = key.encode() if key else secrets.token_bytes(32)
    return pseudonymize(spark.read.parquet(f"{folder}/documents.parquet"), secret, ["doc_id"])
