"""PII identifier formats used by `pseudonyms`: detection, validation, encoding and decoding.

Each format encodes a valid value as mixed-radix digits, such that any other digit sequence with
the same radices decodes to another valid value.
"""

import string
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradestream.functions.arrays import let

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"


def interleave(segments: Column, separators: Column) -> Column:
    """Concatenate ``segments``, inserting the next of ``separators`` between each adjacent pair."""
    return F.array_join(
        F.zip_with(segments, separators, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _extract_all(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_all(value, "[0-9]").cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(F.split(value, "[0-9]"), digits.cast("array<string>"))


@dataclass(frozen=True)
class IdentifierFormat(ABC):
    """Base class for identifier formats.

    Formats with the same ``kind`` share a permutation. ``pattern`` must have no capturing groups.
    """

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        """Check any constraints that the pattern does not cover."""
        return F.lit(True)

    @abstractmethod
    def read(self, value: Column) -> tuple[Column, Column]:
        """Return the digits to permute and their radices."""

    @abstractmethod
    def write(self, value: Column, digits: Column) -> Column:
        """Rebuild ``value`` from the given ``digits``, preserving its format."""


class Card(IdentifierFormat):
    """Card number. Preserves the first (network) digit and recomputes the Luhn check digit."""

    def is_valid(self, value):
        return self._luhn_sum(_extract_digits(value)) % 10 == 0

    def read(self, value):
        count = F.size(_extract_digits(value)) - 2
        return F.slice(_extract_digits(value), 2, count), F.array_repeat(
            F.lit(10), count
        )

    def write(self, value, digits):
        payload = F.concat(F.slice(_extract_digits(value), 1, 1), digits)
        check_digit = F.pmod(
            -self._luhn_sum(F.concat(payload, F.array(F.lit(0)))), F.lit(10)
        )
        return _replace_digits(value, F.concat(payload, F.array(check_digit)))

    @staticmethod
    def _luhn_sum(digits: Column) -> Column:
        def term(digit: Column, position: Column) -> Column:
            return F.when((position % 2 == 0) | (digit == 9), digit).otherwise(
                2 * digit % 9
            )

        return F.aggregate(
            F.transform(F.reverse(digits), term), F.lit(0), lambda acc, x: acc + x
        )


class Phone(IdentifierFormat):
    """Phone number. Permutes the last ten digits, so it matches with or without a country code."""

    def is_valid(self, value):
        return F.size(_extract_digits(value)).between(10, 15)

    def read(self, value):
        return F.slice(_extract_digits(value), -10, 10), F.array_repeat(F.lit(10), 10)

    def write(self, value, digits):
        prefix = F.slice(_extract_digits(value), 1, F.size(_extract_digits(value)) - 10)
        return _replace_digits(value, F.concat(prefix, digits))


class SocialSecurity(IdentifierFormat):
    """US Social Security number. The area is 001-899 excluding 666, and no part may be zero."""

    def is_valid(self, value):
        return ~value.rlike("^(000|666|9)|-00-|0000$")

    def read(self, value):
        area, group, serial = (
            F.split(value, "-")[part].cast("int") for part in range(3)
        )
        digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
        return digits, F.lit([898, 99, 9999])

    def write(self, value, digits):
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class IPv4Address(IdentifierFormat):
    """IPv4 address. Preserves the number of digits in each octet."""

    def is_valid(self, value):
        return (F.array_max(self._parts(value)) <= 255) & ~value.rlike(r"\b0\d")

    def read(self, value):
        octets = self._parts(value)
        radices = F.transform(octets, lambda octet: self._by_width(octet, 10, 90, 156))
        return (
            F.transform(
                octets, lambda octet: octet - self._by_width(octet, 0, 10, 100)
            ),
            radices,
        )

    def write(self, value, digits):
        octets = F.zip_with(
            self._parts(value),
            digits,
            lambda octet, digit: self._by_width(octet, 0, 10, 100) + digit,
        )
        return F.array_join(octets.cast("array<string>"), ".")

    @staticmethod
    def _parts(value: Column) -> Column:
        return F.split(value, r"\.").cast("array<int>")

    @staticmethod
    def _by_width(
        octet: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return (
            F.when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits)
        )


@dataclass(frozen=True)
class Date(IdentifierFormat):
    """Calendar date from 1900 to 2099. The range has 17 * 4,297 days, which gives the radices."""

    layout: str

    def is_valid(self, value):
        return F.try_to_date(value, self.layout).isNotNull()

    def read(self, value):
        day_offset = F.date_diff(F.try_to_date(value, self.layout), self._first_day())
        return F.array(day_offset % 17, F.floor(day_offset / 17).cast("int")), F.lit(
            [17, 4297]
        )

    def write(self, value, digits):
        return F.date_format(
            F.date_add(self._first_day(), digits[0] + 17 * digits[1]), self.layout
        )

    @staticmethod
    def _first_day() -> Column:
        return F.lit("1900-01-01").cast("date")


@dataclass(frozen=True)
class Alphanumeric(IdentifierFormat):
    """Permutes the characters that match ``symbol``; digits stay digits and letters keep case."""

    symbol: str

    def read(self, value):
        chars = _extract_all(value, self.symbol)
        radices = F.transform(chars, lambda char: F.when(char <= "9", 10).otherwise(26))
        return (
            F.transform(chars, lambda char: F.ascii(char) - self._zero(char)),
            radices,
        )

    def write(self, value, digits):
        chars = F.zip_with(
            _extract_all(value, self.symbol),
            digits,
            lambda char, digit: F.char(self._zero(char) + digit),
        )
        return interleave(F.split(value, self.symbol), chars)

    @staticmethod
    def _zero(char: Column) -> Column:
        return (
            F.when(char <= "9", ord("0"))
            .when(char <= "Z", ord("A"))
            .otherwise(ord("a"))
        )


class Iban(Alphanumeric):
    """IBAN. Preserves the country code and recomputes the mod-97 check digits."""

    def is_valid(self, value):
        return self._remainder(value) == 1

    def write(self, value, digits):
        def with_check_digits(iban: Column) -> Column:
            check_digits = 98 - self._remainder(F.overlay(iban, F.lit("00"), 3))
            return F.overlay(iban, F.format_string("%02d", check_digits), 3)

        return let(super().write(value, digits), with_check_digits)

    @staticmethod
    def _remainder(value: Column) -> Column:
        def update_remainder(remainder: Column, char: Column) -> Column:
            char_value = (
                F.position(char, F.lit(string.digits + string.ascii_uppercase)) - 1
            )
            return (
                remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
            ) % 97

        rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
        return F.aggregate(
            _extract_all(rotated, "[0-9A-Z]"), F.lit(0), update_remainder
        )


# Order matters: if several patterns match at the same position, the first takes precedence.
FORMATS = (
    Alphanumeric(
        "email",
        r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        symbol=r"[A-Za-z0-9](?=.*\.)",
    ),
    Iban(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}"
        r"|(?: [A-Z]{4})?(?: (?![A-Z]{4})[A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        symbol="(?<=.{4})[A-Z0-9]",
    ),
    Card(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    ),
    SocialSecurity("ssn", r"\d{3}-\d\d-\d{4}"),
    IPv4Address("ip", r"\d{1,3}(?:\.\d{1,3}){3}"),
    Date("date", r"(?:19|20)\d\d-\d\d-\d\d", "yyyy-MM-dd"),
    Date("date", r"\d\d/\d\d/(?:19|20)\d\d", "MM/dd/yyyy"),
    Date("date", r"\d\d\.\d\d\.(?:19|20)\d\d", "dd.MM.yyyy"),
    Date("date", rf"{_MONTH} [1-9]\d?, (?:19|20)\d\d", "MMMM d, yyyy"),
    Date("date", rf"[1-9]\d? {_MONTH} (?:19|20)\d\d", "d MMMM yyyy"),
    Phone(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){9,14}?",
    ),
)
