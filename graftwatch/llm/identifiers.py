"""PII identifier formats: detection, validation, and conversion to and from mixed-radix numbers."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from graftwatch.llm.feistel import bind_once

# Prevent matches inside a longer number or alphanumeric code.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_RIGHT_BOUNDARY = r"(?![A-Za-z]{0,64}[0-9]|\.[0-9])"

# The years 1900 to 2099 span 17 * 4297 days.
_MIN_DATE = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"


@dataclass(frozen=True)
class IdentifierFormat:
    """A text format for one identifier type. Formats of the same ``kind`` map equal values to the same pseudonym.

    Attributes:
        pattern: Regex that matches candidate identifiers in a text.
        part: Regex that extracts the parts of a candidate. Text between parts is preserved.
        digits: Converts the parts to a mixed-radix number.
        radices: Returns the radix of each digit, given the parts.
        written: Builds the replacement parts from the original parts and the new digits.
        is_valid: Checks whether the parts form a valid identifier.
    """

    kind: str
    pattern: str
    part: str
    digits: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    written: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda parts: F.lit(True)


def standard_formats(day_first: bool = False) -> list[IdentifierFormat]:
    """Return formats for email addresses, IBANs, payment cards, phone numbers, SSNs, IPv4 addresses and dates.

    Args:
        day_first: Parse slash-separated dates as day/month/year instead of month/day/year.
    """
    return [
        _email_format(),
        _iban_format(),
        _card_format(),
        _phone_format(
            r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
            lambda parts: F.size(parts) - 10,
        ),
        _phone_format(r"\+1(?:[ .()-]{0,2}[0-9]){10}", lambda parts: F.lit(1)),
        _phone_format(
            r"\+[2-9](?:[ ()-]{0,2}[0-9]){7,14}(?![/-][0-9])", lambda parts: F.lit(2)
        ),
        _ssn_format(),
        _ipv4_format(),
        _date_format(f"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}", "ymd"),
        _date_format(rf"[0-9]{{1,2}}\.[0-9]{{1,2}}\.{_YEAR_PATTERN}", "dmy"),
        _date_format(
            f"[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR_PATTERN}", "dmy" if day_first else "mdy"
        ),
    ]


def _email_format() -> IdentifierFormat:
    """Build the email format, preserving the top-level domain and ASCII character classes (upper, lower, digit)."""
    local = r"[\p{L}\p{N}._%+-]"
    label = r"[\p{L}\p{N}-]{1,63}+"
    pattern = rf"(?<!{local}){local}{{1,256}}+@(?:{label}\.){{1,8}}[A-Za-z]{{2,24}}"
    return IdentifierFormat(
        "email",
        pattern,
        r"[0-9A-Za-z](?=.*\.)",
        _encode_chars,
        _char_radices,
        _decode_chars,
    )


def _iban_format() -> IdentifierFormat:
    """Build the IBAN format, preserving the country code and recomputing the check digits."""

    def build_iban(parts: Column, bban: Column) -> Column:
        country = F.slice(parts, 1, 2)
        numbers = F.transform(
            F.concat(bban, country), lambda symbol: F.conv(symbol, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        check_digits = F.lpad((98 - remainder * 100 % 97).cast("string"), 2, "0")
        return F.concat(
            country, F.array(check_digits.substr(1, 1), check_digits.substr(2, 1)), bban
        )

    return IdentifierFormat(
        "iban",
        f"{_LEFT_BOUNDARY}[A-Z]{{2}}[0-9]{{2}}(?:[0-9A-Z]{{11,30}}|(?: [0-9A-Z]{{4}}){{2,7}}(?: [0-9]{{1,3}})?){_RIGHT_BOUNDARY}",
        "[0-9A-Z]",
        lambda parts: _encode_chars(_skip_parts(parts, 4)),
        lambda parts: _char_radices(_skip_parts(parts, 4)),
        lambda parts, digits: bind_once(
            _decode_chars(_skip_parts(parts, 4), digits),
            lambda bban: build_iban(parts, bban),
        ),
        lambda parts: parts == build_iban(parts, _skip_parts(parts, 4)),
    )


def _card_format() -> IdentifierFormat:
    """Build the format for Luhn-valid card numbers, preserving the network digit and recomputing the check digit."""

    def get_account_digits(parts: Column) -> Column:
        return F.slice(parts, 2, F.size(parts) - 2).cast("array<long>")

    def build_card_number(parts: Column, digits: Column) -> Column:
        payload = F.concat(F.slice(parts, 1, 1).cast("array<long>"), digits)
        terms = F.transform(
            F.reverse(payload),
            lambda d, i: F.when((i % 2 == 0) & (d < 9), d * 2 % 9).otherwise(d),
        )
        check_digit = F.pmod(
            -F.aggregate(terms, F.lit(0).cast("long"), lambda acc, term: acc + term),
            F.lit(10),
        )
        return F.concat(payload, F.array(check_digit)).cast("array<string>")

    return IdentifierFormat(
        "card",
        f"{_LEFT_BOUNDARY}[2-6][0-9]{{3}}(?:[0-9]{{9,15}}|(?:[ -][0-9]{{4}}){{3}}|[ -][0-9]{{6}}[ -][0-9]{{4,5}}){_RIGHT_BOUNDARY}",
        "[0-9]",
        get_account_digits,
        lambda parts: F.array_repeat(F.lit(10), F.size(parts) - 2),
        build_card_number,
        lambda parts: parts == build_card_number(parts, get_account_digits(parts)),
    )


def _phone_format(
    pattern: str, prefix_length: Callable[[Column], Column]
) -> IdentifierFormat:
    """Build a phone format, preserving the first ``prefix_length`` digits, which identify the country or region."""
    return IdentifierFormat(
        "phone",
        f"{_LEFT_BOUNDARY}{pattern}{_RIGHT_BOUNDARY}",
        "[0-9]",
        lambda parts: _skip_parts(parts, prefix_length(parts)),
        lambda parts: F.array_repeat(F.lit(10), F.size(parts) - prefix_length(parts)),
        lambda parts, digits: F.concat(
            F.slice(parts, 1, prefix_length(parts)), digits.cast("array<string>")
        ),
    )


def _ssn_format() -> IdentifierFormat:
    """Build the SSN format, excluding all-zero parts and the unissued area numbers 666 and 900 to 999."""

    def to_digits(parts: Column) -> Column:
        offsets = F.transform(parts, lambda part: part.cast("long") - 1)
        return F.transform(
            offsets, lambda offset, i: offset - ((i == 0) & (offset > 665)).cast("long")
        )

    def to_parts(parts: Column, digits: Column) -> Column:
        numbers = F.transform(
            digits,
            lambda digit, i: digit + 1 + ((i == 0) & (digit >= 665)).cast("long"),
        )
        return F.zip_with(parts, numbers, _zero_pad_like)

    pattern = f"{_LEFT_BOUNDARY}(?!000|666|9)[0-9]{{3}}-(?!00)[0-9]{{2}}-(?!0000)[0-9]{{4}}{_RIGHT_BOUNDARY}"
    return IdentifierFormat(
        "ssn",
        pattern,
        "[0-9]+",
        to_digits,
        lambda parts: F.lit([898, 99, 9999]),
        to_parts,
    )


def _ipv4_format() -> IdentifierFormat:
    """Build the IPv4 format. Each octet keeps its digit count and stays within 0 to 255."""

    def select_by_width(
        part: Column, one_digit: int, two_digit: int, three_digit: int
    ) -> Column:
        return (
            F.when(part.cast("int") < 10, one_digit)
            .when(part.cast("int") < 100, two_digit)
            .otherwise(three_digit)
        )

    def format_octet(part: Column, offset: Column) -> Column:
        return _zero_pad_like(part, offset + select_by_width(part, 0, 10, 100))

    return IdentifierFormat(
        "ip",
        rf"{_LEFT_BOUNDARY}[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}{_RIGHT_BOUNDARY}",
        "[0-9]+",
        lambda parts: F.transform(
            parts, lambda part: part.cast("int") - select_by_width(part, 0, 10, 100)
        ),
        lambda parts: F.transform(
            parts, lambda part: select_by_width(part, 10, 90, 156)
        ),
        lambda parts, offsets: F.zip_with(parts, offsets, format_octet),
        lambda parts: F.forall(parts, lambda part: part.cast("int") <= 255),
    )


def _date_format(pattern: str, field_order: str) -> IdentifierFormat:
    """Build a format for calendar dates from 1900 to 2099, with year, month and day in ``field_order``."""
    low_radix = _DAY_RADICES[0]

    def parse_date(parts: Column) -> Column:
        return F.concat_ws(
            "-", *(parts[field_order.index(field)] for field in "ymd")
        ).try_cast("date")

    def to_digits(parts: Column) -> Column:
        day_offset = F.datediff(parse_date(parts), F.lit(_MIN_DATE))
        return bind_once(
            day_offset,
            lambda number: F.array(number % low_radix, F.floor(number / low_radix)),
        )

    def to_parts(parts: Column, number: Column) -> Column:
        new_date = F.date_add(
            F.lit(_MIN_DATE), (number[0] + number[1] * low_radix).cast("int")
        )
        fields = {"y": F.year(new_date), "m": F.month(new_date), "d": F.day(new_date)}
        return F.zip_with(
            parts, F.array(*(fields[field] for field in field_order)), _zero_pad_like
        )

    return IdentifierFormat(
        "date",
        rf"{_LEFT_BOUNDARY}{pattern}(?!\.?[0-9])",
        "[0-9]+",
        to_digits,
        lambda parts: F.lit(list(_DAY_RADICES)),
        to_parts,
        lambda parts: parse_date(parts).isNotNull(),
    )


def _skip_parts(parts: Column, n_skipped: Column | int) -> Column:
    return F.slice(parts, n_skipped + 1, F.size(parts))


def _zero_pad_like(part: Column, number: Column) -> Column:
    """Left-pad ``number`` with zeros to at least the width of the ``part`` it replaces."""
    text = number.cast("string")
    return F.concat(F.repeat(F.lit("0"), F.length(part) - F.length(text)), text)


def _char_class_base(symbol: Column) -> Column:
    return (
        F.when(symbol <= "9", ord("0"))
        .when(symbol <= "Z", ord("A"))
        .otherwise(ord("a"))
    )


def _encode_chars(symbols: Column) -> Column:
    return F.transform(
        symbols, lambda symbol: F.ascii(symbol) - _char_class_base(symbol)
    )


def _char_radices(symbols: Column) -> Column:
    return F.transform(symbols, lambda symbol: F.when(symbol <= "9", 10).otherwise(26))


def _decode_chars(old: Column, values: Column) -> Column:
    return F.zip_with(
        old, values, lambda symbol, value: F.char(_char_class_base(symbol) + value)
    )
