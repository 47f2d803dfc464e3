"""PII formats: how each is detected, validated, encoded as mixed-radix digits and decoded.

Every format is closed under permutation: any in-range digits decode to a valid value of the same
format. Separators are not encoded, so a value maps to the same digits regardless of its spacing.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from feederlake.llm.documents import let
from feederlake.llm.feistel import make_digit

MONTHS = "January February March April May June July August September October November December".split()
# The 73,049 days from 1900 to 2099 are encoded as a two-digit mixed-radix number.
_FIRST_DAY = "1900-01-01"
_DAY_RADIXES = (17, 4297)
_DATE_FIELD_REGEXES = {
    "year": r"(?:19|20)\d\d",
    "month": r"\d\d?",
    "name": "|".join(MONTHS),
    "day": r"\d\d?",
}
_OCTET_REGEX = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_LABEL_REGEX = (
    r"(?i:\w{0,32}(?:password|passwd|pwd|token|secret|api_?key|access_?key))"
    r"""["']? {0,3}[=:] {0,3}["']?"""
)
_KEY_PREFIX_REGEX = "A[KS]IA|gh[pousr]_|[sr]k_live_|xox[abpr]-"


class PiiFormat(NamedTuple):
    """A PII format. ``pattern`` matches candidates, and ``label`` matches a prefix to preserve."""

    kind: str
    pattern: str
    encode: Callable[[Column], Column]
    decode: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda _: F.lit(True)
    label: str = ""


def matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the nth match of ``pattern`` with the nth element of ``replacements``."""
    segments = F.split(text, pattern)
    return F.array_join(
        F.zip_with(segments, replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _numeric_format(
    kind: str,
    pattern: str,
    digit_pattern: str,
    to_digit: Callable[[Column, Column], Column] = lambda value, _: make_digit(
        value, 0, 10
    ),
    finish: Callable[[Column], Column] = lambda token: token,
    **kwargs: Callable[[Column], Column],
) -> PiiFormat:
    """Build a format that encodes each number matched by ``digit_pattern`` as one digit."""
    return PiiFormat(
        kind,
        rf"(?<!\d\.)(?:{pattern})(?!\.\d)",
        lambda token: F.transform(matches(token, digit_pattern), to_digit),
        lambda token, values: let(
            replace_matches(token, digit_pattern, values), finish
        ),
        **kwargs,
    )


def _luhn_remainder(number: Column) -> Column:
    def weight_digit(character: Column, at: Column) -> Column:
        value = character.cast("int") * (1 + at % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.reverse(matches(number, r"\d")), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _with_luhn_check_digit(number: Column) -> Column:
    payload = F.regexp_replace(number, r"\d$", "")
    return F.concat_ws(
        "", payload, F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), F.lit(10))
    )


def _iban_remainder(account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return F.concat_ws("", remainder, F.conv(character, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(account, "^(.{4})(.*)", "$2$1")
    return F.aggregate(matches(rotated, r"\w"), F.lit(0), update_remainder)


def _with_iban_check_digits(account: Column) -> Column:
    check_digits = 98 - _iban_remainder(F.overlay(account, F.lit("00"), 3))
    return F.overlay(account, F.lpad(check_digits.cast("string"), 2, "0"), 3)


def _nanp_digit(character: Column, at: Column) -> Column:
    """Encode a NANP digit. Area codes and exchanges keep a valid (2-9) or invalid (0-1) start."""
    value = character.cast("int")
    leading_digit = F.when(value >= 2, make_digit(value, 2, 8)).otherwise(
        make_digit(value, 0, 2)
    )
    return F.when(at.isin(0, 3), leading_digit).otherwise(make_digit(value, 0, 10))


def _ssn_format() -> PiiFormat:
    """Build the SSN format: area 001 to 899 excluding 666, with a non-zero group and serial."""

    def encode(token: Column) -> Column:
        area, group, serial = (F.split(token, "-")[i].cast("int") for i in range(3))
        area_index = area - (area > 666).cast("int")
        return F.array(
            make_digit(area_index, 1, 898),
            make_digit(serial, 1, 9999),
            make_digit(group, 1, 99),
        )

    def decode(_: Column, values: Column) -> Column:
        area = values[0] + (values[0] >= 666).cast("int")
        return F.format_string("%03d-%02d-%04d", area, values[2], values[1])

    return PiiFormat(
        "ssn", r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}", encode, decode
    )


def _date_format(template: str, output_format: str) -> PiiFormat:
    """Build a date format from a template with ``{year}``, ``{month}`` or ``{name}``, ``{day}``."""
    field_order = re.findall(r"{(\w+)}", template)
    date_regex = template.format_map(
        {field: f"({regex})" for field, regex in _DATE_FIELD_REGEXES.items()}
    )
    first_day = F.lit(_FIRST_DAY).cast("date")
    high_radix, low_radix = _DAY_RADIXES

    def parse(token: Column) -> Column:
        fields = {
            field: F.regexp_extract(token, date_regex, i)
            for i, field in enumerate(field_order, 1)
        }
        if "name" in fields:
            fields["month"] = F.array_position(F.lit(MONTHS), fields["name"])
        date_parts = (fields[field].cast("int") for field in ("year", "month", "day"))
        return F.try_make_timestamp_ntz(*date_parts, F.lit(0), F.lit(0), F.lit(0)).cast(
            "date"
        )

    def to_digits(days: Column) -> Column:
        return F.array(
            make_digit(F.floor(days / low_radix), 0, high_radix),
            make_digit(days % low_radix, 0, low_radix),
        )

    def encode(token: Column) -> Column:
        return let(F.datediff(parse(token), first_day), to_digits)

    def decode(_: Column, values: Column) -> Column:
        return F.date_format(
            F.date_add(first_day, values[0] * low_radix + values[1]), output_format
        )

    return PiiFormat(
        "date",
        rf"(?<!\d\.){date_regex}(?!\.\d)",
        encode,
        decode,
        lambda text: parse(text).isNotNull(),
    )


def _alphanumeric_format(
    kind: str, pattern: str, char_pattern: str, char_ranges: list[str], label: str = ""
) -> PiiFormat:
    """Build a format in which each letter or numeral stays within its character range."""

    def to_digit(character: Column) -> Column:
        cases = (
            F.when(
                character.between(*char_range),
                make_digit(
                    F.ascii(character), ord(char_range[0]), _char_range_size(char_range)
                ),
            )
            for char_range in char_ranges
        )
        return F.coalesce(*cases)

    return PiiFormat(
        kind,
        f"(?:{label}){pattern}",
        lambda token: F.transform(matches(token, char_pattern), to_digit),
        lambda token, values: replace_matches(
            token, char_pattern, F.transform(values, lambda code: F.char(code))
        ),
        label=label,
    )


def _char_range_size(char_range: str) -> int:
    return ord(char_range[1]) - ord(char_range[0]) + 1


def get_builtin_formats(day_first: bool = False) -> list[PiiFormat]:
    """Return all built-in formats. ``day_first`` disambiguates dates such as 03/04/2020."""
    slash_date = ("{day}/{month}", "dd/MM") if day_first else ("{month}/{day}", "MM/dd")
    # Hexadecimal letters have their own range, so that hexadecimal tokens remain hexadecimal.
    token_char_ranges = ["09", "af", "gz", "AF", "GZ"]
    return [
        _alphanumeric_format(
            "email",
            r"[\p{L}\w][\p{L}\w.%+-]{0,63}@(?:[\p{L}\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
            r"[A-Za-z\d](?=.*\.)",
            ["09", "az", "AZ"],
        ),
        _alphanumeric_format(
            "secret",
            r"[A-Za-z\d-]{16,}+",
            r"[A-Za-z\d]",
            token_char_ranges,
            _KEY_PREFIX_REGEX,
        ),
        _alphanumeric_format(
            "secret",
            r"(?=[\w+/-]*\d)[\w+/-]{8,}+",
            r"[A-Za-z\d]",
            token_char_ranges,
            _SECRET_LABEL_REGEX,
        ),
        _numeric_format(
            "iban",
            r"[A-Z]{2}(?!0[01]|99)\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
            r"(?<=.{4})\d",
            finish=_with_iban_check_digits,
            is_valid=lambda account: _iban_remainder(account) == 1,
        ),
        _numeric_format(
            "card",
            r"\d{16}|[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
            r"(?!^)\d(?!$)",
            finish=_with_luhn_check_digit,
            is_valid=lambda number: _luhn_remainder(number) == 0,
        ),
        _ssn_format(),
        _numeric_format(
            "phone",
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d|[2-9]\d\d[ .-][2-9])\d\d[ .-]\d{4}|\+1 ?\d{10}",
            r"\d(?=(?:\D*\d){0,9}$)",
            _nanp_digit,
        ),
        # Keep the first three digits to preserve the country code.
        _numeric_format(
            "phone",
            r"\+[2-9](?:[ .()-]{0,2}\d){7,14}",
            r"(?<=\d\D{0,2}\d\D{0,2}\d\D{0,2})\d",
        ),
        _numeric_format(
            "ip_address",
            r"\.".join([_OCTET_REGEX] * 4),
            r"\d+",
            lambda octet, _: make_digit(octet, 0, 256),
        ),
        _date_format("{year}-{month}-{day}", "yyyy-MM-dd"),
        _date_format("{year}/{month}/{day}", "yyyy/MM/dd"),
        _date_format(slash_date[0] + "/{year}", slash_date[1] + "/yyyy"),
        _date_format(r"{day}\.{month}\.{year}", "dd.MM.yyyy"),
        _date_format("{name} {day}, {year}", "MMMM d, yyyy"),
        _date_format("{day} {name} {year}", "d MMMM yyyy"),
    ]
