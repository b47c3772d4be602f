"""PII type definitions: detection patterns, validation and format-preserving pseudonymization."""

import datetime
import ipaddress
import re
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from hitloom.llm.feistel import Feistel

_DIGITS = (digits,)
_HEX = (digits, "abcdef", "ABCDEF")
_ALPHANUMERIC = (digits, ascii_lowercase, ascii_uppercase)
_ACCENTED = "".join(
    letter for letter in map(chr, range(0xE0, 0xFF)) if letter.isalpha()
)
_CYRILLIC = "".join(map(chr, range(0x430, 0x450)))
_NAME_ALPHABETS = (
    *_ALPHANUMERIC,
    _ACCENTED,
    _ACCENTED.upper(),
    _CYRILLIC,
    _CYRILLIC.upper(),
)
_NAME = "".join(_NAME_ALPHABETS) + "ß"

_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_MONTH_PATTERN = f"(?P<month>{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_DATE_ORDINALS = range(
    datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal()
)
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


@dataclass(frozen=True)
class PiiType:
    """Detection and pseudonymization rules for one PII format.

    Attributes:
        name: The PII category, such as ``email`` or ``phone``.
        hint: A cheap RE2 prefilter that matches every text containing this format.
        pattern: The regex that finds candidates. Only the ``value`` group is replaced.
        permute: Returns a candidate's pseudonym, or None if it fails validation.
    """

    name: str
    hint: str
    pattern: re.Pattern
    permute: Callable[[re.Match, Feistel], str | None]


def _compile_with_boundaries(value_pattern: str, prefix: str = "") -> re.Pattern:
    """Compile a pattern that does not match inside a longer word, decimal number or version string."""
    return re.compile(
        rf"(?<!\w)(?<!\d\.){prefix}(?P<value>{value_pattern})(?!\w|\.\d)", re.ASCII
    )


def _luhn_digit(payload: str) -> str:
    values = [int(digit) for digit in reversed(payload) if digit in digits]
    return str(
        -(sum(sum(divmod(2 * value, 10)) for value in values[::2]) + sum(values[1::2]))
        % 10
    )


def _pseudonymize_card(match: re.Match, cipher: Feistel) -> str | None:
    """Pseudonymize a card number, preserving the leading network digit and recomputing the Luhn check digit."""
    number = match["value"]
    if number[-1] != _luhn_digit(number[:-1]):
        return None
    payload = number[0] + cipher.text(number[1:-1], _DIGITS, "card")
    return payload + _luhn_digit(payload)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(char, 36)) for char in account.replace(" ", "") + country)
    return f"{98 - int(number) * 100 % 97:02d}"


def _pseudonymize_iban(match: re.Match, cipher: Feistel) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    country = match["value"][:2]
    check_digits = match["value"][2:4]
    account = match["value"][4:]
    if check_digits != _iban_check_digits(country, account):
        return None
    account = cipher.text(account, _ALPHANUMERIC, "iban")
    return country + _iban_check_digits(country, account) + account


def _pseudonymize_ssn(match: re.Match, cipher: Feistel) -> str | None:
    is_valid_ssn = re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match
    return (
        cipher.text(match["value"], _DIGITS, "ssn", is_valid_ssn)
        if is_valid_ssn(match["value"])
        else None
    )


def _pseudonymize_phone(match: re.Match, cipher: Feistel) -> str | None:
    """Pseudonymize the national number. Any country code is outside the ``value`` group and is preserved."""
    is_valid = 7 <= sum(char in digits for char in match["value"]) <= 14
    return cipher.text(match["value"], _DIGITS, "phone") if is_valid else None


def _pseudonymize_ipv4(match: re.Match, cipher: Feistel) -> str | None:
    """Pseudonymize an IPv4 address, preserving the digit count of each octet."""
    octets = match["value"].split(".")
    ranges = [_OCTET_RANGES[len(octet)] for octet in octets]
    if not all(int(octet) in values for octet, values in zip(octets, ranges)):
        return None
    indices = [values.index(int(octet)) for octet, values in zip(octets, ranges)]
    indices = cipher.digits(indices, list(map(len, ranges)), "ip")
    return ".".join(str(values[index]) for index, values in zip(indices, ranges))


def _pseudonymize_ipv6(match: re.Match, cipher: Feistel) -> str | None:
    try:
        ipaddress.IPv6Address(match["value"])
    except ValueError:
        return None
    return (
        cipher.text(match["value"], _HEX, "ip")
        if re.search("[0-9]", match["value"])
        else None
    )


def _pseudonymize_email(match: re.Match, cipher: Feistel) -> str:
    """Pseudonymize an email address, mapping each domain consistently and preserving the top-level domain."""
    mailbox, domain = match["value"].split("@")
    return f"{cipher.text(mailbox, _NAME_ALPHABETS, 'mailbox')}@{cipher.text(domain, _NAME_ALPHABETS, 'domain')}"


def _key(match: re.Match, cipher: Feistel) -> str:
    """Pseudonymize a secret. The output is hexadecimal if and only if the input is."""
    has_non_hex_letter = re.compile("[g-zG-Z]").search
    if has_non_hex_letter(match["value"]):
        return cipher.text(match["value"], _ALPHANUMERIC, "secret", has_non_hex_letter)
    return cipher.text(match["value"], _HEX, "secret")


def _pseudonymize_date(
    match: re.Match, cipher: Feistel, least_day: int = 1
) -> str | None:
    """Permute valid dates from 1900 to 2099 by ordinal, so the mapping is consistent across date formats."""
    month_names = _MONTHS if match["month"] in _MONTHS else _SHORT_MONTHS
    has_month_name = match["month"] in month_names
    month = (
        month_names.index(match["month"]) + 1 if has_month_name else int(match["month"])
    )
    try:
        index = _DATE_ORDINALS.index(
            datetime.date(int(match["year"]), month, int(match["day"])).toordinal()
        )
    except ValueError:
        return None
    index = cipher.number(
        index,
        len(_DATE_ORDINALS),
        "date",
        lambda i: datetime.date.fromordinal(_DATE_ORDINALS[i]).day >= least_day,
    )
    date = datetime.date.fromordinal(_DATE_ORDINALS[index])
    is_padded = (
        match["day"][0] == "0"
        if has_month_name
        else len(match["day"] + match["month"]) == 4
    )
    width = 2 if is_padded else 1
    month = month_names[date.month - 1] if has_month_name else f"{date.month:0{width}}"
    parts = {"year": str(date.year), "month": month, "day": f"{date.day:0{width}}"}
    text = match["value"]
    offset = match.start("value")
    for part in sorted(parts, key=match.start, reverse=True):
        text = (
            text[: match.start(part) - offset]
            + parts[part]
            + text[match.end(part) - offset :]
        )
    return text


def _pseudonymize_day_first_date(match: re.Match, cipher: Feistel) -> str | None:
    """Pseudonymize a DD/MM/YYYY date, keeping the day above 12 so the result is not parsed as MM/DD/YYYY."""
    return _pseudonymize_date(match, cipher, least_day=13)


_YEAR = r"(?P<year>\d{4})"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NUMBER = r"(?P<month>\d\d?)"
# Access key and token prefixes used by some major providers.
_API_KEY_PREFIX_PATTERN = (
    r"(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_)"
)
_SECRET_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)["']?[ \t]{0,8}[:=][ \t]{0,8}["']?"""
_MAILBOX_PATTERN = f"(?<![{_NAME}_%+-])[{_NAME}_%+-][{_NAME}._%+-]{{0,63}}"
_EMAIL_PATTERN = (
    rf"(?P<value>{_MAILBOX_PATTERN}@(?:[{_NAME}-]{{1,63}}\.){{1,8}})[A-Za-z]{{2}}"
)
_CARD_PATTERN = r"[2-6]\d{12,18}|[2-6]\d{3}(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{6}(?P=gap)\d{4,5})"

# Ordered by priority: when matches overlap, the earlier type takes precedence.
PII_TYPES = (
    PiiType("email", "@", re.compile(_EMAIL_PATTERN), _pseudonymize_email),
    PiiType(
        "secret",
        _API_KEY_PREFIX_PATTERN,
        _compile_with_boundaries(r"[\w-]{16,}", _API_KEY_PREFIX_PATTERN),
        _key,
    ),
    PiiType(
        "secret",
        _SECRET_ASSIGNMENT_PATTERN,
        re.compile(
            rf"{_SECRET_ASSIGNMENT_PATTERN}(?=[\w+/-]*\d)(?P<value>[\w+/-]{{8,}})",
            re.ASCII,
        ),
        _key,
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d\d",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} [A-Z\d]{1,4})"
        ),
        _pseudonymize_iban,
    ),
    PiiType(
        "card",
        r"\d{4}[ -]?\d{4}",
        _compile_with_boundaries(_CARD_PATTERN),
        _pseudonymize_card,
    ),
    PiiType(
        "ip",
        r"\d\.\d+\.\d+\.\d",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ipv4,
    ),
    PiiType(
        "ip",
        ":[[:xdigit:]]*:",
        _compile_with_boundaries(
            r"[\dA-Fa-f]{4}(?::[\dA-Fa-f]{0,4}){1,6}:[\dA-Fa-f]{1,4}"
        ),
        _pseudonymize_ipv6,
    ),
    PiiType(
        "ssn",
        r"\d-\d\d-\d{4}",
        _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"),
        _pseudonymize_ssn,
    ),
    PiiType(
        "date",
        r"\d{4}[-/]\d\d?[-/]\d",
        _compile_with_boundaries(rf"{_YEAR}[-/]{_MONTH_NUMBER}[-/]{_DAY}(?:T\d\d)?"),
        _pseudonymize_date,
    ),
    PiiType(
        "date",
        r"\d\.\d\d?\.\d{4}",
        _compile_with_boundaries(rf"{_DAY}\.{_MONTH_NUMBER}\.{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiType(
        "date",
        r"\d/\d{4}",
        _compile_with_boundaries(rf"{_MONTH_NUMBER}/{_DAY}/{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiType(
        "date",
        r"\d/\d{4}",
        _compile_with_boundaries(rf"(?P<day>1[3-9]|[23]\d)/{_MONTH_NUMBER}/{_YEAR}"),
        _pseudonymize_day_first_date,
    ),
    PiiType(
        "date",
        rf"\d {_MONTH_PATTERN} \d{{4}}",
        _compile_with_boundaries(f"{_DAY} {_MONTH_PATTERN} {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiType(
        "date",
        r"\d, \d{4}",
        _compile_with_boundaries(f"{_MONTH_PATTERN} {_DAY}, {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiType(
        "phone",
        r"\d{3}[ .-]\d{4}",
        _compile_with_boundaries(
            r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[.-]\d{4}"
        ),
        _pseudonymize_phone,
    ),
    PiiType(
        "phone",
        r"\+\d",
        _compile_with_boundaries(r"\d{7,14}", r"\+(?:[17]|[2-689]\d)"),
        _pseudonymize_phone,
    ),
    PiiType(
        "phone",
        r"\+\d",
        _compile_with_boundaries(
            r"\(?\d(?:\)?[ .-]?\d){6,13}", r"\+[1-9]\d{0,2}(?:[ .-]|(?=\())"
        ),
        _pseudonymize_phone,
    ),
)
