"""PII formats: detection patterns, validation and format-preserving pseudonymisation.

A rewriter takes a regex match and a function ``permute(domain, value, size)`` that permutes ``range(size)``. It
returns a valid replacement for the match's ``value`` group, or None if the original fails validation.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

PermuteFunction = Callable[[str, int, int], int]

# Dates are permuted within these two centuries.
_FIRST_DAY = date(1900, 1, 1).toordinal()
_END_DAY = date(2100, 1, 1).toordinal()
_MONTHS = "January February March April May June July August September October November December".split()
_OCTETS_BY_WIDTH = [
    [str(octet) for octet in range(256) if len(str(octet)) == width]
    for width in (1, 2, 3)
]
# Hex letters have separate character classes so that hexadecimal secrets remain hexadecimal.
_SECRET_CLASSES = (
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
)
_SECRET_CHUNK_CHARS = 4096
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}


class PiiFormat(NamedTuple):
    """A PII detection pattern and its rewriter.

    A match of ``pattern`` never contains a line feed, and always contains a match of ``telltale``, a much
    cheaper prefilter regex.
    """

    kind: str
    telltale: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match, PermuteFunction], str | None]


def _permute_symbols(
    permute: PermuteFunction,
    domain: str,
    symbols: Sequence[str],
    alphabets: Sequence[Sequence[str]],
) -> list[str]:
    """Encode ``symbols`` as a mixed-radix integer using one alphabet per position, then permute and decode it."""
    value, size = 0, 1
    for symbol, alphabet in zip(symbols, alphabets):
        value = value * len(alphabet) + alphabet.index(symbol)
        size = size * len(alphabet)
    value, permuted = permute(domain, value, size), []
    for alphabet in reversed(alphabets):
        value, index = divmod(value, len(alphabet))
        permuted.append(alphabet[index])
    return permuted[::-1]


def _permute_text(
    permute: PermuteFunction,
    domain: str,
    text: str,
    classes: Sequence[str] = (string.digits,),
) -> str:
    """Permute ``text``, preserving each character's class. Characters outside ``classes`` are unchanged."""
    alphabets = [
        next((members for members in classes if character in members), character)
        for character in text
    ]
    return "".join(_permute_symbols(permute, domain, text, alphabets))


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _fill_template(
    template: str, symbols: Sequence[str], slot_pattern: str = "[0-9]"
) -> str:
    """Replace each match of ``slot_pattern`` in ``template`` with the next symbol, preserving punctuation."""
    remaining = iter(symbols)
    return re.sub(slot_pattern, lambda _: next(remaining), template)


def _luhn_digit(payload: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _rewrite_card(match: re.Match, permute: PermuteFunction) -> str | None:
    """Pseudonymise a card number, preserving the first digit, which identifies the card network."""
    digits = _extract_digits(match["value"])
    if _luhn_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_text(permute, f"card{digits[0]}", digits[1:-1])
    return _fill_template(match["value"], payload + _luhn_digit(payload))


def _rewrite_iban(match: re.Match, permute: PermuteFunction) -> str | None:
    compact = match["value"].replace(" ", "")
    country = compact[:2]

    def build_iban(account: str) -> str:
        number = int(
            "".join(str(int(character, 36)) for character in f"{account}{country}00")
        )
        return f"{country}{98 - number % 97:02}{account}"

    if build_iban(compact[4:]) != compact:
        return None
    permuted = _permute_text(
        permute, f"iban{country}", compact[4:], (string.digits, string.ascii_uppercase)
    )
    return _fill_template(match["value"], build_iban(permuted), "[^ ]")


def _rewrite_cpf(
    match: re.Match, permute: PermuteFunction, weights: int = 10
) -> str | None:
    """Pseudonymise a CPF number and recompute its two mod-11 check digits.

    Checksum weights increase from 2, right to left, and repeat every ``weights`` digits.
    """

    def append_check_digits(payload: str) -> str:
        for _ in range(2):
            payload += str(
                10
                * sum(
                    int(digit) * (2 + i % weights)
                    for i, digit in enumerate(reversed(payload))
                )
                % 11
                % 10
            )
        return payload

    digits = _extract_digits(match["value"])
    if append_check_digits(digits[:-2]) != digits:
        return None
    return _fill_template(
        match["value"], append_check_digits(_permute_text(permute, "cpf", digits[:-2]))
    )


def _rewrite_cnpj(match: re.Match, permute: PermuteFunction) -> str | None:
    return _rewrite_cpf(match, permute, weights=8)


def _rewrite_ssn(match: re.Match, permute: PermuteFunction) -> str | None:
    invalid_pattern = re.compile("^(000|666|9)|-00-|-0000")
    if invalid_pattern.search(number := match["value"]):
        return None
    while invalid_pattern.search(number := _permute_text(permute, "ssn", number)):
        pass
    return number


def _rewrite_north_american_phone(match: re.Match, permute: PermuteFunction) -> str:
    alphabets = [string.digits[2:] if i in (0, 3) else string.digits for i in range(10)]
    return _fill_template(
        match["value"],
        _permute_symbols(permute, "phone", _extract_digits(match["value"]), alphabets),
    )


def _rewrite_international_phone(match: re.Match, permute: PermuteFunction) -> str:
    """Pseudonymise a phone number, preserving the first two digits, which identify the country or region."""
    digits = _extract_digits(match["value"])
    return _fill_template(
        match["value"],
        digits[:2] + _permute_text(permute, f"phone{digits[:2]}", digits[2:]),
    )


def _rewrite_ipv4(match: re.Match, permute: PermuteFunction) -> str | None:
    octets = match["value"].split(".")
    alphabets = [_OCTETS_BY_WIDTH[len(octet) - 1] for octet in octets]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(_permute_symbols(permute, "ip", octets, alphabets))


def _rewrite_ipv6(match: re.Match, permute: PermuteFunction) -> str | None:
    """Pseudonymise an IPv6 address, preserving leading zeros so its short and long forms get the same pseudonym."""
    address = match["value"].lower()
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return None

    def get_alphabet(i: int) -> str:
        if address[i].isalpha():
            return "abcdef"
        if address[i] != ":" and address[:i].rpartition(":")[2].strip("0"):
            return string.digits
        return address[i] if address[i] in ":0" else string.digits[1:]

    alphabets = [get_alphabet(i) for i in range(len(address))]
    return _match_case(
        match["value"], _permute_symbols(permute, "ipv6", address, alphabets)
    )


def _rewrite_date(
    match: re.Match, permute: PermuteFunction, least_day: int = 1
) -> str | None:
    """Pseudonymise a date consistently across formats, skipping days of the month below ``least_day``."""
    month = match["month"].title()
    try:
        month_number = (
            int(month)
            if month.isdigit()
            else [name[:3] for name in _MONTHS].index(month[:3]) + 1
        )
        day = date(int(match["year"]), month_number, int(match["day"]))
    except ValueError:
        return None
    if day.day < least_day:
        return None
    while True:
        day = date.fromordinal(
            _FIRST_DAY
            + permute("date", day.toordinal() - _FIRST_DAY, _END_DAY - _FIRST_DAY)
        )
        if day.day >= least_day:
            break
    if month.isdigit():
        width = min(len(month), len(match["day"]))
        fields = {"month": f"{day.month:0{width}}", "day": f"{day.day:0{width}}"}
    else:
        month_name = _MONTHS[day.month - 1][: None if month in _MONTHS else 3]
        fields = {
            "month": month_name.upper() if match["month"].isupper() else month_name,
            "day": str(day.day),
        }
        if match["ordinal"]:
            fields["ordinal"] = _ORDINAL_SUFFIXES.get(day.day, "th")
    text = match["value"]
    offset = match.start("value")
    for name, field in sorted(
        (fields | {"year": str(day.year)}).items(),
        key=lambda item: -match.start(item[0]),
    ):
        text = (
            text[: match.start(name) - offset]
            + field
            + text[match.end(name) - offset :]
        )
    return text


def _rewrite_month_first_date(match: re.Match, permute: PermuteFunction) -> str | None:
    """Replace an unambiguously month-first date, such as 12/25/1990, with another such date."""
    return _rewrite_date(match, permute, least_day=13)


def _rewrite_email(match: re.Match, permute: PermuteFunction) -> str:
    """Pseudonymise an email address case-insensitively, preserving its top-level domain and capitalisation.

    Letters in caseless scripts are also preserved, because many of those scripts put no space between an address
    and the surrounding text.
    """
    name, dot, tld = match["value"].rpartition(".")
    lowered = "".join(
        character.lower() if _has_reversible_case(character) else character
        for character in name
    )
    scripts = {
        _lowercase_letters_in_block(character)
        for character in set(lowered)
        if not character.isascii()
    }
    permuted = _permute_text(
        permute, "email", lowered, (string.digits, string.ascii_lowercase, *scripts)
    )
    return _match_case(name, permuted) + dot + tld


def _has_reversible_case(character: str) -> bool:
    return character.swapcase() != character == character.swapcase().swapcase()


def _lowercase_letters_in_block(character: str) -> str:
    """Return the lowercase letters in a character's block of 128 code points, which usually share its script."""
    start = ord(character) // 128 * 128
    return "".join(
        char
        for char in map(chr, range(start, start + 128))
        if char.islower() and _has_reversible_case(char)
    )


def _match_case(template: str, symbols: Sequence[str]) -> str:
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(template, symbols)
    )


def _rewrite_secret(match: re.Match, permute: PermuteFunction) -> str:
    """Pseudonymise a secret in chunks, because permutation time is quadratic in the input length."""
    value = match["value"]
    chunk_size = _SECRET_CHUNK_CHARS
    chunks = (
        (f"secret{i or ''}", value[i : i + chunk_size])
        for i in range(0, len(value), chunk_size)
    )
    return "".join(
        _permute_text(permute, domain, chunk, _SECRET_CLASSES)
        for domain, chunk in chunks
    )


def _rewrite_assigned_secret(match: re.Match, permute: PermuteFunction) -> str | None:
    """Pseudonymise an assigned secret, treating a plain word after a colon ("password: required") as prose."""
    is_prose = match["value"].rstrip(".!?").isalpha() and re.fullmatch(
        ": +", match["sign"]
    )
    return None if is_prose else _rewrite_secret(match, permute)


def _make_number_format(
    kind: str,
    value_pattern: str,
    rewrite: Callable,
    prefix: str = "",
    joiners: str = ".-",
) -> PiiFormat:
    """Build a format that does not match inside a longer word or a longer number delimited by ``joiners``."""
    pattern = rf"(?<![A-Za-z\d])(?<!\d[{joiners}]){prefix}(?P<value>{value_pattern})(?![{joiners}]?\d)(?:(?=T\d)|(?![A-Za-z]))"
    return PiiFormat(kind, "[0-9]", re.compile(pattern, re.ASCII), rewrite)


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_PATTERN = "|".join(f"{name}|{name[:3]}" for name in _MONTHS)
_MONTH_NAME = rf"(?P<month>{_MONTH_PATTERN}|{_MONTH_PATTERN.upper()})\.?"
_NTH_DAY = rf"{_DAY}(?P<ordinal>st|nd|rd|th)?"
# Countries whose IBANs end with a full four-character group, keyed by the number of groups after the first. That
# count is the only way to distinguish the last group from a following word.
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN = "".join(
    rf"(?:{countries})\d\d(?: [A-Z\d]{{4}}){{{groups}}}|"
    for groups, countries in _IBAN_GROUPS.items()
)
_IBAN += r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
_EMAIL = r"(?<![\w.%+-])(?P<value>[\w.%+-]{1,128}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24})"
_KEY_WITH_PREFIX = (
    r"\b(?:A[KS]IA|gh[pousr]_|xox[abps]-|sk_(?:live|test)_)(?P<value>[A-Za-z0-9-]{16,})"
)
_BEARER_TOKEN = r"\bBearer (?=[A-Za-z._~+/-]*+[0-9])(?P<value>[A-Za-z0-9._~+/-]{16,})"
_SECRET_ASSIGNMENT = (
    r"(?i:passw(?:or)?d|secret|token|(?:api|access|private|secret)[_-]?key)"
    r"(?P<sign>[\"']? *+[=:] *+[\"']?)(?!Bearer )(?P<value>[^\s\"',;<>()]{6,})"
)

# Earlier formats take precedence on overlapping matches. A hyphen next to a non-hyphenated date denotes a date range.
PII_FORMATS = (
    PiiFormat("email", "@", re.compile(_EMAIL), _rewrite_email),
    PiiFormat("secret", "A[KS]IA|_|xox", re.compile(_KEY_WITH_PREFIX), _rewrite_secret),
    PiiFormat("secret", "Bearer ", re.compile(_BEARER_TOKEN), _rewrite_secret),
    PiiFormat(
        "secret", "[=:]", re.compile(_SECRET_ASSIGNMENT), _rewrite_assigned_secret
    ),
    _make_number_format("iban", _IBAN, _rewrite_iban),
    _make_number_format(
        "card",
        r"\d{16}|[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        _rewrite_card,
    ),
    _make_number_format("national_id", r"\d{3}\.\d{3}\.\d{3}-\d\d", _rewrite_cpf),
    _make_number_format("national_id", r"\d\d\.\d{3}\.\d{3}/\d{4}-\d\d", _rewrite_cnpj),
    _make_number_format("national_id", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    _make_number_format("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _rewrite_ipv4),
    _make_number_format(
        "ip",
        r"(?i:(?=[a-f:]{0,38}\d)[\da-f]{4}(?:::?[\da-f]{1,4}){2,7})",
        _rewrite_ipv6,
    ),
    _make_number_format(
        "phone",
        r"[2-9]\d\d[ .-]?[2-9]\d\d[ .-]?\d{4}",
        _rewrite_north_american_phone,
        r"\+1[ .-]?",
    ),
    _make_number_format(
        "phone",
        r"(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[ .-]\d{4}",
        _rewrite_north_american_phone,
        "(?:1[.-]?)?",
    ),
    _make_number_format(
        "phone",
        r"\+[1-9](?:(?:[ .-]?\(|\)?[ .-]?)\d){8,14}",
        _rewrite_international_phone,
    ),
    _make_number_format("date", rf"{_YEAR}-{_MONTH}-{_DAY}", _rewrite_date),
    _make_number_format(
        "date",
        rf"{_YEAR}(?P<mark>[/.]){_MONTH}(?P=mark){_DAY}",
        _rewrite_date,
        joiners=".",
    ),
    _make_number_format("date", rf"{_DAY}-{_MONTH}-{_YEAR}", _rewrite_date),
    _make_number_format(
        "date",
        rf"{_DAY}(?P<mark>[/.]){_MONTH}(?P=mark){_YEAR}",
        _rewrite_date,
        joiners=".",
    ),
    _make_number_format("date", rf"{_MONTH}-{_DAY}-{_YEAR}", _rewrite_month_first_date),
    _make_number_format(
        "date", rf"{_MONTH}/{_DAY}/{_YEAR}", _rewrite_month_first_date, joiners="."
    ),
    _make_number_format(
        "date", rf"{_MONTH_NAME} {_NTH_DAY}, {_YEAR}", _rewrite_date, joiners="."
    ),
    _make_number_format(
        "date",
        rf"{_NTH_DAY}(?P<mark>[ -]){_MONTH_NAME}(?P=mark){_YEAR}",
        _rewrite_date,
        joiners=".",
    ),
)
PII_KINDS = tuple(dict.fromkeys(pii_format.kind for pii_format in PII_FORMATS))
