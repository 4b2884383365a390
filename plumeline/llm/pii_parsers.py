"""Parsers that expand an anchor match into a span of personal data (PII).

Each parser takes the text, the offset up to which it has already consumed it (`floor`), and the
`start` and `end` of its anchor. It returns the parsed span as `(start, end, is_valid)`, or None if
no value of its kind matches at that position.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

ParseResult = tuple[int, int, bool] | None
ParseFunction = Callable[[str, int, int, int], ParseResult]

DIGITS = frozenset(string.digits)
EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")

# Value patterns. Each is matched at a fixed position, never searched for across the text.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++"
)
DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
CARD_PATTERN = re.compile(
    r"(?<![0-9A-Za-z])"
    r"(?:[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5})"
    r"(?![0-9A-Za-z])"
)
INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HOUSE_NUMBER_AND_STREET = re.compile(
    r"(?<!\w)[0-9]{1,5}[A-Za-z]? (?:[A-Z0-9][\w'.-]{0,24} ){1,4}\Z"
)
IBAN_PATTERN = r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
BARE_IBAN = re.compile(rf"\b{IBAN_PATTERN}")
PRIVATE_KEY = re.compile(
    r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY-----)[A-Za-z0-9+/=\s]++-----END \1"
)

# Patterns whose anchor is inside the value. Every match is shorter than `SEARCH_WINDOW_CHARS`.
SEARCH_WINDOW_CHARS = 48
IPV6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
MAC_ADDRESS = re.compile(r"(?<![\w:])[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}(?![\w:])")
NORTH_AMERICAN_NUMBER = re.compile(
    r"(?<![\w-])(?:\+?1[ -])?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[2-9][0-9]{2}-[0-9]{4}(?!-?\w)"
)
BARE_SOCIAL_SECURITY = re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?\w)")

# Patterns that follow a keyword. Group 1 captures the value.
KEYWORD_SUFFIX = r"(?i:[ _-]?(?:number|no\b\.?|id))?(?: is)?[ :#=]{1,4}"
LOCAL_NUMBER = re.compile(KEYWORD_SUFFIX + r"(\(?[0-9][ ().0-9-]{5,18}[0-9])(?![0-9])")
IBAN = re.compile(KEYWORD_SUFFIX + IBAN_PATTERN)
ACCOUNT_NUMBER = re.compile(KEYWORD_SUFFIX + r"([0-9](?:[ -]?[0-9]){5,19})(?![0-9])")
SOCIAL_SECURITY = re.compile(
    KEYWORD_SUFFIX + r"([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![0-9])"
)
ASSIGNED_SECRET = re.compile(r"""["']? {0,2}[:=] {0,2}["']?([^\s"']{6,}+)""")
BEARER_TOKEN = re.compile(r" ([A-Za-z0-9._~+/-]{15,}[A-Za-z0-9_~+/-]=*)")
USER_AND_PASSWORD = re.compile(r"([^\s/:@]++:[^\s/@]++)@")
ACCESS_KEY = re.compile(
    r"(?<![0-9A-Za-z])(?:A[KS]IA[0-9A-Z]{16}|ghp_[0-9A-Za-z]{36})\b"
)


@dataclass(frozen=True)
class Parser:
    kind: str
    anchors: Sequence[str]
    read: ParseFunction


def _parse_email(text: str, floor: int, start: int, end: int) -> ParseResult:
    local_start = _run_start(text, EMAIL_LOCAL_CHARS, floor, start)
    domain = local_start < start and DOMAIN.match(text, end)
    return (local_start, domain.end(), True) if domain else None


def _parse_obfuscated_email(text: str, floor: int, start: int, end: int) -> ParseResult:
    start -= text.endswith(" ", floor, start)
    local_start = _run_start(text, EMAIL_LOCAL_CHARS, floor, start)
    domain = local_start < start and OBFUSCATED_DOMAIN.match(text, end)
    return (local_start, domain.end(), True) if domain else None


def _parse_ipv4(text: str, floor: int, start: int, end: int) -> ParseResult:
    match = DOTTED_QUAD.match(text, _run_start(text, DIGITS, floor, start))
    if not match:
        return None
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return *match.span(), all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _parse_card(text: str, floor: int, start: int, end: int) -> ParseResult:
    match = DIGIT_RUN.match(text, start)
    return match and (
        *match.span(),
        _has_digit_count(16, 19, match[0]) and passes_luhn(match[0]),
    )


def _parse_card_in_digit_run(
    text: str, floor: int, start: int, end: int
) -> ParseResult:
    """Parse a standard-format card that `_parse_card` rejects, e.g. when an expiry date follows."""
    match = CARD_PATTERN.match(text, start)
    return (*match.span(), True) if match and passes_luhn(match[0]) else None


def _parse_phone(text: str, floor: int, start: int, end: int) -> ParseResult:
    match = INTERNATIONAL_NUMBER.match(text, start)
    return match and (*match.span(), _has_digit_count(8, 15, match[0]))


def _parse_street_address(text: str, floor: int, start: int, end: int) -> ParseResult:
    if text[start + 1].islower() or text[end : end + 1].isalnum():
        return None
    match = HOUSE_NUMBER_AND_STREET.search(text, max(floor, start - 112), start + 1)
    return match and (match.start(), end, True)


def _parse_url_credentials(text: str, floor: int, start: int, end: int) -> ParseResult:
    match = USER_AND_PASSWORD.match(text, end)
    return match and (*match.span(1), True)


def _parser_from_anchor(
    value: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> ParseFunction:
    """Build a parser for a value that starts with its anchor."""

    def parse(text: str, floor: int, start: int, end: int) -> ParseResult:
        match = value.match(text, start)
        return match and (*match.span(), is_valid(match[0]))

    return parse


def _parser_around_anchor(
    value: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> ParseFunction:
    """Build a parser for a short value that extends to both sides of its anchor."""

    def parse(text: str, floor: int, start: int, end: int) -> ParseResult:
        candidates = value.finditer(
            text, max(floor, start - SEARCH_WINDOW_CHARS), end + SEARCH_WINDOW_CHARS
        )
        match = next((m for m in candidates if m.start() <= start < m.end()), None)
        return match and (*match.span(), is_valid(match[0]))

    return parse


def _parser_after_keyword(
    value: re.Pattern, is_valid: Callable[[str], bool]
) -> ParseFunction:
    """Build a parser for a value that follows a keyword."""

    def parse(text: str, floor: int, start: int, end: int) -> ParseResult:
        match = (
            None
            if text[max(start - 1, 0) : start].isalpha()
            else value.match(text, end)
        )
        return match and (*match.span(1), is_valid(match[1]))

    return parse


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit in DIGITS]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return sum(digits[::2] + doubled) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ipv6_host(value: str) -> bool:
    """Require valid IPv6 with 3+ groups, to exclude loopback, networks and code such as `a::b`."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_valid_ssn(number: str) -> bool:
    digits = "".join(filter(DIGITS.__contains__, number))
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_not_plain_word(value: str) -> bool:
    return not value.rstrip(".,;!?").isalpha()


def _has_digit_count(least: int, most: int, value: str) -> bool:
    return least <= sum(map(value.count, string.digits)) <= most


def _run_start(text: str, allowed_chars: frozenset[str], floor: int, end: int) -> int:
    """Return the start of the run of allowed characters before `end`, no earlier than `floor`."""
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


# Countries whose IBANs are recognised without a preceding keyword.
IBAN_COUNTRIES = (
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE".split()
)
IBAN_PREFIXES = [
    country + digit for country in IBAN_COUNTRIES for digit in string.digits
]
DIGIT_AND_HYPHEN = [f"{digit}-" for digit in string.digits]

PARSERS = (
    Parser("email", ["@"], _parse_email),
    Parser("ip", [f"{digit}." for digit in string.digits], _parse_ipv4),
    Parser("card", string.digits, _parse_card),
    Parser("phone", ["+"], _parse_phone),
    Parser("spelled_email", ["[at]", "(at)"], _parse_obfuscated_email),
    Parser("card_number", "23456", _parse_card_in_digit_run),
    Parser(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax"],
        _parser_after_keyword(LOCAL_NUMBER, partial(_has_digit_count, 7, 15)),
    ),
    Parser(
        "local_phone", DIGIT_AND_HYPHEN, _parser_around_anchor(NORTH_AMERICAN_NUMBER)
    ),
    Parser(
        "address",
        [
            " Avenue",
            " Ave",
            " Boulevard",
            " Blvd",
            " Drive",
            " Lane",
            " Road",
            " Rd",
            " Street",
        ],
        _parse_street_address,
    ),
    Parser("account", ["iban"], _parser_after_keyword(IBAN, _passes_mod_97)),
    Parser("account", IBAN_PREFIXES, _parser_from_anchor(BARE_IBAN, _passes_mod_97)),
    Parser(
        "account",
        ["account", "acct"],
        _parser_after_keyword(ACCOUNT_NUMBER, partial(_has_digit_count, 6, 17)),
    ),
    Parser(
        "ssn",
        ["ssn", "social security"],
        _parser_after_keyword(SOCIAL_SECURITY, _is_valid_ssn),
    ),
    Parser(
        "ssn",
        DIGIT_AND_HYPHEN,
        _parser_around_anchor(BARE_SOCIAL_SECURITY, _is_valid_ssn),
    ),
    Parser(
        "secret",
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "apikey",
            "access_key",
            "secret_key",
        ],
        _parser_after_keyword(ASSIGNED_SECRET, _is_not_plain_word),
    ),
    Parser(
        "secret", ["bearer"], _parser_after_keyword(BEARER_TOKEN, _is_not_plain_word)
    ),
    Parser("secret", ["AKIA", "ASIA", "ghp_"], _parser_from_anchor(ACCESS_KEY)),
    Parser("secret", ["-----BEGIN"], _parser_from_anchor(PRIVATE_KEY)),
    Parser("secret", ["://"], _parse_url_credentials),
    Parser("ipv6", [":"], _parser_around_anchor(IPV6, _is_ipv6_host)),
    Parser("mac", [":"], _parser_around_anchor(MAC_ADDRESS)),
)

KINDS = tuple(dict.fromkeys(parser.kind for parser in PARSERS))
