"""PII span detection, candidate generation, and feature extraction for classifying candidates."""

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    kind: str
    start: int
    end: int


BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban")
# Every base span and candidate contains a match, so texts without one can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[( ]dot[\]) ]|[\[(]at[\])]"

# On failure, (*SKIP) resumes the search after the consumed prefix, which keeps matching linear.
_BASE_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT = r"(?: ?[\[(]at[\])] ?| @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_LOOSE_PATTERNS = (
    ("email", regex.compile(r"[\w.%+-]++(*SKIP)@[\w-]++(?:\.[\w-]++)*+")),
    (
        "email",
        regex.compile(rf"[\w.+-]++(*SKIP){_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++"),
    ),
    ("email", regex.compile(rf"[\w.+-]++(*SKIP) at [\w-]++(?:{_DOT}[\w-]++)++")),
    ("ip", regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}")),
    (
        "ip",
        regex.compile(
            r"(?i)(?<![\w:])(?=[a-f:]*[0-9])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}"
        ),
    ),
    (
        "iban",
        regex.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
    ),
)
_DIGIT_GROUP = regex.compile(r"[+(]?([0-9]+)")
_SEPARATOR = regex.compile(r"\)?[ ./-]?")
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}
_MAX_GROUPS = 6

_CONTEXT_CHARS = 32
# Context keywords that indicate each kind of PII, and keywords that indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "reach"),
    "ip": ("ip", "host", "client", "address", "login"),
    "card": ("card", "visa", "credit", "payment", "carte", "karte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "build",
    "total",
    "ref",
    "sku",
)


def find_base_spans(text: str) -> list[Span]:
    """Find valid, unobfuscated emails, IPv4 addresses, and card and international phone numbers.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped,
    and its substrings are not retried.
    """
    return [
        Span(kind, *match.span())
        for kind, pattern in _BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if _is_valid_base(kind, match[0])
    ]


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans, including overlapping windows of consecutive digit groups."""
    for kind, pattern in _LOOSE_PATTERNS:
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    # Track the start offset and digit count of each window that the next digit group could extend.
    windows, previous_end = [], 0
    for group in _DIGIT_GROUP.finditer(text):
        if group[0].startswith("+") or not _SEPARATOR.fullmatch(
            text, previous_end, group.start()
        ):
            windows = []
        open_windows = [*windows, (group.start(), 0)][-_MAX_GROUPS:]
        windows = [
            (start, n_digits + len(group[1])) for start, n_digits in open_windows
        ]
        previous_end = group.end()
        for kind, counts in _DIGIT_COUNTS.items():
            yield from (
                Span(kind, start, previous_end) for start, n in windows if n in counts
            )


def features(text: str, span: Span) -> list[float]:
    """Return the feature vector describing a candidate's format and context."""
    value = text[span.start : span.end]
    after = text[span.end : span.end + 3]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    groups = _DIGIT_GROUP.findall(value) or [""]
    context_words = set(regex.findall(r"\p{L}+", before.lower()))
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        sum(map(len, groups)),
        len(groups),
        len(groups[0]),
        len(groups[len(groups) // 2]),
        len(groups[-1]),
        min(map(len, groups)),
        max(map(len, groups)),
        int(groups[0][:1] or -1),
        *map(value.count, ".-/: +@"),
        value.count("(") + value.count("["),
        value.count("(") != value.count(")"),
        _passes_validation(span.kind, value),
        before[-1:].isalpha(),
        before.endswith(("$", "€", "£", "#")),
        any(map(str.isdigit, before[-3:])),
        after[:1].isalpha(),
        any(map(str.isdigit, after)),
        not context_words.isdisjoint(CONTEXT_KEYWORDS[span.kind]),
        not context_words.isdisjoint(NON_PII_KEYWORDS),
    ]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97


def _is_valid_base(kind: str, value: str) -> bool:
    groups = _DIGIT_GROUP.findall(value)
    digits = "".join(groups)
    match kind:
        case "ip":
            return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)
        case "card":
            return 14 <= len(digits) <= 19 and passes_luhn(digits)
        case "phone":
            return 10 <= len(digits) <= 15
    return True


def _passes_validation(kind: str, value: str) -> bool:
    match kind:
        case "email":
            return regex.search(r"[. \])][a-z]{2,6}$", value[-8:]) is not None
        case "card":
            return passes_luhn("".join(_DIGIT_GROUP.findall(value)))
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ip":
            try:
                ipaddress.ip_address(value)
            except ValueError:
                return False
    return True
