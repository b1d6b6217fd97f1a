"""Pattern-based PII detection: rule-based spans, candidate spans for the classifier, and candidate features.

Offsets are in code points and end-exclusive. Every search runs in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def in_text_order(span: Span) -> tuple[int, int, int]:
    return span.start, KINDS.index(span.kind), span.end


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    iban = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each ``@``, since a regex for the local part would retry at every letter."""
    prev_domain_start = email_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        min_start = max(prev_domain_start, email_end)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        prev_domain_start = domain.start()
        if start < domain.start():
            email_end = domain.end()
            yield Span("email", start, email_end)


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield PII spans identified by format alone. Spans of one kind never overlap; invalid matches are dropped."""
    yield from _find_emails(text)
    yield from (
        Span("ip", *match.span())
        for match in _IP_PATTERN.finditer(text)
        if _is_ip(match[0])
    )
    for match in _CARD_PATTERN.finditer(text):
        if 14 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    yield from (
        Span("phone", *match.span())
        for match in _PHONE_PATTERN.finditer(text)
        if 10 <= len(extract_digits(match[0])) <= 15
    )


_AT = r" ?@ ?| ?[\[(]at[\])] ?| at "
_DOT = r"\.| ?[\[(]dot[\])] ?| dot "
_DOMAIN_LABEL_PATTERN = r"[\w-]{1,63}+"
_LOOSE_PATTERNS = (
    (
        "email",
        re.compile(
            rf"(?<![\w.%+-])([\w.%+-]{{1,64}}+(?:{_AT}){_DOMAIN_LABEL_PATTERN}(?:(?:{_DOT}){_DOMAIN_LABEL_PATTERN}){{1,5}})"
        ),
    ),
    (
        "ip",
        re.compile(r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
    ),
    ("iban", re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})\b")),
    ("secret", re.compile(r"""[=:] ?["']?([^\s"']{5,200}[^\s"'.,;])""")),
    (
        "secret",
        re.compile(
            r"(?<![\w+/-])(?=[\w+/-]{0,15}[0-9_]|[A-Z]{16})([A-Za-z0-9_+/-]{16,200}+)(?![\w+/-])"
        ),
    ),
)
_NUMBER_SEQUENCE_PATTERN = re.compile(r"(?<!\w)\+?\(?[0-9](?:[ ()./-]{0,2}[0-9])++")
_NUMBER_PART_PATTERN = re.compile(r"[+(]*[0-9](?:\S*[0-9])?")
# Valid digit counts for each numeric PII kind.
_DIGIT_COUNTS = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}
_MAX_NUMBER_PARTS = 7

# This pattern matches in or next to every span and candidate, so texts without a match can be skipped.
PREFILTER_PATTERN = (
    r"[0-9@=:_]|[\[(]at[\])]| at [\pL\pN-]+(\.[\pL\pN-]| ?[\[(]dot| dot )|[A-Z]{16}"
)


def _find_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield candidates from sliding windows over each number sequence, since adjacent numbers match as one long one."""
    for sequence in _NUMBER_SEQUENCE_PATTERN.finditer(text):
        parts = [
            (*part.span(), len(extract_digits(part[0])))
            for part in _NUMBER_PART_PATTERN.finditer(text, *sequence.span())
        ]
        for i, (start, _, _) in enumerate(parts):
            total_digits = 0
            for _, end, part_digits in parts[i : i + _MAX_NUMBER_PARTS]:
                total_digits += part_digits
                yield from (
                    Span(kind, start, end)
                    for kind, counts in _DIGIT_COUNTS.items()
                    if total_digits in counts
                )


def find_candidates(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Most are false positives, and candidates may overlap."""
    yield from _find_numeric_candidates(text)
    for kind, pattern in _LOOSE_PATTERNS:
        yield from (Span(kind, *match.span(1)) for match in pattern.finditer(text))


# Context words that indicate each kind of PII, and words that indicate a similar-looking non-PII value.
PII_CUES = {
    "email": ("contact", "correo", "courriel", "email", "mail", "reach", "write"),
    "ip": ("address", "client", "host", "ip", "ipv6", "server"),
    "card": ("amex", "card", "carte", "karte", "mastercard", "tarjeta", "visa"),
    "phone": (
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "national_id": ("insurance", "security", "ssn", "taxpayer"),
    "iban": ("account", "bank", "compte", "cuenta", "iban", "konto"),
    "secret": (
        "apikey",
        "auth",
        "bearer",
        "key",
        "passwd",
        "password",
        "pwd",
        "secret",
        "token",
    ),
}
NON_PII_CUES = (
    "build",
    "checksum",
    "commit",
    "date",
    "id",
    "invoice",
    "isbn",
    "order",
    "sha",
    "total",
    "version",
)

_CONTEXT_CHARS = 32
_LETTERS = re.compile(r"[^\W_]+")
_GROUPS = re.compile(r"[0-9A-Za-z]+")
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d[./-][01]?\d[./-][0-3]?\d(?!\d)|(?<!\d)[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d"
)
# Access key prefixes of common services, and common top-level domains.
_KEY_PREFIXES = ("AIza", "AKIA", "ASIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")
_TOP_LEVEL_DOMAINS = (
    "com",
    "de",
    "edu",
    "es",
    "eu",
    "fr",
    "gov",
    "info",
    "io",
    "net",
    "org",
    "uk",
)


def _format_features(value: str, kind: str) -> list[float]:
    digits = extract_digits(value)
    groups = _GROUPS.findall(value) or [""]
    group_lengths = [len(group) for group in groups]
    return [
        len(value),
        len(digits),
        int(digits[:1] or -1),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(char in string.hexdigits for char in value) / len(value),
        len(set(value)),
        len(groups),
        max(group_lengths),
        group_lengths[-1],
        *islice([*group_lengths, 0], 2),
        *(
            sum(map(value.count, chars))
            for chars in (" ", "-", ".", ":", "/", "([", ")]", "+", "@", "!#$%&*")
        ),
        value.count("dot"),
        iban_remainder(value) == 1 if kind == "iban" else passes_luhn(digits),
        bool(_DATE_PATTERN.search(value)),
        value.startswith(_KEY_PREFIXES),
        groups[-1].lower() in _TOP_LEVEL_DOMAINS,
    ]


def _context_features(before: str, after: str, kind: str) -> list[float]:
    words = _LETTERS.findall(before.lower())[-3:]
    return [
        any(word in PII_CUES[kind] for word in words),
        any(word in NON_PII_CUES for word in words),
        before.rstrip(" \"'")[-1:] in ("=", ":"),
        before.rstrip(" ()./-")[-1:].isdigit(),
        after.lstrip(" ()./+-")[:1].isdigit(),
        after[:1].isalnum(),
    ]


def features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span, based on its format and surrounding context."""
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    return _format_features(text[span.start : span.end], span.kind) + _context_features(
        before, after, span.kind
    )
