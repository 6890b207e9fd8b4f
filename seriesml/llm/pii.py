"""Detect and mask PII: regexes find candidate spans, validators check them, and context words adjust their score.

Each document is processed independently, in time linear in its length, without a shuffle. A null text has no spans and
stays null when masked. Duplicate rows each get their own result.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesml.llm.rows import document_id, make_arrow_udf, encode_utf8

PII_TYPES = ("email", "ip", "card", "phone", "iban", "ssn", "routing")
MIN_SCORE = 0.5
_CONTEXT_CHARS = 48
_SUPPORT, _DOUBT = 0.35, 0.3

# Context words that raise the score of each PII type, in English, German, French and Spanish.
_POSITIVE_CONTEXT_WORDS = {
    "email": {"email", "mail", "contact", "kontakt", "courriel", "correo"},
    "ip": {"ip", "ipv4", "ipv6", "host", "client", "address", "adresse", "dirección"},
    "card": {
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "karte",
        "kreditkarte",
        "carte",
        "tarjeta",
    },
    "phone": {
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "handy",
        "tél",
        "téléphone",
        "teléfono",
    },
    "iban": {"iban", "bank", "account", "konto", "banque", "compte", "banco", "cuenta"},
    "ssn": {"ssn", "social", "taxpayer"},
    "routing": {"routing", "aba", "rtn"},
}
# Context words that lower the score because they indicate non-personal identifiers.
_NEGATIVE_CONTEXT_WORDS = {
    "version",
    "build",
    "release",
    "isbn",
    "ean",
    "sku",
    "serial",
    "order",
    "invoice",
    "tracking",
    "part",
}

_LETTERS_AND_DIGITS = regex.compile(r"[^\W_]+")
_NOT_DIGITS = regex.compile("[^0-9]+")
_ANCHOR = regex.compile(b"[0-9@]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    is_base: bool


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(found: str) -> bool:
    """Validate the length and the ISO 13616 mod-97 checksum."""
    normalized = found.replace(" ", "")
    return (
        15 <= len(normalized) <= 34
        and int("".join(str(int(c, 36)) for c in normalized[4:] + normalized[:4])) % 97
        == 1
    )


def _is_card(found: str) -> bool:
    digits = _NOT_DIGITS.sub("", found)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 10 <= len(_NOT_DIGITS.sub("", found)) <= 15


def _is_ipv4(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(found: str) -> bool:
    try:
        return ipaddress.IPv6Address(found) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_ssn(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(found: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(found, (3, 7, 1) * 3)) % 10
        == 0
    )


@dataclass(frozen=True)
class Recognizer:
    """A regex and validator for one PII type. Context never lowers a base recognizer's score below ``MIN_SCORE``.

    Set ``may_overrun`` if the pattern can over-match into following words; these are trimmed until the match validates.
    """

    kind: str
    pattern: regex.Pattern
    confirms: Callable[[str], bool]
    score: float = 0.85
    is_base: bool = False
    may_overrun: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for start, end in self._confirmed(text):
            context = f"{text[max(0, start - _CONTEXT_CHARS) : start]} {text[end : end + _CONTEXT_CHARS]}"
            words = set(_LETTERS_AND_DIGITS.findall(context.lower()))
            score = (
                self.score
                + _SUPPORT * bool(words & _POSITIVE_CONTEXT_WORDS[self.kind])
                - _DOUBT * bool(words & _NEGATIVE_CONTEXT_WORDS)
            )
            yield Span(self.kind, start, end, round(min(score, 1.0), 2), self.is_base)

    def _confirmed(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self.pattern.finditer(text, overlapped=self.may_overrun):
            candidate = match[0]
            while candidate and not self.confirms(candidate):
                candidate = candidate.rpartition(" ")[0] if self.may_overrun else ""
            if candidate:
                yield match.start(), match.start() + len(candidate)


def _make_base_recognizer(
    kind: str, pattern: str, validator: Callable[[str], bool]
) -> Recognizer:
    return Recognizer(kind, regex.compile(pattern), validator, is_base=True)


def _make_delimited_recognizer(
    kind: str,
    pattern: str,
    validator: Callable[[str], bool],
    score: float,
    **options: bool,
) -> Recognizer:
    return Recognizer(
        kind,
        regex.compile(rf"(?<!\w|[0-9]\.)(?:{pattern})(?!\w|\.[0-9])"),
        validator,
        score,
        **options,
    )


# (*SKIP) does not affect the matches. It only avoids retrying a long non-matching run from each of its characters.
RECOGNIZERS = (
    _make_base_recognizer(
        "email", r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool
    ),
    _make_base_recognizer("ip", r"[0-9]+(*SKIP)(?:\.[0-9]+){3}", _is_ipv4),
    _make_base_recognizer("card", r"[0-9](?:[ -]?[0-9])+", _is_card),
    _make_base_recognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    # These also match card and phone numbers next to other numbers, which the greedy base patterns merge and reject.
    _make_delimited_recognizer(
        "card",
        r"[2-6][0-9]{14,15}|[2-6][0-9]{3}([ -])[0-9]{4}(?:\1[0-9]{4}){2}",
        _is_card,
        0.6,
    ),
    _make_delimited_recognizer(
        "card", r"3[0-9]{3}([ -])[0-9]{6}\1[0-9]{4,5}", _is_card, 0.6
    ),
    _make_delimited_recognizer("card", r"4[0-9]{12}", passes_luhn, 0.3),
    _make_delimited_recognizer(
        "phone", r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}", _is_phone, 0.6
    ),
    _make_delimited_recognizer(
        "phone",
        r"[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}|0[1-9](?:[ ./-]?[0-9]){8,10}",
        _is_phone,
        0.3,
    ),
    _make_delimited_recognizer(
        "ip", r"[23][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}", _is_ipv6, 0.6
    ),
    _make_delimited_recognizer(
        "iban", r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", _is_iban, 0.85
    ),
    _make_delimited_recognizer(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?",
        _is_iban,
        0.85,
        may_overrun=True,
    ),
    _make_delimited_recognizer(
        "iban", r"[a-z]{2}[0-9]{2}[a-z0-9]{11,30}", _is_iban, 0.3
    ),
    _make_delimited_recognizer("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _is_ssn, 0.4),
    _make_delimited_recognizer("routing", r"[0-9]{9}", _is_routing_number, 0.2),
)


def personal_spans(content: bytes, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans of a UTF-8 text, sorted by start and then kind.

    Base spans may overlap. Any other span is dropped if it is contained in another span.
    """
    if not _ANCHOR.search(content):
        return []
    text = content.decode(errors="replace")
    candidates = (
        span
        for recognizer in RECOGNIZERS
        for span in recognizer.spans(text)
        if span.score >= min_score
    )
    selected_spans, max_end = [], 0
    for span in sorted(
        candidates, key=lambda span: (span.start, -span.end, not span.is_base)
    ):
        if span.is_base or span.end > max_end:
            selected_spans.append(span)
            max_end = max(max_end, span.end)
    return sorted(
        selected_spans,
        key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end),
    )


def detect_pii(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each ``doc_id`` and its ``spans``: kind, start, end (code points, end exclusive), score and ``is_base``."""
    return_type = "array<struct<kind: string, start: long, end: long, score: double, is_base: boolean>>"
    spans_udf = make_arrow_udf(
        partial(personal_spans, min_score=min_score), return_type
    )
    return documents.select(
        document_id(), spans_udf(encode_utf8("text")).alias("spans")
    )


def mask_pii(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``. Overlapping spans share one mask."""
    mask_udf = make_arrow_udf(partial(_mask_text, min_score=min_score), "string")
    return documents.withColumn(
        "text", F.coalesce(mask_udf(encode_utf8("text")), F.col("text"))
    )


def _mask_text(content: bytes, min_score: float) -> str | None:
    """Return the masked text, or ``None`` if it has no PII, to avoid serializing unchanged text back to the JVM."""
    spans = personal_spans(content, min_score)
    if not spans:
        return None
    text = content.decode(errors="replace")
    segments = []
    max_end = 0
    for span in spans:
        if span.start >= max_end:
            segments += [text[max_end : span.start], f"[{span.kind.upper()}]"]
        max_end = max(max_end, span.end)
    return "".join([*segments, text[max_end:]])
