"""All addresses, numbers and accounts in these tests are synthetic or are published examples."""

import hashlib
import re
import time
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from seriesml.llm.pii import mask_pii, personal_spans
from seriesml.llm.queries import personal_data
from tests.llm.support import to_row_multiset, documents


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_luhn_valid(digits):
    return (
        sum(
            sum(extract_digits(str(n * (1 + i % 2))))
            for i, n in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
        and is_luhn_valid(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a_@.+- ()1é😀",
    "b.co",
    "@b.co",
    "256",
    "0001",
    "1.2",
    "4111111111111111",
    "+1 555 010",
    "0199",
    " version ",
]


def reference_spans(text):
    spans = []
    for kind, (pattern, is_valid) in BASE_DETECTORS.items():
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@example("a@b.co_x@d.com 1.2.3.4.5.6.7.8 999.1.1.1.1 4111111111111111@1.2.3.4")
@settings(max_examples=1000, deadline=None)
def test_base_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in personal_spans(text.encode()) if span.is_base
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("pay to DE89 3704 0044 0532 0130 00 today", ["iban"]),
        ("pay to GB82WEST12345698765432", ["iban"]),
        ("pay to GB83WEST12345698765432", []),
        ("iban de89370400440532013000", ["iban"]),
        ("hash de89370400440532013000", []),
        ("3782 822463 10005 12/25", ["card"]),
        ("the SSN is 078-05-1120", ["ssn"]),
        ("shelf 078-05-1120", []),
        ("call 202-555-0123", ["phone"]),
        ("sizes 202-555-0123", []),
        ("at (202) 555-0123", ["phone"]),
        ("part (202) 555-0123", []),
        ("routing 011000015", ["routing"]),
        ("routing 011000016", []),
        ("visa 4222222222222", ["card"]),
        ("4111111111111112", []),
        ("from 2001:db8::8a2e:370:7334 at 2024:10:11", ["ip"]),
        ("+1 (202) 555-0123 4111111111111111", ["phone", "card"]),
        ("Apache License, Version 2.0. In 1999, 3.14159 and 12,000,000", []),
    ],
)
def test_extended_detectors_use_checksums_and_context(text, kinds):
    assert [span.kind for span in personal_spans(text.encode())] == kinds


@pytest.mark.parametrize("after", ["", " BANK", " 2024", " 12 times", " EUR 500"])
@pytest.mark.parametrize(
    "accounts",
    [
        ["ES91 2100 0418 4502 0005 1332"],
        ["MT84 MALT 0110 0001 2345 MTLC AST0 01S"],
        ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201"],
    ],
)
def test_space_separated_iban_spans_end_at_valid_checksum(accounts, after):
    text = " ".join(accounts) + after
    assert [
        text[span.start : span.end]
        for span in personal_spans(text.encode())
        if span.kind == "iban"
    ] == accounts


def test_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "+1", "a@", "a.", "AB12 "):
        personal_spans(f"{fragment * 100_000} @".encode())
    assert time.process_time() - start_time < 20


def test_query_matches_reference_regexes(spark, corpus):
    expected = Counter()
    for doc_id, text, *_ in corpus.documents:
        spans = reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS)
        expected[
            doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()
        ] += 1
    actual = to_row_multiset(personal_data(spark, corpus.folder))
    assert Counter(row[:-1] for row in actual.elements()) == expected
    assert all(row[-1].count(":") >= 2 * sum(row[1:5]) for row in actual)


def test_masking_replaces_only_pii_spans(spark):
    input_df = documents(
        spark,
        [
            (1, "é a@1.2.3.4 or +49 30 5550 1234."),
            (2, None),
            (None, "3 clean"),
            (None, "3 clean"),
        ],
    )
    masked_df = mask_pii(input_df)
    assert masked_df.columns == input_df.columns
    assert to_row_multiset(masked_df, "doc_id", "text") == {
        (1, "é [EMAIL] or [PHONE]."): 1,
        (2, None): 1,
        (None, "3 clean"): 2,
    }


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert not to_row_multiset(personal_data(spark, empty_corpus.folder))
