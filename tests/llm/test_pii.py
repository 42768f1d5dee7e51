"""Tests for PII detection and masking, using reference regexes. All values are synthetic."""

import random
import re
from collections import Counter

from eventlens.llm import pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    count_values,
    documents,
    generate_text,
    uses_python_udf,
)


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> tuple[tuple[str, int, int], ...]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_basic_pii_types_match_reference_regexes(spark):
    rng = random.Random(13)
    fragments = [
        *"@@..+-_ ( é😀\n",
        *"ab 0 25 256 0007 1.2".split(),
        "4111 1111",
        "x@y.z",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    texts += [
        "".join(rng.choices("0123456789" * 3 + " -.+x", k=300)) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "version 1.2.3.4",
        "999.1.1.1.1",
        "1.2.3.4.5.6.7.8",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no@id.example")]
    expected = Counter((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert {
        span[0] for _, spans in expected for span in spans
    } == REFERENCE_RULES.keys()

    spans_df = pii.with_pii_spans(documents(spark, rows))
    assert not uses_python_udf(spans_df)
    actual = (
        (
            row.doc_id,
            tuple(
                (s.kind, s.start, s.end) for s in row.spans if s.kind in REFERENCE_RULES
            ),
        )
        for row in spans_df.collect()
    )
    assert Counter(actual) == expected


def test_validates_checksums_and_adjusts_score_by_context(spark):
    expected = {
        "4111 1111 1111 1111": [("card", 0.7)],
        "my Visa card 4111-1111-1111-1111": [("card", 1.0)],
        "serial 4111111111111111": [("card", 0.5)],
        "card 4111 1111 1111 1112": [],
        "GB82WEST12345698765432": [("iban", 0.8)],
        "IBAN GB82 WEST 1234 5698 7654 32": [("iban", 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "SSN: 219-09-9999": [("ssn", 0.6)],
        "part 219-09-9999": [],
        "SSN 000-12-3456": [],
        "(212) 555-0100 is my phone": [("local_phone", 0.6)],
        "call +1 (212) 555-0100": [("phone", 1.0)],
        'token = "0a1b2c3d4e5f6a7b8c9d0e1f"': [("secret", 0.6)],
        "monkey 0a1b2c3d4e5f6a7b8c9d0e1f": [],
        "from 2001:db8::1 at 12:30:45": [("ipv6", 0.5)],
    }
    actual = pii.with_pii_spans(documents(spark, enumerate(expected))).collect()
    assert {
        row.text: [(s.kind, s.score) for s in row.spans] for row in actual
    } == expected


def test_masking_merges_overlapping_spans_and_handles_long_texts(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(14), 50_000),
        "7" * 500_000,
        "1 " * 200_000,
    ]
    expected = {text: text for text in [*clean_texts, "a" * 500_000 + " @"]} | {
        "é😀 a@b.example, 10.0.0.1!": "é😀 [EMAIL], [IP]!",
        "+4 111 111 111 1116.9 or 1.2.3.4@x.example": "[PHONE] or [EMAIL]",
        "é a@b.cd " * 5000: "é [EMAIL] " * 5000,
        "a@" + "b." * 100_000: "[EMAIL].",
    }
    docs_df = documents(spark, enumerate(expected))
    masked_df = pii.mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns
    assert count_values(masked_df, "doc_id", "text") == Counter(
        enumerate(expected.values())
    )
