"""Tests for suffix arrays and substring deduplication against brute-force references."""

import os
import random
import re
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from eventlens.llm import repeats
from eventlens.llm.suffix_arrays import build_plcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_random_words,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"banana" * 5]), max_size=40
)


@given(st.binary(max_size=300) | REPETITIVE_CHUNKS.map(b"".join))
@example(b"\0" * 40)
@example(generate_text(random.Random(5), 700).encode() * 3)
@settings(deadline=None, database=None, max_examples=200)
def test_suffix_and_plcp_arrays_match_brute_force(data):
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(data)), key=lambda pos: data[pos:])
    adjacent_pairs = zip([len(data), *suffix_array], suffix_array, strict=False)
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]])) for a, b in adjacent_pairs
    ]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected_lcp


def reference_substring_removal(rows: list[tuple], min_length: int) -> Counter:
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for pos in range(len(data) - min_length + 1):
            first_doc_by_window.setdefault(data[pos : pos + min_length], doc_id)
    results = Counter()
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[pos : pos + min_length]] < doc_id
            ):
                removal_mask[pos : pos + min_length] = b"x" * min_length
        deduplicated = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results[doc_id, len(data), spans, deduplicated] += 1
    return results


@pytest.mark.parametrize(("length", "shard_bytes"), [(50, 2**20), (20, 1500)])
def test_substring_deduplication_matches_brute_force(
    spark, monkeypatch, length, shard_bytes
):
    monkeypatch.setattr(repeats, "TEXT_BYTES_PER_BUCKET", 50_000)
    monkeypatch.setattr(repeats, "SIGHTINGS_PER_MERGE", 500)
    rng = random.Random(6)
    passage = generate_text(rng, 60)
    article = generate_text(rng, 150)
    long_text = generate_text(rng, 30_000)
    min_match = "".join(rng.choices("ABCDEFGH", k=length))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[-90:],
        article,
        article,
        min_match,
    ]
    texts += [
        f"{generate_text(rng, 9)} {passage[rng.randrange(99) :]} {generate_text(rng, 9)}"
        for _ in range(15)
    ]
    texts += [replace_random_words(rng, article, 4) for _ in range(5)]
    texts += [
        f"{generate_text(rng, 4)}{min_match[2:]}{generate_text(rng, 4)}"
        for _ in range(60)
    ]
    texts += [
        f"<{min_match}>",
        min_match[:-1],
        min_match[:-1],
        min_match[:9],
        min_match[9:],
        generate_text(rng, 30) * 3,
    ]
    texts += [
        "a" * 5000,
        "a" * 77 + "b",
        "ab" * 300,
        "ba" * 200,
        "é" * 60,
        "è" + "é" * 60 + "è",
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    rows += [*rows[:8], (None, article)]

    result_rows = repeats.remove_duplicate_substrings(
        documents(spark, rows), length, shard_bytes
    ).collect()
    actual = (
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in result_rows
    )
    assert Counter(actual) == reference_substring_removal(rows, length)
