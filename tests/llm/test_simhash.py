"""Tests for SimHash near-duplicate clustering against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from eventlens.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    count_values,
    documents,
    generate_text,
    replace_random_words,
    reference_components,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hash_counts = Counter(
        xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles
    )
    bit_counts = (
        sum(count for h, count in hash_counts.items() if h >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    originals = [generate_text(rng, 400) for _ in range(6)]
    texts = [
        replace_random_words(rng, rng.choice(originals), rng.randrange(5))
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "a b c d", "one two three " * 50_000, "x" * 300_000]
    rng.shuffle(texts)
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)]
    rows += rows[:3]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    components = reference_components(fingerprints, similar_pairs)
    assert any(
        (fingerprints[a] ^ fingerprints[components[a]]).bit_count() > 3
        for a in fingerprints
    )

    actual = simhash.cluster_near_duplicates(documents(spark, rows)).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == Counter(
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id, _ in rows
    )


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (5, 3)])
def test_spanning_edges_connect_dense_cluster_without_all_pairs(
    spark, monkeypatch, distance, segments
):
    monkeypatch.setattr(simhash, "BUCKET_PART_SIZE", 16)
    rng = random.Random(2)

    def flip_random_bits(centre: int, num_bits: int) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {flip_random_bits(centres[0], rng.randint(1, 2)) for _ in range(500)}
    fingerprints |= {
        *centres,
        *(flip_random_bits(centre, distance + rng.randint(0, 1)) for centre in centres),
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]

    signed_rows = [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(signed_rows, "fingerprint bigint")
    edge_rows = simhash.build_spanning_edges(
        fingerprints_df, distance, segments
    ).collect()
    edges = [(src % 2**64, dst % 2**64) for src, dst in edge_rows]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, similar_pairs
    )
    assert len(edges) < len(similar_pairs) / 5


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, "Same old text"),
        (2, "same  OLD text"),
        (2, "same  OLD text"),
        (9, "another one"),
    ]
    rows += [
        (4, ""),
        (3, None),
        (None, "no id"),
        (None, "no id"),
        (None, "none either"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_values(deduplicated_df, "doc_id", "text") == Counter(
        {rows[i] for i in (1, 3, 5, 6, 8)}
    )
