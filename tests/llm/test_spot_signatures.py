"""Tests for spot signature extraction and clustering against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pytest
import regex

from eventlens.llm import spot_signatures as spots
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    count_values,
    documents,
    generate_text,
    replace_random_words,
    uses_python_udf,
    reference_components,
)


def reference_signatures(text: str | None) -> set:
    words = ["", *regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())]
    anchors = {"", *spots.STOPWORDS}
    content_positions = [pos for pos, word in enumerate(words) if word not in anchors]
    chains = {
        (
            words[pos - 1],
            *(words[chain_pos] for chain_pos in content_positions[i : i + 4]),
        )
        for i, pos in enumerate(content_positions)
        if words[pos - 1] in anchors
    }
    return chains if any(chain[0] for chain in chains) else chains | {text or ""}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def test_jaccard_similarity_matches_reference_signatures(spark):
    rng = random.Random(7)
    article = generate_text(rng, 300)
    texts = [
        article,
        article.upper(),
        replace_random_words(rng, article, 10),
        generate_text(rng, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"Home | News | Sport | {article} Imprint Privacy Terms",
        "the of and",
        "x y z w v",
    ]
    fingerprints_df = spots.with_fingerprints(documents(spark, enumerate(texts)))
    assert not uses_python_udf(fingerprints_df)
    article_signatures = (
        fingerprints_df.filter("doc_id = 0").select("signatures").scalar()
    )
    pairs_df = fingerprints_df.withColumn("first", article_signatures)
    pairs_df = pairs_df.withColumn(
        "alike", spots.jaccard_similarity(pairs_df["signatures"], pairs_df["first"])
    )
    rows = sorted(pairs_df.collect())
    for row in rows:
        chains = reference_signatures(row.text)
        assert len(row.signatures) == len(chains)
        assert row.alike == pytest.approx(
            jaccard(chains, reference_signatures(article))
        )
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert rows[-3].alike > 0.9


@pytest.mark.parametrize("similarity", [0.8, 0.5])
def test_clusters_match_brute_force(spark, similarity):
    rng = random.Random(8)
    boilerplate = generate_text(rng, 40)
    originals = [generate_text(rng, size) for size in (30, 90, 200, 400)]
    texts = [
        replace_random_words(rng, rng.choice(originals), rng.randrange(12))
        for _ in range(120)
    ]
    texts += [
        originals[3][: len(originals[3]) * tenths // 10] for tenths in range(1, 10)
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(40))} {boilerplate}" for _ in range(40)
    ]
    # Boundary case: sharing four of five chains puts this pair exactly at the default threshold.
    texts += [
        " the ".join(f"p{n} q r s" for n in range(num_chains)) for num_chains in (4, 5)
    ]
    texts += EDGE_CASE_TEXTS
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0])]
    signatures = {doc_id: reference_signatures(text) for doc_id, text in rows}
    similar_pairs = [
        (a, b)
        for a, b in combinations(signatures, 2)
        if jaccard(signatures[a], signatures[b]) >= similarity
    ]
    components = reference_components(signatures, similar_pairs)

    docs_df = documents(spark, [*rows, (None, "a text without id")])
    actual = count_values(
        spots.near_duplicate_classes(docs_df, similarity), "doc_id", "class_id"
    )
    assert actual == Counter(
        [*((doc_id, components[doc_id]) for doc_id, _ in rows), (None, None)]
    )
