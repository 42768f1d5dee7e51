"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing.

If two fingerprints are within Hamming distance d, one of their m segments is within d // m. Each
segment is therefore indexed separately, and a fingerprint probes the small Hamming ball around each
of its segments (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing", 2012). Candidates are verified on all 64 bits, so the Hamming search is exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from eventlens.llm.batches import (
    Batches,
    map_batches,
    to_object_array,
    with_batch_results,
)
from eventlens.llm.columns import large_literal, sanitize_text
from eventlens.llm.lookups import join_lookup
from eventlens.operators.graphs import connected_components
from eventlens.plans.lineage import stored

BITS = 64
SEED = 42
# Target number of fingerprints per index row; larger buckets are split across several rows.
BUCKET_PART_SIZE = 1024
# Maximum number of shingles that can be summed without overflowing a 16-bit counter.
SHINGLES_PER_TALLY = 2**16 - 1


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``bigint`` SimHash ``fingerprint``: the bits set in over half of the shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each shingle of
    ``shingle_words`` consecutive words is joined with spaces and hashed with XXH64. A shorter text
    forms a single shingle, and a text without words gets fingerprint zero.
    """
    batch_fn = partial(_fingerprint_batches, shingle_words)
    return with_batch_results(
        docs, sanitize_text().cast("binary"), batch_fn, "fingerprint bigint"
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Cluster documents and return their ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest id in the connected component. Null, empty and blank texts all have fingerprint
    zero and share a cluster. Rows with a null id are clustered but never supply the cluster id.
    """
    fingerprinted = with_fingerprints(
        docs.select("doc_id", "text"), shingle_words
    ).drop("text")
    fingerprinted = stored(fingerprinted, "fingerprints")
    distinct = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("row_count")
    )
    distinct = stored(distinct, "distinct_fingerprints")
    labels = connected_components(
        build_spanning_edges(distinct, max_distance, segments)
    )
    labelled = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = labelled.join(component_ids, "component").select(
        "fingerprint", "component_id", "row_count"
    )
    return join_lookup(
        fingerprinted, clusters, "fingerprint", lit(64), xxhash64("doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, preserving all columns.

    Rows with a null id cannot be distinguished by id, so they are deduplicated by text instead.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    duplicates = clusters.filter(col("doc_id") != col("component_id"))
    has_id = col("doc_id").isNotNull().alias("has_id")
    dedup_key = coalesce("doc_id", xxhash64("text")).alias("identity")
    rows = docs.select(has_id, dedup_key, struct("*").alias("row"))
    duplicate_keys = duplicates.select(
        has_id, col("doc_id").cast("long").alias("identity")
    )
    dedup_window = Window.partitionBy("has_id", "identity").orderBy("row.text")
    return (
        rows.join(duplicate_keys, ["has_id", "identity"], "left_anti")
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .select("row.*")
    )


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Return ``src``, ``dst`` edges that span each near-duplicate cluster of distinct fingerprints.

    A dense cluster has quadratically many matching pairs. To avoid materializing them as rows,
    each batch of verified matches is reduced locally to a spanning forest.
    """
    if not 1 <= segments <= BITS or max_distance < 0:
        raise ValueError("segments must be from 1 to 64, and max_distance at least 0")
    fingerprint = col("fingerprint")

    def build_probe_keys(radius: int) -> DataFrame:
        ball = large_literal(
            _hamming_balls(segments, radius), "array<struct<mask:bigint,flip:bigint>>"
        )
        segment_key = fingerprint.bitwiseAND(col("mask"))
        probe_key = segment_key.bitwiseXOR(col("flip"))
        # Hamming distance is symmetric, so only the side with the larger key needs to probe.
        probes = fingerprints.select("fingerprint", inline(ball)).filter(
            probe_key <= segment_key
        )
        return probes.select("mask", probe_key.alias("key"), "fingerprint")

    entries = build_probe_keys(0)
    part_count = ceil(F.count("*") / BUCKET_PART_SIZE).alias("parts")
    index = (
        entries.join(entries.groupBy("mask", "key").agg(part_count), ["mask", "key"])
        .groupBy("mask", "key", pmod(xxhash64(fingerprint), col("parts")))
        .agg(collect_list(fingerprint).alias("members"))
    )
    verified = F.filter(
        "members",
        lambda other: bit_count(other.bitwiseXOR(fingerprint)).between(1, max_distance),
    )
    # Force a sort-merge join: Spark underestimates the exploded probes and would broadcast them.
    candidates = build_probe_keys(max_distance // segments).join(
        index.hint("merge"), ["mask", "key"]
    )
    matches = candidates.select("fingerprint", verified.alias("close"))
    return map_batches(matches, _build_spanning_forests, "src bigint, dst bigint")


def _fingerprint_batches(shingle_words: int, batches: Iterator[pa.Array]) -> Batches:
    for texts in batches:
        digests = b"".join(
            _compute_fingerprint(text, shingle_words) for text in to_object_array(texts)
        )
        yield pa.record_batch({"fingerprint": np.frombuffer(digests, "<i8")})


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_TALLY):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_TALLY].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _hamming_balls(segments: int, radius: int) -> list[dict[str, int]]:
    """Return each segment's ``mask`` paired with every ``flip`` of up to ``radius`` of its bits."""

    def to_signed_mask(bits: tuple[int, ...] | range) -> int:
        return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)

    bit_ranges = (
        range(BITS * n // segments, BITS * (n + 1) // segments) for n in range(segments)
    )
    return [
        {"mask": to_signed_mask(bits), "flip": to_signed_mask(flipped)}
        for bits in bit_ranges
        for count in range(radius + 1)
        for flipped in combinations(bits, count)
    ]


def _build_spanning_forests(batches: Batches) -> Batches:
    for batch in batches:
        matches = batch["close"]
        sources = batch["fingerprint"].take(matches.value_parent_indices())
        nodes, endpoints = np.unique(
            np.stack([sources, matches.flatten()]), return_inverse=True
        )
        roots = _find_component_roots(len(nodes), *endpoints.reshape(2, -1))
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
        )


def _find_component_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(node_count)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
