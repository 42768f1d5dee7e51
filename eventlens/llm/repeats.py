"""Exact substring deduplication across documents, using sharded suffix arrays.

The corpus is too large to index on one machine, so it is partitioned to colocate equal substrings.
A window's *anchor* is its minimizer, the minimum hash of its k-grams (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003), and consecutive windows with the same anchor form a *segment*. Equal
windows have equal anchors, so sharding segments by anchor preserves every match:

1. Find the anchors that occur in multiple texts. Only their windows can be duplicates.
2. Extract and deduplicate their segments.
3. Build a suffix array per shard to find the earliest document containing each window.
4. Remove the windows that first occur in an earlier document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from eventlens.llm.batches import Batches, map_batches, to_object_array, find_run_starts
from eventlens.llm.suffix_arrays import (
    sliding_uint64_words,
    build_plcp_array,
    build_suffix_array,
)
from eventlens.plans.lineage import stored, materialize_with_metrics
from eventlens.plans.settings import get_shuffle_partitions

# The odd number nearest to 2^64 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
TEXT_BYTES_PER_BUCKET = 8 * 2**20
SIGHTINGS_PER_MERGE = 2**20
# Sentinel text key for an anchor that occurs in multiple texts. Real keys are always odd.
SEVERAL_TEXTS = 0
DOCUMENT = ["doc_id", "text_key"]
SEGMENT = ["anchor", "segment_key"]

AnchorOccurrences = tuple[np.ndarray, np.ndarray]


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, shard_bytes: int = 2**20
) -> DataFrame:
    """Deduplicate substrings; return ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a ``length``-byte substring that also
    occurs in an input document with a smaller id. Duplicates within a document are kept. ``spans``
    are the maximal removed ranges, as ``start`` and exclusive ``end``; they may split a character.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching and kept intact. ``shard_bytes`` is the
    approximate input size of each suffix array; it does not affect the result.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    data = coalesce("text", lit("")).cast("binary")
    text_key = xxhash64(data).bitwiseOR(1).alias("text_key")
    texts = docs.select(col("doc_id").cast("long"), text_key, data.alias("data"))
    eligible_texts = texts.filter(
        col("doc_id").isNotNull() & (F.length("data") >= length)
    )

    digests, metrics = materialize_with_metrics(
        eligible_texts.select(
            *DOCUMENT, sha2("data", 256).alias("sha"), F.length("data").alias("end")
        ),
        "text_digests",
        size=zeroifnull(F.sum("end")),
    )
    canonical_docs = digests.groupBy("text_key", "sha").agg(
        F.min("doc_id").alias("first_id")
    )
    anchors = _find_shared_anchors(
        eligible_texts, length, metrics["size"] // TEXT_BYTES_PER_BUCKET + 1
    )
    candidates = canonical_docs.selectExpr("first_id AS doc_id", "text_key").join(
        anchors, "text_key"
    )
    segments = map_batches(
        eligible_texts.join(stored(candidates, "shared_anchors"), DOCUMENT),
        partial(_extract_segments, length),
        "doc_id bigint, text_key bigint, start int, anchor bigint, segment binary",
    )
    segments = stored(
        segments.withColumn("segment_key", xxhash64("segment")), "segments"
    )

    # Only the first copy of each text is indexed; later exact duplicates are removed in full.
    is_duplicate = col("first_id") < col("doc_id")
    exact_duplicates = digests.join(canonical_docs, ["text_key", "sha"]).filter(
        is_duplicate
    )
    matches = segments.join(
        _find_first_documents(segments, length, shard_bytes), SEGMENT
    )
    duplicate_spans = (
        matches.filter(is_duplicate)
        .selectExpr(*DOCUMENT, "start + run_start AS start", "start + run_end AS end")
        .union(exact_duplicates.select(*DOCUMENT, lit(0), "end"))
        .groupBy(*DOCUMENT)
        .agg(collect_list("start").alias("starts"), collect_list("end").alias("ends"))
    )
    return map_batches(
        texts.join(stored(duplicate_spans, "repeats"), DOCUMENT, "left"),
        _remove_span_batches,
        "doc_id bigint, n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary",
    )


def _compute_window_anchors(data: bytes, length: int) -> np.ndarray:
    """Return each window's minimum k-gram hash, where k is about half the window length."""
    words = sliding_uint64_words(data).copy()
    kgram_length = max(length // 16, 1) * 8
    hashes = np.zeros(len(data) - kgram_length + 1, np.uint64)
    for offset in range(0, kgram_length, 8):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    kgrams_per_window = length - kgram_length + 1
    covered = 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes.view(np.int64)


def _find_shared_anchors(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """For each ``text_key``, return the ``anchors`` that also occur in another text.

    There is one anchor every few words, so they are shuffled as arrays to avoid per-row overhead.
    """
    packed = map_batches(
        texts.select("text_key", "data"),
        partial(_pack_occurrences, length, buckets),
        "bucket bigint, anchors array<bigint>, text_keys array<bigint>",
    )
    shared = packed.groupBy("bucket").applyInArrow(
        _find_shared_occurrences, "anchor bigint, text_key bigint"
    )
    return shared.groupBy("text_key").agg(collect_set("anchor").alias("anchors"))


def _merge_occurrences(
    chunks: list[AnchorOccurrences],
) -> tuple[AnchorOccurrences, AnchorOccurrences]:
    """Return the occurrences of anchors found in multiple texts, and a per-anchor summary."""
    anchors, keys = map(np.concatenate, zip(*chunks, strict=True))
    order = np.argsort(anchors)
    anchors, keys = anchors[order], keys[order]
    run_starts = find_run_starts(anchors)
    is_shared = np.minimum.reduceat(keys, run_starts) != np.maximum.reduceat(
        keys, run_starts
    )
    shared_mask = np.repeat(is_shared, np.diff(run_starts, append=len(keys))) & (
        keys != SEVERAL_TEXTS
    )
    summary = anchors[run_starts], np.where(is_shared, SEVERAL_TEXTS, keys[run_starts])
    return (anchors[shared_mask], keys[shared_mask]), summary


def _pack_occurrences(length: int, buckets: int, batches: Batches) -> Batches:
    for batch in batches:
        chunks = []
        for key, data in zip(
            batch["text_key"].to_numpy(), to_object_array(batch["data"]), strict=True
        ):
            anchors = _compute_window_anchors(data, length)
            anchors = anchors[find_run_starts(anchors)]
            chunks.append((anchors, np.full(len(anchors), key)))
        shared, summary = _merge_occurrences(chunks)
        # To limit skew, send each anchor to its hash bucket only once per batch. Occurrences shared
        # within the batch already match each other, so they can go to any bucket together.
        anchors, keys = map(np.concatenate, zip(shared, summary, strict=True))
        batch_salt = np.full(len(shared[0]), shared[1].sum())
        bucket_ids = np.concatenate([batch_salt, summary[0]]) % buckets
        # Group equal keys within each bucket to improve compression.
        order = np.argsort(bucket_ids << 24 | keys & 0xFFFFFF)
        bucket_starts = find_run_starts(bucket_ids[order])
        offsets = np.append(bucket_starts, len(order))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[bucket_starts]],
                "anchors": pa.ListArray.from_arrays(offsets, anchors[order]),
                "text_keys": pa.ListArray.from_arrays(offsets, keys[order]),
            }
        )


def _find_shared_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's shared anchor occurrences, with memory bounded by its distinct anchors."""
    chunks, num_unmerged = [], 0
    for batch in batches:
        chunks.append(
            tuple(batch[name].flatten().to_numpy() for name in ("anchors", "text_keys"))
        )
        num_unmerged += len(chunks[-1][0])
        if num_unmerged > SIGHTINGS_PER_MERGE:
            shared, summary = _merge_occurrences(chunks)
            chunks, num_unmerged = [summary], 0
            yield pa.record_batch(list(shared), ["anchor", "text_key"])
    yield pa.record_batch(list(_merge_occurrences(chunks)[0]), ["anchor", "text_key"])


def _extract_segments(length: int, batches: Batches) -> Batches:
    for batch in batches:
        row_indices = []
        starts = []
        anchors = []
        segments = []
        texts = zip(
            to_object_array(batch["data"]),
            to_object_array(batch["anchors"]),
            strict=True,
        )
        for row_index, (data, shared_anchors) in enumerate(texts):
            window_anchors = _compute_window_anchors(data, length)
            run_starts = find_run_starts(window_anchors)
            runs = np.stack(
                [
                    window_anchors[run_starts],
                    run_starts,
                    np.append(run_starts[1:], len(window_anchors)),
                ],
                1,
            )
            for anchor, run_start, run_end in runs[
                np.isin(runs[:, 0], shared_anchors)
            ].tolist():
                # Periodic text can produce arbitrarily long runs, so split them into chunks.
                for start in range(run_start, run_end, length):
                    row_indices.append(row_index)
                    starts.append(start)
                    anchors.append(anchor)
                    segments.append(
                        data[start : min(start + length, run_end) + length - 1]
                    )
        doc_keys = batch.select(DOCUMENT).take(pa.array(row_indices, pa.int32()))
        yield (
            doc_keys.append_column("start", pa.array(starts, pa.int32()))
            .append_column("anchor", pa.array(anchors, pa.int64()))
            .append_column("segment", pa.array(segments, pa.binary()))
        )


def _find_first_documents(
    segments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Split distinct segments into window runs with the same earliest document, ``first_id``."""
    size = F.length("segment")
    distinct_segments, metrics = materialize_with_metrics(
        segments.groupBy("anchor", "segment").agg(F.min("doc_id").alias("doc_id")),
        "distinct_segments",
        size=zeroifnull(F.sum(size)),
    )
    # A skewed anchor's distinct segments would overflow a shard, so shard them by window instead.
    anchor_skew = distinct_segments.groupBy("anchor").agg(
        (F.sum(size) > shard_bytes // 2).alias("is_crowded")
    )
    is_skewed = col("is_crowded")
    offsets = sequence(lit(0), when(is_skewed, size - length).otherwise(0))
    window = substring("segment", col("offset") + 1, length)
    num_shards = metrics["size"] // shard_bytes + 1
    shard_id = when(
        is_skewed, pmod(xxhash64(window), lit(num_shards * length))
    ).otherwise(pmod(xxhash64("anchor"), lit(num_shards)))
    pieces = (
        distinct_segments.join(
            stored(anchor_skew.filter(is_skewed), "crowded_anchors"), "anchor", "left"
        )
        .withColumn("offset", explode(offsets))
        .select(
            shard_id.alias("shard"),
            "anchor",
            xxhash64("segment").alias("segment_key"),
            "doc_id",
            "offset",
            when(is_skewed, window).otherwise(col("segment")).alias("piece"),
        )
    )

    def index_group(group: pa.Table) -> pa.Table:
        return _index_shard(group, length)

    # An explicit partition count stops AQE from coalescing these small but CPU-intensive groups.
    return (
        pieces.repartition(get_shuffle_partitions(segments.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            index_group,
            "anchor bigint, segment_key bigint, run_start int, run_end int, first_id bigint",
        )
    )


def _index_shard(pieces: pa.Table, length: int) -> pa.Table:
    strings = pieces["piece"].to_numpy()
    data = b"".join(strings)
    sizes = np.fromiter(map(len, strings), np.int64)
    piece_ends = np.cumsum(sizes)
    piece_by_offset = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    is_window_start = np.arange(length, len(data) + length) <= np.repeat(
        piece_ends, sizes
    )

    # Equal windows are adjacent in the suffix array, with an LCP of at least the window length.
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum((build_plcp_array(data, suffix_array) < length)[suffix_array])
    window_ranks = np.flatnonzero(is_window_start[suffix_array])
    window_starts = suffix_array[window_ranks]
    group_starts = find_run_starts(group_ids[window_ranks])
    min_doc_ids = np.minimum.reduceat(
        pieces["doc_id"].to_numpy()[piece_by_offset[window_starts]], group_starts
    )
    first_id_by_offset = np.empty(len(data), np.int64)
    first_id_by_offset[window_starts] = np.repeat(
        min_doc_ids, np.diff(group_starts, append=len(window_starts))
    )

    window_starts = np.flatnonzero(is_window_start)
    run_starts = np.union1d(
        find_run_starts(first_id_by_offset[window_starts]),
        find_run_starts(piece_by_offset[window_starts]),
    )
    starts = window_starts[run_starts]
    last_starts = window_starts[np.append(run_starts[1:], len(window_starts)) - 1]
    row_indices = piece_by_offset[starts]
    segment_starts = (piece_ends - sizes - pieces["offset"].to_numpy())[row_indices]
    return (
        pieces.select(SEGMENT)
        .take(row_indices)
        .append_column("run_start", pa.array(starts - segment_starts, pa.int32()))
        .append_column(
            "run_end", pa.array(last_starts + length - segment_starts, pa.int32())
        )
        .append_column("first_id", pa.array(first_id_by_offset[starts]))
    )


def _remove_span_batches(batches: Batches) -> Batches:
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in batches:
        texts = to_object_array(batch["data"])
        spans = list(
            map(
                _merge_intervals,
                to_object_array(batch["starts"]),
                to_object_array(batch["ends"]),
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, spans_type),
                "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
            }
        )


def _merge_intervals(
    starts: np.ndarray | None, ends: np.ndarray | None
) -> list[tuple[int, int]]:
    if starts is None:
        return []
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, is_gap)]
    ends = ends[np.append(is_gap, True)]
    return list(zip(starts.tolist(), ends.tolist(), strict=True))


def _remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return b"".join(
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
