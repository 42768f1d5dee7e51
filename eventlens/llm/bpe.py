"""Byte-level BPE encoding and decoding with a ranked token vocabulary.

Most words in a corpus are duplicates, so each task dictionary-encodes the words it reads, applies
the ranked merges to each new word with Spark's higher-order functions, and reassembles the
documents by word index. All three steps run in a single stage, so there is no shuffle and losing
an executor only reruns its active tasks.
"""

import base64
import os
from array import array
from collections.abc import Sequence, Set
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    col,
    decode,
    get,
    length,
    lit,
    replace,
    sequence,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from eventlens.llm.batches import Batches, map_batches, to_object_array
from eventlens.llm.columns import let, large_literal, sanitize_text
from eventlens.plans.settings import set_defaults

# Pre-tokenizer for 50k byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# During merging, each token is the code point FIRST_SYMBOL + rank. These are all four bytes in
# UTF-8 and sort by rank. There are 2^20 of them, which also bounds the size of the literals.
FIRST_SYMBOL = 0x10000
SYMBOL_BYTES = 4
MAX_TOKENS = 2**20
SPARK_HASH_SEED = 42
# A task resets its word index once the indexed words exceed this many bytes.
LEXICON_BYTES = 8 * 2**20
# Merging is quadratic in word length, so longer words are split at safe boundaries.
LONG_WORD = 64
TASK_BYTES = 64 * 2**20
MAX_TASKS = 2**31 - 1
# Spark logs and retains every plan string, which would otherwise include megabytes of literals.
SHORT_PLAN_TEXT = {"spark.sql.maxPlanStringLength": "200000"}


@dataclass(frozen=True)
class Vocabulary:
    """BPE ``tokens`` ordered by rank (the token id), and the pre-tokenization regex ``pattern``.

    As in any trained BPE vocabulary, each multi-byte token must merge two lower-ranked tokens.
    """

    tokens: Sequence[bytes]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if len({token for token in self.tokens if len(token) == 1}) != 256:
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if len(self.tokens) > MAX_TOKENS:
            raise ValueError(f"a vocabulary may have at most {MAX_TOKENS} tokens")

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file of ``<base64 token> <rank>`` lines, by default from ``TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        lines = filter(None, path.read_bytes().splitlines())
        by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, lines)
        }
        return cls(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pattern
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each document and return its ``keep`` columns, ``token_ids`` and ``packed_ids``.

    ``packed_ids`` holds the same ids as little-endian uint32, the format training loaders read.
    Each pattern match is encoded independently, with no special tokens. Ties between merges are
    broken left to right. Null or empty text produces no tokens.
    """
    set_defaults(docs.sparkSession, SHORT_PLAN_TEXT)
    text_df = _coalesce_small_partitions(docs).select(
        struct(*keep).alias("kept"), sanitize_text().alias("text")
    )
    keep_ddl = text_df.select("kept").schema.toDDL()
    byte_pairs = {pair for token in vocabulary.tokens for pair in pairwise(token)}
    indexed_df = map_batches(
        text_df,
        partial(_index_words, vocabulary.pattern, byte_pairs, LEXICON_BYTES),
        f"{keep_ddl}, words array<int>, known_words int, new_words array<binary>",
    )
    merged_df = indexed_df.withColumn(
        "new_words", transform("new_words", lambda word: encode_word(word, vocabulary))
    )
    encoded_df = map_batches(
        merged_df,
        _assemble_token_ids,
        f"{keep_ddl}, token_ids array<int>, packed_ids binary",
    )
    token_cols = encoded_df.columns[1:]
    keep_cols = (
        col("kept")[name].alias(name) for name in keep if name.lower() not in token_cols
    )
    return encoded_df.select(*keep_cols, *token_cols)


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null or unknown ids become U+FFFD; a null array returns null."""
    base64_tokens = [base64.b64encode(token).decode() for token in vocabulary.tokens]
    # A token may end mid-character. Spark concatenates strings as bytes without validating UTF-8.
    token_lookup = large_literal(base64_tokens, "array<binary>").cast("array<string>")
    tokens = transform(token_ids, lambda token_id: get(token_lookup, token_id))
    return array_join(tokens, "", "�").cast("binary")


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a single word, given as bytes, into token ids.

    Each aggregation step finds the adjacent pair with the lowest merge rank and merges all its
    occurrences from left to right, so even a very long run of one letter takes only a few steps.
    """
    buckets = _build_merge_buckets(vocabulary.tokens)
    merge_table = large_literal(buckets, "array<map<string,string>>")

    def lookup_merge(pair: Column) -> Column:
        return merge_table[xxhash64(pair).bitwiseAND(len(buckets) - 1)][pair]

    def build_state(symbols: Column, is_final: Column) -> Column:
        return struct(
            symbols.cast("binary").alias("symbols"), is_final.alias("is_final")
        )

    def apply_merge(symbols: Column, merge: Column) -> Column:
        pair = substring(merge, 2, 2)
        token = substring(merge, 1, 1)
        merged = replace(symbols.cast("string"), pair, token).cast("binary")
        return build_state(coalesce(merged, symbols), merge.isNull())

    def merge_best_pair(state: Column, _: Column) -> Column:
        symbols = state["symbols"]
        best_merge = array_min(transform(_symbol_ngrams(symbols, 2), lookup_merge))
        return when(state["is_final"], state).otherwise(
            let(best_merge, partial(apply_merge, symbols))
        )

    def to_token_ids(state: Column) -> Column:
        return transform(
            _symbol_ngrams(state["symbols"], 1), lambda s: F.ascii(s) - FIRST_SYMBOL
        )

    byte_to_symbol = {
        t[0]: _rank_to_symbol(rank)
        for rank, t in enumerate(vocabulary.tokens)
        if len(t) == 1
    }
    initial_symbols = translate(
        decode(word, "ISO-8859-1"),
        "".join(map(chr, byte_to_symbol)),
        "".join(byte_to_symbol.values()),
    )
    steps = array_repeat(lit(0), length(word) - 1)
    return aggregate(
        steps, build_state(initial_symbols, lit(False)), merge_best_pair, to_token_ids
    )


def _coalesce_small_partitions(docs: DataFrame) -> DataFrame:
    """Coalesce small partitions without idling cores, since every task re-encodes common words."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return docs.coalesce(
        min(max(size_bytes // (TASK_BYTES * cores), 1) * cores, MAX_TASKS)
    )


def _rank_to_symbol(rank: int) -> str:
    return chr(FIRST_SYMBOL + rank)


def _symbol_ngrams(symbols: Column, count: int) -> Column:
    """Return all n-grams of ``count`` symbols. Slicing is O(1) for binary, unlike for strings."""
    width = count * SYMBOL_BYTES
    last = length(symbols) - (width - 1)
    starts = when(last > 0, sequence(lit(1), last, lit(SYMBOL_BYTES))).otherwise(
        F.array()
    )
    return transform(
        starts, lambda start: substring(symbols, start, width).cast("string")
    )


def _build_merge_buckets(tokens: Sequence[bytes]) -> list[dict[str, str]]:
    """Map each symbol pair to its merged symbol followed by the pair, so values sort by rank.

    Spark map lookups are linear scans, so pairs are hashed into a power-of-two number of buckets.
    """
    ranks = {token: rank for rank, token in enumerate(tokens)}
    buckets = [{} for _ in range(1 << (len(tokens).bit_length() - 2))]
    for token, rank in ranks.items():
        if len(token) > 1:
            pair = "".join(
                _rank_to_symbol(ranks[part]) for part in _find_merge_pair(token, ranks)
            )
            digest = xxhash.xxh64_intdigest(pair.encode(), SPARK_HASH_SEED)
            buckets[digest % len(buckets)][pair] = _rank_to_symbol(rank) + pair
    return buckets


def _find_merge_pair(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Recover the pair of tokens that merge into ``token``, which rank files do not store."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        merge_ranks = [
            ranks.get(left + right, MAX_TOKENS) for left, right in pairwise(parts)
        ]
        i = merge_ranks.index(min(merge_ranks))
        if merge_ranks[i] > ranks[token]:
            raise ValueError(
                f"the token {token!r} is not the merge of two earlier ones"
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _split_long_word(word: str, neighbours: Set[tuple[int, int]]) -> list[str | bytes]:
    """Split a long word at byte pairs not in ``neighbours``, since no merge can span them."""
    if len(word) <= LONG_WORD:
        return [word]
    data = word.encode()
    split_points = (
        i for i, pair in enumerate(pairwise(data), 1) if pair not in neighbours
    )
    return [data[start:end] for start, end in pairwise([0, *split_points, len(data)])]


class _WordIndex(dict):
    """A dictionary that assigns each word a sequential id on first lookup."""

    def __init__(self) -> None:
        super().__init__()
        self.new_words: list[bytes] = []
        self.size = 0

    def __missing__(self, word: str | bytes) -> int:
        self.new_words.append(word.encode() if isinstance(word, str) else word)
        self[word] = word_id = len(self)
        return word_id

    def take_new_words(self) -> list[bytes]:
        words, self.new_words = self.new_words, []
        self.size += sum(map(len, words))
        return words


def _index_words(
    pattern: str, neighbours: Set[tuple[int, int]], lexicon_bytes: int, batches: Batches
) -> Batches:
    """Dictionary-encode each text as ``words``; ids at or above ``known_words`` are new."""
    pretokenize = partial(regex.compile(pattern).findall, concurrent=False)
    word_index = _WordIndex()
    for batch in batches:
        word_ids = array("i")
        offsets = [0]
        known_word_counts = []
        new_words = []
        for text in to_object_array(batch["text"]):
            if word_index.size > lexicon_bytes:
                word_index = _WordIndex()
            known_word_counts.append(len(word_index))
            words = pretokenize(text)
            if max(map(len, words), default=0) > LONG_WORD:
                words = chain.from_iterable(
                    _split_long_word(word, neighbours) for word in words
                )
            word_ids.fromlist(list(map(word_index.__getitem__, words)))
            offsets.append(len(word_ids))
            new_words.append(word_index.take_new_words())
        id_array = pa.Array.from_buffers(
            pa.int32(), len(word_ids), [None, pa.py_buffer(word_ids)]
        )
        yield pa.record_batch(
            {
                "kept": batch["kept"],
                "words": pa.ListArray.from_arrays(offsets, id_array),
                "known_words": pa.array(known_word_counts, pa.int32()),
                "new_words": pa.array(new_words, pa.list_(pa.binary())),
            }
        )


def _assemble_token_ids(batches: Batches) -> Batches:
    """Replace each word id with its token ids, cached from the current row or an earlier one."""
    cache = empty_cache = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        known_word_counts = batch["known_words"].to_numpy()
        reset_indices = (known_word_counts[1:] == 0).nonzero()[0] + 1
        for start, end in zip(
            [0, *reset_indices], [*reset_indices, len(batch)], strict=True
        ):
            rows = batch.slice(start, end - start)
            new_ids = rows["new_words"].flatten().cast(empty_cache.type)
            cache = pa.concat_arrays(
                [cache if known_word_counts[start] else empty_cache, new_ids]
            )
            word_tokens = cache.take(rows["words"].flatten())
            word_offsets = rows["words"].offsets.to_numpy()
            token_offsets = word_tokens.offsets.to_numpy()[
                word_offsets - word_offsets[0]
            ]
            ids = word_tokens.values.to_numpy().astype("<u4")
            yield pa.record_batch(
                {
                    "kept": rows["kept"],
                    "token_ids": pa.ListArray.from_arrays(
                        token_offsets, word_tokens.values
                    ),
                    "packed_ids": [
                        ids[lo:hi].tobytes() for lo, hi in pairwise(token_offsets)
                    ],
                }
            )
