"""Token counting for a unigram vocabulary, without materializing token sequences.

An Aho-Corasick automaton finds the pieces ending at each character, and the Viterbi recurrence
tracks only the best score and its piece count. No piece can span two bytes that are never adjacent
in the vocabulary, so texts are split there and each distinct fragment is counted once.
"""

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from eventlens.llm.batches import Batches, to_object_array, with_batch_results
from eventlens.llm.columns import sanitize_text

DEFAULT_MODEL = "piece_bpe_32k.model"
FRAGMENT_CACHE_SIZE = 2**18


def load_model(path: str | Path | None = None) -> bytes:
    """Read a SentencePiece model file, by default from ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def with_token_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``n_tokens``, the piece count of the normalised text's highest-scoring segmentation.

    The pieces and scores of the SentencePiece ``model`` are treated as a unigram vocabulary,
    regardless of model type. Unigram tokenizer rules apply: ties go to the segmentation with the
    longer last piece. Out-of-vocabulary characters count as one token per byte if the model has
    byte fallback, and as one token per consecutive run otherwise. Control symbols such as ``<s>``
    are treated as plain text. Null and empty texts have zero tokens.

    Scores are accumulated in float64, as in the ``tokenizers`` library. SentencePiece uses float32,
    so it finds worse segmentations after a piece with an extreme score such as -1e9.
    """
    return with_batch_results(
        docs, sanitize_text(), partial(_count_token_batches, model), "n_tokens bigint"
    )


def _count_token_batches(model: bytes, batches: Iterator[pa.Array]) -> Batches:
    counter = _TokenCounter(SentencePieceProcessor(model_proto=model))
    for texts in batches:
        yield pa.record_batch({"n_tokens": counter.count_texts(to_object_array(texts))})


class _TokenCounter:
    """Token counter backed by a vocabulary automaton and an LRU cache of fragment counts."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.model = model
        self.has_bytes = model.is_byte(model.piece_to_id("<0x00>"))
        self.automaton = ahocorasick.Automaton()
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        for piece_id in range(len(model)):
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks):
                piece = model.id_to_piece(piece_id)
                self.automaton.add_word(piece, (len(piece), model.get_score(piece_id)))
        self.automaton.make_automaton()

        pieces = list(self.automaton.keys())
        alphabet = set("".join(pieces))
        if not alphabet <= set(pieces):
            raise ValueError("every character of a piece must be a piece itself")
        self.unknown_run = re.compile(f"([^{re.escape(''.join(sorted(alphabet)))}]+)")
        # Whether a text can be split between two bytes, indexed as [second byte, first byte].
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[0x80:0xC0] = False
        vocab_bytes = np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8)
        self.may_cut[vocab_bytes[1:], vocab_bytes[:-1]] = False
        self.count_fragment = lru_cache(FRAGMENT_CACHE_SIZE)(self._count_fragment)

    def count_texts(self, texts: np.ndarray) -> np.ndarray:
        encoded = [self._normalised(text).encode() for text in texts]
        data = b"".join(encoded)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        is_boundary = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            byte_pairs = np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
            is_boundary[1:-1] = self.may_cut.ravel()[byte_pairs]
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = pa.LargeStringArray.from_buffers(
            len(fragment_offsets) - 1,
            pa.py_buffer(fragment_offsets),
            pa.py_buffer(data),
        ).dictionary_encode()
        counts = np.fromiter(
            map(self.count_fragment, to_object_array(fragments.dictionary)), np.int64
        )
        cumulative_counts = np.append(
            0, np.cumsum(counts[fragments.indices.to_numpy()])
        )
        return np.diff(
            cumulative_counts[np.searchsorted(fragment_offsets, text_offsets)]
        )

    def _normalised(self, text: str) -> str:
        text = self.model.normalize(text)
        return (
            text
            if self.has_bytes
            else self.unknown_run.sub(lambda match: match[0][0], text)
        )

    def _count_fragment(self, fragment: str) -> int:
        parts = self.unknown_run.split(fragment)
        if len(parts) == 1:
            return self._viterbi(fragment)
        unknown = "".join(parts[1::2])
        known_tokens = sum(self._viterbi(part) for part in parts[::2] if part)
        return known_tokens + len(unknown.encode() if self.has_bytes else unknown)

    def _viterbi(self, text: str) -> int:
        # Index i covers the prefix through character i; index -1 is the empty prefix.
        best_scores = [-math.inf] * len(text) + [0.0]
        piece_counts = [0] * (len(text) + 1)
        # Pieces ending at the same position are yielded longest first, so ties go to the longest.
        for end, (length, score) in self.automaton.iter(text):
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                piece_counts[end] = piece_counts[end - length] + 1
        return piece_counts[-2]
