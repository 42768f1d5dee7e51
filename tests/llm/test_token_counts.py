"""Tests for token counts against the Hugging Face and SentencePiece unigram tokenizers."""

import math
import random
from collections import Counter
from itertools import product

from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer, models

from eventlens.llm.token_counts import load_model, with_token_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, count_values, documents, generate_text


def test_counts_match_unigram_tokenizer_with_byte_fallback(spark):
    model = load_model()
    pieces = [
        (piece.piece, piece.score) for piece in ModelProto.FromString(model).pieces
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))

    def count_tokens(text: str | None) -> int:
        return len(tokenizer.encode(f" {text}".replace(" ", "▁"))) if text else 0

    rng = random.Random(9)
    # Hugging Face tokenizers would treat "<s>" as a control token; the next test covers it.
    texts = [text for text in EDGE_CASE_TEXTS if "<s>" not in (text or "")]
    texts += [
        *(generate_text(rng, 200) for _ in range(30)),
        generate_text(rng, 40_000),
        "the" * 30_000,
    ]
    texts += ["".join(rng.choices("the   \n1é漢𓀀𓀁.-=", k=200)) for _ in range(40)]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    counts_df = with_token_counts(documents(spark, rows), model)
    assert count_values(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, count_tokens(text)) for doc_id, text in rows
    )


def test_counts_match_sentencepiece_on_full_vocabulary_with_log_probabilities(spark):
    # Use the real vocabulary with synthetic scores that follow Zipf's law.
    proto = ModelProto.FromString(load_model())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for rank, piece in enumerate(proto.pieces, 1):
        piece.score = -math.log(11 * rank)
    model = proto.SerializeToString()
    encode = SentencePieceProcessor(model_proto=model).encode

    rng = random.Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prefix} 1  2 {generate_text(rng, 2000)}" for prefix in EDGE_CASE_TEXTS),
    ]
    counts_df = with_token_counts(documents(spark, enumerate(texts)), model)
    expected = Counter(
        (doc_id, len(encode(text or ""))) for doc_id, text in enumerate(texts)
    )
    assert count_values(counts_df, "doc_id", "n_tokens") == expected


def test_tie_breaking_and_unknown_character_runs_match_sentencepiece(spark):
    # Use a synthetic vocabulary with scores that make most segmentations tie.
    rng = random.Random(10)
    multichar_pieces = [
        "".join(chars) for size in (2, 3, 4) for chars in product("ab▁", repeat=size)
    ]
    proto = ModelProto()
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    proto.pieces.add(piece="<s>", type=ModelProto.SentencePiece.CONTROL)
    for piece in [*"ab▁<s>", *rng.sample(multichar_pieces, 40)]:
        proto.pieces.add(piece=piece, score=-len(piece) - (rng.random() < 0.1))
    model = proto.SerializeToString()
    encode = SentencePieceProcessor(model_proto=model).encode

    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aaaabbbb  xé", k=size)) for size in range(300)),
    ]
    counts_df = with_token_counts(documents(spark, enumerate(texts)), model)
    expected = Counter(
        (doc_id, len(encode(text or ""))) for doc_id, text in enumerate(texts)
    )
    assert count_values(counts_df, "doc_id", "n_tokens") == expected
