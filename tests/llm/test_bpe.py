"""Tests for byte-level BPE: parity with tiktoken and the encode/decode round trip."""

import os
import random
import string
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from eventlens.llm import bpe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "ranks", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("ranks", "lexicon_bytes"),
    [(bpe.DEFAULT_RANKS, 2**20), ("byte_bpe_50k.tiktoken", 500)],
)
def test_encoding_matches_tiktoken_and_round_trips(
    spark, monkeypatch, ranks, lexicon_bytes
):
    monkeypatch.setattr(bpe, "LEXICON_BYTES", lexicon_bytes)
    vocabulary = bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], ranks))
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 100) for _ in range(30)),
        generate_text(rng, 20_000),
    ]
    texts += ["".join(rng.choices("aab  \n'st1é漢😀.-=　", k=200)) for _ in range(60)]
    texts += [char * count for char in "a .0=" for count in (2, 3, 7, 33, 20_001)]
    texts += [
        "I'll say they've gone, 'tis O'Neil's  \n\n",
        "".join(rng.choices("ethan", k=3000)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3]), (3, texts[3])]

    encoded_df = bpe.encode(
        documents(spark, rows), vocabulary, keep=["doc_id", "words", "token_ids"]
    )
    assert encoded_df.columns == ["doc_id", "words", "token_ids", "packed_ids"]
    actual = encoded_df.withColumn(
        "back", bpe.decode_tokens("token_ids", vocabulary)
    ).collect()
    assert all(
        np.frombuffer(r.packed_ids, "<u4").tolist() == r.token_ids for r in actual
    )
    encode = tiktoken_encoding(vocabulary).encode_ordinary
    assert Counter(
        (r.doc_id, tuple(r.token_ids), bytes(r.back)) for r in actual
    ) == Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_encodes_long_texts_without_spaces_within_time_limit(spark):
    vocabulary = bpe.Vocabulary.load()
    rng = random.Random(4)
    ideographs = [chr(code_point) for code_point in range(0x4E00, 0x9FA0)]
    texts = [
        "".join(rng.choices(chars, k=150_000))
        for chars in (string.ascii_letters, ideographs)
    ]
    start = time.monotonic()
    actual = bpe.encode(documents(spark, enumerate(texts)), vocabulary).collect()
    assert time.monotonic() - start < 60
    encode = tiktoken_encoding(vocabulary).encode_ordinary
    assert {row.doc_id: row.token_ids for row in actual} == dict(
        enumerate(map(encode, texts))
    )


def test_decoding_preserves_partial_utf8_and_replaces_unknown_ids(spark):
    vocabulary = bpe.Vocabulary([bytes([value]) for value in range(256)])
    rows = [([0xC3],), ([0x41, 999, -1, None],), ([],), (None,)]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        bpe.decode_tokens("ids", vocabulary)
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"\xc3",
        "A���".encode(),
        b"",
        None,
    ]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary([b"a", b"b", b"ab"])


def test_rejects_token_without_valid_merge(spark):
    vocabulary = bpe.Vocabulary(
        [*(bytes([value]) for value in range(256)), b"abc", b"ab"]
    )
    with pytest.raises(ValueError, match="two earlier ones"):
        bpe.encode(documents(spark, []), vocabulary)
