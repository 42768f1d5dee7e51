"""Tests for the built-in LLM queries: output digests and empty input tables."""

import hashlib
import struct

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from eventlens.llm import bpe, queries
from tests.llm.corpus import count_values, documents
from tests.llm.test_bpe import tiktoken_encoding
from tests.llm.test_simhash import reference_fingerprint

QUERIES = [
    corpus_pipeline.run,
    queries.spot_signature_classes,
    queries.repeated_passages,
    queries.simhash_classes,
    queries.bpe_round_trip,
    queries.language_predictions,
    queries.unigram_token_counts,
    queries.nearest_vectors,
    queries.page_texts,
    queries.mixed_sources,
    queries.personal_data,
]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def results_of_empty_tables(side_by_side, data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for filename in ("documents.parquet", "embeddings.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(data_root / "sf0.001" / filename).empty_table(),
            data_dir / filename,
        )
    return side_by_side(
        test_empty_tables_give_no_rows,
        lambda spark, query: query(spark, str(data_dir)).collect(),
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_no_rows(results_of_empty_tables, query):
    assert results_of_empty_tables[query,].result() == []


def test_digests_match_documented_format(spark, tmp_path):
    # The email and IP addresses are synthetic test data.
    text = "Écrivez à a@b.example, 10.0.0.1 ou 2001:db8::1 dès demain matin."
    rows = [(1, text), (2, f"<{text}>"), (3, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    data_dir = str(tmp_path)
    num_bytes = len(text.encode())
    empty_digest = sha256(b"")

    simhash_rows = count_values(queries.simhash_classes(spark, data_dir), "*")
    assert {
        (1, f"{reference_fingerprint(text):016x}", 1),
        (3, "0" * 16, 3),
    } < simhash_rows.keys()
    token_ids = tiktoken_encoding(bpe.Vocabulary.load()).encode_ordinary(text)
    assert {
        (
            1,
            len(token_ids),
            sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            sha256(text.encode()),
        ),
        (3, 0, empty_digest, empty_digest),
    } < count_values(queries.bpe_round_trip(spark, data_dir), "*").keys()
    assert count_values(queries.repeated_passages(spark, data_dir), "*").keys() == {
        (1, num_bytes, 0, 0, sha256(text.encode())),
        (2, num_bytes + 2, num_bytes, 1, sha256(b"<>")),
        (3, 0, 0, 0, empty_digest),
    }
    assert {
        (
            1,
            1,
            1,
            0,
            0,
            sha256(b"email:10:21,ip:23:31"),
            "email:10:21,ip:23:31,ipv6:35:46",
        ),
        (3, 0, 0, 0, 0, empty_digest, ""),
    } < count_values(queries.personal_data(spark, data_dir), "*").keys()
