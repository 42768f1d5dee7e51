"""Tests for source mixing: sampling rates, sample count distribution and output order."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length

from eventlens.llm import lookups
from eventlens.llm.mixing import compute_sampling_rates, poisson_resample
from tests.llm.corpus import count_values, documents, uses_python_udf


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 6000 + ["books"] * 1500 + [None] * 490 + ["spam"] * 9 + ["rare"]
    return documents(
        spark, [(i, "ab", "en", source) for i, source in enumerate(sources)]
    )


def test_sample_counts_are_poisson_distributed_and_match_source_weights(docs):
    weights = {"web": 3, "books": 6, None: 1, "rare": 6, "absent": 50}
    mixed_df = poisson_resample(docs, compute_sampling_rates(docs, weights, volume=2))
    assert mixed_df.columns == docs.columns
    assert not uses_python_udf(mixed_df)
    rows = mixed_df.select("source", "doc_id", "copy").collect()

    source_totals = Counter(row.source for row in rows)
    assert source_totals.keys() == {"web", "books", None, "rare"}
    for source, total in source_totals.items():
        assert abs(total - 1000 * weights[source]) < 4 * math.sqrt(total)
    copy_counts = Counter(row.doc_id for row in rows)
    assert {row[1:] for row in rows} == {
        (i, n) for i in copy_counts for n in range(copy_counts[i])
    }
    books_histogram = Counter(copy_counts[i] for i in range(6000, 7500))
    for count in range(10):
        expected = 1500 * math.exp(-4) * 4**count / math.factorial(count)
        assert abs(books_histogram[count] - expected) < 4 * math.sqrt(expected)
    for chunk in np.array_split([row.source == "rare" for row in rows], 10):
        assert chunk.mean() == pytest.approx(6 / 16, abs=0.06)


def test_output_order_depends_on_seed_not_query_plan(docs, monkeypatch):
    rates_df = compute_sampling_rates(docs)

    def collect_sample(df, seed=0):
        return poisson_resample(df, rates_df, seed, keep=["doc_id"]).collect()

    baseline = collect_sample(docs)
    assert collect_sample(docs, seed=1) != baseline
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    assert collect_sample(docs.repartition(7)) == baseline


def test_temperature_rebalances_sources_and_handles_null_and_empty_values(spark):
    rows = [(1, "x" * 900_000, None, "long"), (2, "y" * 100_000, None, None)]
    rows += [
        (3, None, None, "void"),
        (None, "", None, "void"),
        (None, "", None, "void"),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", length("text"))
    rates_df = compute_sampling_rates(docs_df, temperature=2, volume=9, size="n_chars")
    actual = dict(rates_df.select("source", "rate").collect())
    assert actual == pytest.approx({"long": 7.5, None: 22.5, "void": 9})
    copy_counts = count_values(poisson_resample(docs_df, rates_df), "doc_id", "n_chars")
    assert copy_counts.keys() == {(1, 900_000), (2, 100_000), (3, None), (None, 0)}
    assert copy_counts[None, 0] % 2 == 0


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(docs, {"web": -1})
