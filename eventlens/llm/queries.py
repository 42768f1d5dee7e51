"""Queries that run each operator with production parameters on a full table in a data directory.

Large outputs are reported as digests, so runs are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from eventlens.llm import bpe, language, mixing, pii, simhash, spot_signatures
from eventlens.llm.html.extraction import extract_main_text
from eventlens.llm.repeats import remove_duplicate_substrings
from eventlens.llm.token_counts import load_model, with_token_counts
from eventlens.llm.top_k import quantise, top_k


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, data_dir))
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return clusters.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(read_table(spark, data_dir), vocabulary)
    return with_token_digests(encoded, vocabulary).drop("token_ids")


def with_token_digests(encoded: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and ``decoded_sha256``, and replace ``packed_ids`` with ``ids_sha256``."""
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2(bpe.decode_tokens("token_ids", vocabulary), 256),
    }
    return encoded.withColumns(digests).drop("packed_ids")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir).withColumn("held_out", is_held_out)
    predictions = language.detect_language(
        docs, language.fit(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a digest of the remaining bytes.

    Substrings of at least 50 bytes are removed if they occur in an earlier document.
    """
    return remove_duplicate_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spot signature fingerprint and the smallest id in its cluster."""
    return spot_signatures.near_duplicate_classes(read_table(spark, data_dir))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using the default vocabulary."""
    token_counts = with_token_counts(read_table(spark, data_dir), load_model())
    return token_counts.select("doc_id", "n_tokens")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner product matches for every 20th embedding, quantised to 1/64 steps."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 64).alias("vector"))
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus, weighting sources by the square root of character count."""
    docs = read_table(spark, data_dir)
    return mixing.poisson_resample(
        docs, mixing.compute_sampling_rates(docs, size="n_chars")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the basic PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    basic_kinds = [recognizer.kind for recognizer in pii.BASIC_RECOGNIZERS]
    return pii.with_pii_spans(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in basic_kinds
        ),
        sha2(format_spans(filter_spans(*basic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
