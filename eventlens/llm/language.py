"""Nearest-centroid language identification.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language, so different styles and scripts are not averaged
together. A text is assigned the language of the centroid with the highest cosine similarity, and
is rejected if that similarity is far below the expected value for a text of its length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, xxhash64

from eventlens.llm.batches import Batches, to_object_array, with_batch_results
from eventlens.llm.columns import large_literal, hash_to_unit_interval, sanitize_text
from eventlens.plans.lineage import materialize_with_metrics

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS
# The odd number nearest to 2^32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Caps the size of the model that is collected and sent to every executor (256 KiB per centroid).
MAX_CENTROIDS = 1024
MIN_CLUSTER_SIZE = 20
CLUSTERING_ITERATIONS = 8

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Per-feature ``idf`` weights, plus the language and scatter of each ``centroids`` column.

    A text with n n-grams has an expected cosine similarity of 1 / sqrt(1 + scatter / n) to its
    centroid.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    scatter: list[float]


def fit(docs: DataFrame, sample_size: int = 1000, clusters: int = 4) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, with up to ``sample_size`` distinct texts per language.

    Sampling uses a hash of ``doc_id``. Rows with a null language or no letters are ignored, and
    texts are deduplicated. A language with few texts gets fewer than ``clusters`` centroids.
    Raises ``ValueError`` if there are too many languages to fit within ``MAX_CENTROIDS``.
    """
    ngram_counts = with_batch_results(
        _sample_training_texts(docs, sample_size, MAX_CENTROIDS // clusters),
        col("text"),
        _count_ngram_batches,
        "features array<int>, counts array<int>",
    )
    ngram_counts, metrics = materialize_with_metrics(
        ngram_counts.drop("text"), "language_sample", texts=F.count("*")
    )
    feature_counts = (
        ngram_counts.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
    )
    feature_counts = feature_counts.toArrow()
    doc_freq = np.zeros(NUM_FEATURES)
    doc_freq[feature_counts["feature"].to_numpy()] = feature_counts["count"].to_numpy()
    idf = (np.log((1 + metrics["texts"]) / (1 + doc_freq)) + 1).astype(np.float32)

    def fit_language(sample: pa.Table) -> pa.Table:
        return _fit_centroids(sample, idf, clusters)

    schema = "lang string, centroid array<float>, scatter double"
    centroid_table = (
        ngram_counts.groupBy("lang")
        .applyInArrow(fit_language, schema)
        .toArrow()
        .sort_by("lang")
    )
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    languages = centroid_table["lang"].to_pylist()
    scatter = centroid_table["scatter"].to_pylist()
    return LanguageModel(idf, np.ascontiguousarray(centroids.T), languages, scatter)


def detect_language(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected``, using only the text.

    A text is rejected if its score is at most ``tolerance`` times the expected score for its
    length; ``lang_pred`` still holds the nearest language, with ties broken alphabetically. Null
    texts and texts without letters are labelled ``und``, score 0 and are rejected. An empty model
    labels all other texts ``und`` too, but does not reject them.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return with_batch_results(
        docs,
        sanitize_text(),
        partial(_detect_language_batches, model, tolerance),
        schema,
    )


def _sample_training_texts(docs: DataFrame, size: int, max_languages: int) -> DataFrame:
    labelled_docs = docs.filter(col("lang").isNotNull())
    lang_counts = labelled_docs.groupBy("lang").count().take(max_languages + 1)
    if len(lang_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages; ask for fewer clusters")
    # Downsample to about twice the sample size first, so a large language does not skew one task.
    fractions = large_literal(
        {lang: 2 * size / count for lang, count in lang_counts}, "map<string,double>"
    )
    sample_key = hash_to_unit_interval(xxhash64("doc_id"))
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return (
        labelled_docs.filter(sample_key < fractions[col("lang")])
        .groupBy("lang", sanitize_text().alias("text"))
        .agg(F.min(sample_key).alias("draw"))
        .filter(col("text").rlike(r"\p{L}"))
        .select("lang", "text", row_number.alias("place"))
        .filter(col("place") <= size)
    )


def _count_ngrams(text: str) -> SparseVector:
    """Count hashed n-grams after lowercasing and collapsing each run of non-letters to a space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = True
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
    hashes = code_points * HASH_MULTIPLIER
    ngrams = [hashes[is_letter[keep_mask]]]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * HASH_MULTIPLIER
        ngrams.append(hashes)
    return np.unique(np.concatenate(ngrams) >> (32 - FEATURE_BITS), return_counts=True)


def _tfidf_vector(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> SparseVector:
    weights = np.sqrt(counts, dtype=np.float32) * idf[features]
    return features, weights / np.linalg.norm(weights)


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    features, weights = vector
    return weights @ centroids.take(features, axis=0)


def _count_ngram_batches(batches: Iterator[pa.Array]) -> Batches:
    for texts in batches:
        count_vectors = [_count_ngrams(text) for text in to_object_array(texts)]
        yield pa.record_batch(
            {
                name: pa.array([vector[i].astype(np.int32) for vector in count_vectors])
                for i, name in enumerate(["features", "counts"])
            }
        )


def _fit_centroids(sample: pa.Table, idf: np.ndarray, clusters: int) -> pa.Table:
    """Run spherical k-means on one language's sample, initialized from its first texts."""
    sample = sample.sort_by("place")
    rows = zip(sample["features"].to_numpy(), sample["counts"].to_numpy(), strict=True)
    vectors = [_tfidf_vector(features, counts, idf) for features, counts in rows]
    seeds = vectors[:clusters]
    sums = _sum_by_cluster(seeds, np.arange(len(seeds)))
    for _ in range(CLUSTERING_ITERATIONS):
        centroids = sums / np.linalg.norm(sums, axis=0)
        labels = _assign_clusters(
            np.array([_cosine_similarities(vector, centroids) for vector in vectors])
        )
        sums = _sum_by_cluster(vectors, labels)

    # Use leave-one-out similarities so that each text is scored as if it were unseen.
    norms = np.linalg.norm(sums, axis=0)
    dot_products = np.array(
        [
            _cosine_similarities(v, sums)[label]
            for v, label in zip(vectors, labels, strict=True)
        ]
    )
    loo_squared_norms = np.maximum(norms[labels] ** 2 - 2 * dot_products + 1, 1)
    squared_cosines = np.clip((dot_products - 1) ** 2 / loo_squared_norms, 1e-9, 1)
    num_ngrams = np.array([counts.sum() for counts in sample["counts"].to_numpy()])
    scatter = float(np.median(num_ngrams * (1 / squared_cosines - 1)))
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(norms)),
            "centroid": list(np.ascontiguousarray((sums / norms).T)),
            "scatter": [scatter] * len(norms),
        }
    )


def _assign_clusters(similarities: np.ndarray) -> np.ndarray:
    """Assign each text to its nearest cluster, dropping undersized clusters.

    A centroid fitted to a few outliers would keep similar outliers from being rejected.
    """
    while True:
        labels = similarities.argmax(axis=1)
        sizes = np.bincount(labels, minlength=similarities.shape[1])
        if len(sizes) == 1 or sizes.min() >= MIN_CLUSTER_SIZE:
            return labels
        similarities = np.delete(similarities, sizes.argmin(), axis=1)


def _sum_by_cluster(vectors: list[SparseVector], clusters: np.ndarray) -> np.ndarray:
    sums = np.zeros((NUM_FEATURES, clusters.max() + 1), np.float32)
    for (features, weights), cluster in zip(vectors, clusters, strict=True):
        sums[features, cluster] += weights
    return sums


def _detect_language_batches(
    model: LanguageModel, tolerance: float, batches: Iterator[pa.Array]
) -> Batches:
    prediction_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )
    for texts in batches:
        predictions = [
            _detect_text_language(text, model, tolerance)
            for text in to_object_array(texts)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(predictions, prediction_type))


def _detect_text_language(
    text: str, model: LanguageModel, tolerance: float
) -> tuple[str, float, bool]:
    features, counts = _count_ngrams(text)
    if not len(features) or not model.languages:
        return UNDETERMINED, 0.0, not len(features)
    similarities = _cosine_similarities(
        _tfidf_vector(features, counts, model.idf), model.centroids
    )
    nearest = similarities.argmax()
    score = min(float(similarities[nearest]), 1.0)
    expected_score = (1 + model.scatter[nearest] / int(counts.sum())) ** -0.5
    return model.languages[nearest], score, score <= tolerance * expected_score
