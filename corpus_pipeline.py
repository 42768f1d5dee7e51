"""Build a shuffled, tokenized training corpus from raw documents.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one. Intermediate results are checkpointed as
Parquet in ``spark.checkpoint.dir``, so losing an executor recomputes at most part of one stage.
Every stage except the last preserves its input columns, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from eventlens.llm import bpe, language, mixing, pii, simhash
from eventlens.llm.queries import read_table, with_token_digests
from eventlens.plans.lineage import stored
from eventlens.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language detector on the corpus labels, drop rejected documents and relabel the rest.

    Texts that are null, empty or contain no letters are dropped. If no document is labeled, all
    other texts are kept with the language ``und``.
    """
    packed_df = docs.select("text", struct("*").alias("row"))
    accepted_df = language.detect_language(packed_df, language.fit(docs)).filter(
        ~col("rejected")
    )
    relabeled_row = col("row").withField("lang", col("lang_pred"))
    return accepted_df.select(relabeled_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the smallest id in each cluster.

    Clusters are connected by a Hamming distance of at most three. Null, empty and blank texts form
    a single cluster, and exact duplicate rows are kept once.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return pii.mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle, weighting each source's character share by the square root of its size.

    Upsampled rows keep their ``doc_id``. Null is a separate source, and a null size counts as zero.
    """
    packed_df = docs.select("doc_id", "text", "source", struct("*").alias("document"))
    resampled_df = mixing.poisson_resample(
        packed_df,
        mixing.compute_sampling_rates(docs, size="n_chars"),
        keep=["document"],
    )
    return resampled_df.select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` with digests of the ids and of the decoded text.

    Null text produces no tokens.
    """
    vocabulary = bpe.Vocabulary.load()
    encoded_df = bpe.encode(docs, vocabulary, keep=["doc_id", "lang", "source"])
    return with_token_digests(encoded_df, vocabulary)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mix_sources", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the directory ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenized corpus")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
