"""Mix sources to target weights by Poisson resampling, using built-in Spark functions.

A source's sampling rate is its target size divided by its input size. Each document's number of
copies is drawn from a Poisson distribution with that mean, by inverse transform sampling on the
document's hash. This avoids ranking within a source and keeps task retries deterministic.
"""

import math
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from eventlens.llm.columns import let, large_literal, prefix_scan, hash_to_unit_interval
from eventlens.llm.lookups import join_lookup
from eventlens.plans.lineage import materialize_with_metrics
from eventlens.plans.settings import get_shuffle_partitions

# Truncate the distribution this many standard deviations, plus the margin, from the mean. The
# omitted tail probability is below 2^-53, the resolution of a uniform draw.
TAIL_DEVIATIONS = 10
TAIL_MARGIN = 20
COPIES_PER_ARRAY = 4096


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    volume: float = 1.0,
    size: str | None = None,
) -> DataFrame:
    """Return the ``row_count`` and sampling ``rate`` of each ``source``.

    The output is split between sources in proportion to ``weights``. Unlisted sources get weight
    zero, and the weight of a source with no documents is redistributed. By default, a source's
    weight is its size to the power ``1 / temperature``. Null is treated as a regular source.

    The target output size is ``volume`` times the input, measured in documents or by the ``size``
    column, where null and negative values count as zero. A source of size zero is excluded from
    weight normalization and gets the rate ``volume``, unless its configured weight is zero.
    """
    weight_values = list((weights or {}).values())
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [volume, *weight_values]
    ):
        raise ValueError(
            "temperature must be positive; volume and weights finite and not negative"
        )
    doc_size = greatest(col(size).cast("long"), lit(0)) if size else lit(1)
    sources = docs.groupBy("source").agg(
        F.count("*").alias("row_count"), F.sum(doc_size).alias("size")
    )
    has_size = col("size") > 0
    if weights is None:
        weight = when(has_size, F.pow("size", 1 / temperature)).otherwise(1.0)
    else:
        weights_by_name = {
            name: float(value) for name, value in weights.items() if name is not None
        }
        configured_weight = zeroifnull(
            large_literal(weights_by_name, "map<string,double>")[col("source")]
        )
        weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            configured_weight
        )
    sources, metrics = materialize_with_metrics(
        sources.withColumn("weight", weight),
        "source_sizes",
        size=zeroifnull(F.sum("size")),
        weight=zeroifnull(F.sum(when(has_size, col("weight")))),
    )
    target_size = try_divide("weight", lit(metrics["weight"])) * (
        volume * metrics["size"]
    )
    rate = when(col("weight") == 0, 0.0).when(has_size, target_size / col("size"))
    return sources.select(
        "source", "row_count", rate.otherwise(float(volume)).alias("rate")
    )


def poisson_resample(
    docs: DataFrame, rates: DataFrame, seed: int = 0, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times, in random order.

    Copies are numbered from 0 in ``copy``. Sampling and ordering are keyed only on ``seed``,
    ``doc_id`` and ``text``, any of which may be null, so duplicate rows get the same count. The
    order is global across partitions. Sources missing from ``rates`` are dropped. Only the input
    columns in ``keep`` are shuffled and returned.
    """
    distributions = rates.select(
        "source", "row_count", *_build_poisson_cdf(col("rate"))
    )
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    hashed_docs = docs.select(
        "source", doc_hash.alias("draw"), struct(*keep).alias("row")
    )
    entry_bytes = 64 + zeroifnull(octet_length("source")) + 8 * F.size("cumulative")
    cdf_prefix = F.filter(
        "cumulative", lambda prob: prob <= hash_to_unit_interval(col("draw"))
    )
    sampled_docs = join_lookup(
        hashed_docs, distributions, "source", entry_bytes, col("draw")
    ).select(
        "row",
        "draw",
        explode(array(col("least") + F.size(cdf_prefix) - 1)).alias("last"),
    )
    # Explode in two stages to bound array size when a small source is heavily upsampled.
    first, last = col("first"), col("last")
    copy_indices = sequence(first, least(first + COPIES_PER_ARRAY - 1, last))
    copies = (
        sampled_docs.filter(last >= 0)
        .withColumn("first", explode(sequence(lit(0), last, lit(COPIES_PER_ARRAY))))
        .withColumn("copy", explode(copy_indices))
        .select(
            "row",
            "copy",
            hash_to_unit_interval(xxhash64("draw", "copy")).alias("place"),
        )
    )
    # The sort key is uniform, so equal-width ranges give a global sort without a sampling pass.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    shuffled = copies.repartitionById(
        num_partitions, (col("place") * num_partitions).cast("int")
    )
    numbered_row = col("row").withField("copy", col("copy")).alias("row")
    return shuffled.sortWithinPartitions("place").select(numbered_row).select("row.*")


def _build_poisson_cdf(rate: Column) -> tuple[Column, Column]:
    """Return the minimum count (``least``) and the truncated CDF starting there (``cumulative``).

    The CDF is built from ratios of consecutive probabilities and then normalized, because the
    usual leading factor, exp(-rate), underflows to zero for rates above 745.
    """
    half_width = TAIL_DEVIATIONS * sqrt(rate) + TAIL_MARGIN
    min_count = greatest(floor(rate - half_width), lit(0))
    log_ratios = transform(
        sequence(min_count, ceil(rate + half_width)),
        lambda count, i: when(i == 0, 0.0).otherwise(log(rate / count)),
    )
    masses = transform(
        prefix_scan(log_ratios, operator.add), lambda log_mass: exp(log_mass)
    )
    cdf = let(
        prefix_scan(masses, operator.add),
        lambda totals: transform(totals, lambda total: total / element_at(totals, -1)),
    )
    zero_rate_cdf = array(lit(1.0))
    return min_count.alias("least"), when(rate > 0, cdf).otherwise(zero_rate_cdf).alias(
        "cumulative"
    )
