"""Document fingerprinting with spot signatures, using built-in Spark functions.

Stopwords are frequent in prose but rare in menus, lists and ads. A signature is a stopword anchor
plus the chain of content words after it, so a text's signature set represents its prose. Sets are
compared by Jaccard similarity. Similar sets must have similar sizes, so the near-duplicate search
is partitioned and pruned by set size (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    min_by,
    posexplode,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from eventlens.llm.columns import let, sanitize_text
from eventlens.llm.lookups import join_lookup
from eventlens.operators.graphs import connected_components
from eventlens.plans.lineage import stored

# The most common articles, prepositions, conjunctions, pronouns and auxiliary verbs of English,
# German, French and Spanish.
STOPWORDS = """
    a an and are as at be by for from had has have in is it not of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les pas pour que qui sur un une
    al con del el es las los para por se su una y
""".split()
# Tolerance that prevents rounding errors from pruning a pair exactly at the similarity threshold.
EPSILON = 1e-9
POSTING_LIST_KEYS = ["signature", "partition"]


def signatures(
    text: Column | str,
    anchors: Sequence[str] = STOPWORDS,
    chain_length: int = 4,
    spot_distance: int = 1,
) -> Column:
    """Return a text's sorted, distinct 64-bit signatures, each covering five words by default.

    Words are lowercased runs of letters and digits. A chain starts at the beginning of the text
    and after the last word in each run of ``anchors``. It contains ``chain_length`` content words
    at a stride of ``spot_distance`` and is truncated at the end of the text. A text without an
    anchored chain, such as a null or empty one, also gets a hash of the full text, so no set is
    empty and such texts match only their exact duplicates.
    """

    def hash_chains(words: Column, content_positions: Column) -> Column:
        def hash_chain(position: Column, index: Column) -> Column:
            next_positions = (
                get(content_positions, index + step * spot_distance)
                for step in range(1, chain_length)
            )
            chain = [
                get(words, pos) for pos in (position - 1, position, *next_positions)
            ]
            return when(
                ~get(content_positions, index - 1).eqNullSafe(position - 1),
                xxhash64(*chain),
            )

        is_anchored = F.size(content_positions) < array_max(content_positions)
        fallback = when(is_anchored, None).otherwise(xxhash64(sanitize_text(text)))
        return array_compact(
            array_append(transform(content_positions, hash_chain), fallback)
        )

    def extract_signatures(words: Column) -> Column:
        positions = sequence(lit(0), F.size(words) - 1)
        content_positions = F.filter(
            positions, lambda position: ~words[position].isin("", *anchors)
        )
        return let(
            content_positions,
            lambda bound_positions: hash_chains(words, bound_positions),
        )

    # The leading space produces an empty first word, which anchors the first chain.
    words = split(concat(lit(" "), lower(sanitize_text(text))), r"[^a-z\p{L}\p{N}]+")
    return sort_array(array_distinct(let(words, extract_signatures)))


def fingerprint(signature_set: Column) -> Column:
    """Return the SHA-256 hex digest of a signature set. Identical texts get the same digest."""
    return sha2(array_join(signature_set.cast("array<string>"), ","), 256)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, from 0 to 1."""
    intersection_size = F.size(array_intersect(left, right))
    return let(
        intersection_size, lambda count: count / (F.size(left) + F.size(right) - count)
    )


def length_partition(size: Column, similarity: float = 0.8) -> Column:
    """Return the partition for a set size. Similar sets fall in the same or adjacent partitions."""
    return floor(log(size) / (EPSILON - math.log(similarity)))


def is_near_duplicate(left: Column, right: Column, similarity: float = 0.8) -> Column:
    """Check whether two sets meet ``similarity``, filtering by size before intersecting them."""
    sizes = F.size(left), F.size(right)
    passes_size_filter = least(*sizes) >= greatest(*sizes) * similarity - EPSILON
    return when(
        passes_size_filter, jaccard_similarity(left, right) >= similarity
    ).otherwise(False)


def with_fingerprints(docs: DataFrame, **chain_options: object) -> DataFrame:
    """Add ``signatures`` and ``fingerprint`` columns, passing options to :func:`signatures`."""
    signatures_col = explode(array(signatures("text", **chain_options))).alias(
        "signatures"
    )
    with_signatures = docs.drop("signatures").select("*", signatures_col)
    return with_signatures.withColumn("fingerprint", fingerprint(col("signatures")))


def near_duplicate_classes(
    docs: DataFrame, similarity: float = 0.8, **chain_options: object
) -> DataFrame:
    """Cluster documents and return their ``doc_id``, ``fingerprint`` and ``class_id``.

    Texts with a Jaccard similarity of at least ``similarity`` are connected, and ``class_id`` is
    the smallest id in the connected component. Null and empty texts form one cluster. A text that
    appears only in rows with a null id is not clustered and gets a null ``class_id``.

    To avoid all-pairs comparison in large clusters, each set is first compared with the
    representatives of its posting lists. A second pass compares only sets in different clusters.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    fingerprinted = with_fingerprints(
        docs.select("doc_id", "text"), **chain_options
    ).drop("text")
    fingerprinted = stored(fingerprinted, "spot_signatures")
    canonical_ids = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("row_count")
    )
    sets = fingerprinted.join(canonical_ids, ["fingerprint", "doc_id"], "left_semi")
    sets = sets.dropDuplicates(["fingerprint", "doc_id"]).selectExpr(
        "doc_id AS id", "signatures"
    )
    sets = stored(sets, "signature_sets")
    postings = stored(_build_postings(sets, similarity), "signature_lists")

    # Represent each posting list by its most typical set: the one with the fewest rarer signatures.
    representative = min_by("id", struct(col("size") - col("remaining"), "id")).alias(
        "dst"
    )
    initial_pairs = postings.join(
        postings.groupBy(*POSTING_LIST_KEYS).agg(representative), POSTING_LIST_KEYS
    ).selectExpr("id AS src", "dst")
    initial_clusters = connected_components(
        _verify_candidates(initial_pairs, sets, similarity)
    )
    initial_clusters = stored(
        initial_clusters.selectExpr("node AS id", "component"), "gathered_sets"
    )
    cross_edges = _verify_candidates(
        _find_cross_cluster_candidates(postings, initial_clusters, similarity),
        sets,
        similarity,
    )
    labels = connected_components(cross_edges.union(initial_clusters))

    cluster_ids = labels.groupBy("component").agg(F.min("node").alias("class_id"))
    assignments = labels.join(cluster_ids, "component").selectExpr(
        "node AS doc_id", "class_id"
    )
    clusters = canonical_ids.join(assignments, "doc_id", "left").select(
        "fingerprint", "row_count", coalesce("class_id", "doc_id").alias("class_id")
    )
    members = fingerprinted.select("doc_id", "fingerprint")
    return join_lookup(members, clusters, "fingerprint", lit(128), xxhash64("doc_id"))


def _build_postings(sets: DataFrame, similarity: float) -> DataFrame:
    """Build an inverted index with one posting list per signature and length partition.

    Uses prefix filtering: with signatures ordered rarest first, the first one shared with a similar
    set must leave enough ``remaining`` signatures for the required overlap. Later signatures, such
    as boilerplate, are not indexed, and neither are those unique to one set.
    """
    entries = sets.select(
        "id",
        F.size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    shared_signatures = entries.groupBy("signature").count().filter(col("count") > 1)
    by_frequency_desc = sort_array(
        collect_list(struct("count", "signature")), asc=False
    )
    base_partition = length_partition(col("size"), similarity)
    return (
        entries.join(shared_signatures, "signature")
        .groupBy("id", "size")
        .agg(by_frequency_desc.alias("shared"))
        .select(
            "id", "size", posexplode("shared.signature").alias("commoner", "signature")
        )
        .withColumn("remaining", col("commoner") + 1)
        .filter(col("remaining") >= col("size") * similarity - EPSILON)
        .withColumn("partition", explode(array(base_partition, base_partition + 1)))
        .select(*POSTING_LIST_KEYS, "id", "size", "remaining")
    )


def _find_cross_cluster_candidates(
    postings: DataFrame, clusters: DataFrame, similarity: float
) -> DataFrame:
    """Return cross-cluster pairs that share a posting list and can reach the required overlap."""
    members = postings.join(clusters, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    other_members = members.select(
        *POSTING_LIST_KEYS,
        col("component").alias("rival"),
        struct("id", "size", "remaining").alias("other")
    )
    min_overlap = (col("size") + col("other.size")) * (similarity / (1 + similarity))
    return (
        members.join(
            other_members.select(*POSTING_LIST_KEYS, "rival").distinct(),
            POSTING_LIST_KEYS,
        )
        .filter(col("rival") < col("component"))
        .join(other_members, [*POSTING_LIST_KEYS, "rival"])
        .filter(least("remaining", "other.remaining") >= min_overlap - EPSILON)
        .selectExpr("id AS src", "other.id AS dst")
    )


def _verify_candidates(
    pairs: DataFrame, sets: DataFrame, similarity: float
) -> DataFrame:
    return (
        pairs.filter(col("src") != col("dst"))
        .distinct()
        .join(sets.toDF("src", "left"), "src")
        .join(sets.toDF("dst", "right"), "dst")
        .filter(is_near_duplicate(col("left"), col("right"), similarity))
        .select("src", "dst")
    )
