"""Exact Jaccard self-join of shingle sets using prefix filtering with multiple global orderings (Rong et al., 2013).

Similar sets share a prefix token under every global ordering. Candidate pairs are generated by joining on the
prefixes of the first ordering (rarest token first). Only candidates that also share a prefix token under each
additional ordering are verified against their full sets.

Identical sets are deduplicated first. When computing connected components, large clusters of near duplicates are
never expanded into all pairs: each document is first compared with one leader, and then only with documents outside
its current component. No pair that could merge two components is missed.
"""

import itertools
import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallylake.functions.json_text import evaluate_once
from tallylake.llm import documents
from tallylake.llm.shingle_sets import (
    PARITY_WORDS,
    SimilarityConfig,
    build_shingle_sets,
)
from tallylake.operators.components import connected_components
from tallylake.operators.joins import salted_lookup_join, match, prefilter_by_batch_keys
from tallylake.scratch import Materialiser, materialise, working_tables

# Run more leader rounds while the remaining comparisons exceed this many per active posting and keep decreasing.
_PAIRS_PER_POSTING = 128
_PROGRESS_THRESHOLD = 0.9

_WITHIN_BOUNDS = "size <= other.max_partner and other.size <= max_partner"
# For any two postings within these bounds, the smaller set's posting also allows a match of its own size.
_IS_EARLY = "size <= max_partner"


def near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document: doc_id, version, ``n_shingles`` and ``component_id`` (the component's minimum id).

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields one
    shingle. A text that is null or has no words yields an empty set and no edges. Duplicate rows count as one
    document. Different texts with the same id each get a row and share their edges. A row with a null id has no
    edges and a null component.
    """
    with working_tables(docs.sparkSession) as store:
        sets = store(build_shingle_sets(docs, similarity))
        distinct = store(_deduplicate_sets(sets))
        prefixes = _build_initial_prefixes(distinct, similarity)
        postings = _build_postings(prefixes, similarity)

        def merge_components(known_edges: DataFrame, pairs: DataFrame) -> DataFrame:
            new_edges = _verified(store(pairs), distinct, similarity).select(
                "doc_id", "other_id"
            )
            return connected_components(known_edges.union(new_edges), store)

        components, prev_pair_count = _exact_duplicate_pairs(sets, distinct), math.inf
        for iteration in itertools.count():
            components = merge_components(
                components, _leader_pairs(postings, iteration)
            )
            postings = _filter_active_postings(
                _build_postings(_relabel_components(prefixes, components), similarity),
                store,
            )
            posting_count, pair_count = postings.selectExpr(
                "count(*)", "sum(double(meetings))"
            ).first()
            if (
                not posting_count
                or pair_count <= _PAIRS_PER_POSTING * posting_count
                or pair_count > _PROGRESS_THRESHOLD * prev_pair_count
            ):
                break
            prev_pair_count = pair_count
        if posting_count:
            components = merge_components(
                components, _pairs_across_components(postings, similarity)
            )
        labelled = sets.join(components, col("doc_id") == col("node"), "left")
        return materialise(
            labelled.selectExpr(
                *documents.KEY,
                "size as n_shingles",
                "coalesce(component, doc_id) as component_id",
            )
        )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs as (doc_id, other_id, jaccard), with the smaller id in ``other_id``.

    Documents with identical sets are represented by their minimum id. Each duplicate is paired once with that
    representative, with a ``jaccard`` of 1, and only the representative is paired with other sets.
    """
    with working_tables(docs.sparkSession) as store:
        sets = store(build_shingle_sets(docs, similarity))
        distinct = store(_deduplicate_sets(sets))
        postings = _filter_active_postings(
            _build_postings(_build_initial_prefixes(distinct, similarity), similarity),
            store,
        )
        pairs = store(_pairs_across_components(postings, similarity))
        exact_duplicates = _exact_duplicate_pairs(sets, distinct).withColumn(
            "jaccard", lit(1.0)
        )
        return materialise(
            _verified(pairs, distinct, similarity).unionByName(exact_duplicates)
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each component, unchanged. Identical rows are also deduplicated."""
    duplicates = near_duplicate_components(docs, similarity).where(
        "component_id < doc_id"
    )
    return documents.exclude_by_key(docs, duplicates, distinct=True)


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Return one row per distinct set that could have a match, with its minimum doc_id and document ``count``."""
    return (
        sets.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("count"),
            *(
                first(name).alias(name)
                for name in ("size", "shared", "prefixes", "parities")
            ),
        )
    )


def _exact_duplicate_pairs(sets: DataFrame, distinct: DataFrame) -> DataFrame:
    representatives = distinct.where("count > 1").selectExpr(
        "digest", "doc_id as other_id", "count"
    )
    members = salted_lookup_join(
        sets.select("doc_id", "digest"),
        representatives,
        "digest",
        "inner",
        salt="doc_id",
        counts=representatives,
    )
    return members.where("doc_id != other_id").select("doc_id", "other_id")


def _build_initial_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select the shared tokens of each ``prefix`` under the first ordering. Each set starts as its own ``component``."""
    with_unique_count = sets.withColumn("unique", expr("size - size(shared)"))
    prefix_sql = f"slice(shared, 1, int(size * {100 - similarity.percent} div 100 + 1 - unique)) as prefix"
    return with_unique_count.selectExpr(
        "doc_id", "doc_id as component", "size", "unique", "parities", prefix_sql
    )


def _relabel_components(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    labels = components.selectExpr("node as doc_id", "component as known")
    return prefixes.join(labels, "doc_id", "left").withColumn(
        "component", coalesce("known", "doc_id")
    )


def _build_postings(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode prefixes into one posting per token, with the token's position in the full set as ``place``.

    If this is the first token two sets have in common, their overlap is limited to the tokens from this position on.
    ``max_partner`` is the largest size of the other set for which that overlap still meets the threshold.
    """
    percent = similarity.percent
    return prefixes.select(
        "*", posexplode("prefix").alias("offset", "token")
    ).selectExpr(
        "doc_id",
        "component",
        "size",
        "unique",
        "parities",
        "token",
        "unique + offset as place",
        f"(size - unique - offset) * {100 + percent} div {percent} - size as max_partner",
    )


def _leader_pairs(postings: DataFrame, iteration: int) -> DataFrame:
    """Pair each document with at most one candidate: the leader of its most frequent token.

    In the first iteration, a token's leader is the set in which it appears earliest, which is the least modified
    set among near duplicates. Later iterations pick other leaders by hash.
    """
    rank = xxhash64("doc_id", lit(iteration)) if iteration else col("place")
    leader = F.min(
        struct(rank.alias("rank"), "doc_id", "component", "size", "max_partner")
    )
    token_leaders = (
        postings.groupBy("token")
        .agg(leader.alias("other"), count("*").alias("count"))
        .where("count > 1")
    )
    with_leader = salted_lookup_join(
        postings, token_leaders, "token", "inner", salt="doc_id", counts=token_leaders
    )
    return (
        with_leader.where(f"component != other.component and {_WITHIN_BOUNDS}")
        .groupBy("doc_id")
        .agg(expr("max_by(other.doc_id, struct(count, other.doc_id)) as other_id"))
    )


def _filter_active_postings(postings: DataFrame, store: Materialiser) -> DataFrame:
    """Keep postings that could still merge two components, with the number of comparisons each needs in ``meetings``.

    A token's main component is the one with the most postings for it, and ``outsider`` flags postings in any other.
    Every remaining candidate pair includes an outsider and an early posting (see ``_IS_EARLY``). An early outsider
    is therefore compared with all postings for its token, and other outsiders only with the early postings in the
    main component.
    """
    token_stats = store(
        postings.groupBy("token", "component")
        .agg(
            count("*").alias("held"),
            expr(f"count_if({_IS_EARLY}) as early"),
            F.min("size").alias("least"),
            F.max("max_partner").alias("most"),
        )
        .groupBy("token")
        .agg(
            F.sum("held").alias("count"),
            F.max(struct("held", "component", "early")).alias("main"),
            F.min("least").alias("least"),
            F.max("most").alias("most"),
        )
        .where("main.held < count and least <= most")
    )
    return store(
        salted_lookup_join(
            prefilter_by_batch_keys(postings, token_stats, "token"),
            token_stats,
            "token",
            "inner",
            salt="doc_id",
            counts=token_stats,
        )
        .where("least <= max_partner and size <= most")
        .withColumn("outsider", expr("component != main.component"))
        .withColumn(
            "meetings", expr(f"if(outsider, if({_IS_EARLY}, count, main.early), 0)")
        )
        .drop("count", "main", "least", "most")
    )


def _pairs_across_components(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join active postings into candidate pairs that satisfy all bounds. Skewed tokens are salted across a grid.

    The unique shingles and differing parity bits of two sets give a lower bound on their symmetric difference
    (Sandes et al., "Bitmap Filter", 2017). This stops the join from emitting pairs for groups of documents that
    all fall just below the threshold.
    """
    salted = postings.withColumn("salt", col("doc_id"))
    probe_side = salted.where("meetings > 0").withColumn(
        "venue", expr(f"struct(token, {_IS_EARLY} as open_to_all)")
    )
    join_key_flags = expr(
        f"explode(if({_IS_EARLY} and not outsider, array(true, false), array(true)))"
    )
    index_side = salted.withColumn("open_to_all", join_key_flags).select(
        struct("token", "open_to_all").alias("venue"),
        struct(
            "doc_id", "component", "size", "max_partner", "unique", "parities"
        ).alias("other"),
        "salt",
    )
    hamming_distance = " + ".join(
        f"bit_count(parities[{word}] ^ other.parities[{word}])"
        for word in range(PARITY_WORDS)
    )
    max_difference = f"(size + other.size) * {100 - similarity.percent} div {100 + similarity.percent}"
    return (
        match(probe_side, index_side, "venue", salt="salt")
        .where(
            f"component != other.component and {_WITHIN_BOUNDS} and unique + other.unique + {hamming_distance} <= {max_difference}"
        )
        .selectExpr(
            "greatest(doc_id, other.doc_id) as doc_id",
            "least(doc_id, other.doc_id) as other_id",
        )
        .distinct()
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that pass the prefix filter of every additional ordering and meet the Jaccard threshold."""
    joined = pairs
    for key, side in (("doc_id", "a"), ("other_id", "b")):
        set_lookup = sets.select(
            col("doc_id").alias(key), struct("size", "shared", "prefixes").alias(side)
        )
        filtered_lookup = prefilter_by_batch_keys(set_lookup, pairs, key)
        joined = salted_lookup_join(
            joined,
            filtered_lookup,
            key,
            "inner",
            salt="doc_id, other_id",
            counts=pairs.groupBy(key).count(),
        )
    prefix_filters = [
        expr(f"arrays_overlap(a.prefixes[{i}], b.prefixes[{i}])")
        for i in range(similarity.orders - 1)
    ]
    intersection_size = when(
        reduce(and_, prefix_filters, lit(True)),
        expr("size(array_intersect(a.shared, b.shared))"),
    )
    return (
        joined.select(
            "doc_id",
            "other_id",
            expr("a.size + b.size as sizes"),
            evaluate_once(intersection_size).alias("common"),
        )
        .where(f"100L * common >= {similarity.percent} * (sizes - common)")
        .selectExpr("doc_id", "other_id", "common / (sizes - common) as jaccard")
    )
