"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles.

Identical texts are first collapsed into one *node*. Nodes are indexed by their prefix signatures: single rare tokens,
and combinations of two or three frequent ones (see ``shingles``). Only nodes that share enough signatures can be
similar. These candidates are verified in two steps to avoid generating every pair in a large cluster:

1. Each node is compared with its pivot (the ``home`` column), the node that is most often the representative of its
   signatures. Nodes with the same pivot form two *cells*: those similar to it, and therefore connected, and the rest.
2. Cells are split into blocks of bounded size. Blocks that share enough signatures are compared in full, unless both
   belong to the same connected cell, and emit only the edges that join separate components.

``find_similar_text_pairs`` and ``count_near_duplicates`` need every edge, so they treat no cell as connected and keep
all verified pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftleft,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillflow.llm.arrays import to_list_array, parent_indices
from tillflow.llm.bloom import (
    count_sampled_keys,
    build_frequent_key_filter,
    sample_key_occurrences,
)
from tillflow.llm.documents import (
    DOC_KEY,
    filter_documents_by_keys,
    key_columns,
    select_keyed_texts,
    deduplicate_by_key,
    to_doc_id,
)
from tillflow.llm.shingles import (
    Links,
    all_links,
    partner_size_slack,
    prefix_signatures,
    shingle_sets,
    min_shared_signatures,
    spanning_links,
)
from tillflow.llm.words import iter_row_chunks
from tillflow.llm.work import scratch_space, checkpoint_to_parquet, checkpoint_result
from tillflow.operators.graph import connected_components
from tillflow.operators.keyed import skew_aware_join, first_per_key, semi_join

_SAMPLES_AT_FREQUENCY_THRESHOLD = 4
_NODE_BITS = 56
_TOKENS_PER_MEMBER = 64
_EDGE_SCHEMA = "a BIGINT, b BIGINT, overlap BIGINT, mirrored BOOLEAN"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings: shingles have ``shingle_words`` words, and ``percent`` is the Jaccard threshold.

    The other settings affect only performance. Tokens found in about ``pair_frequency`` or more distinct texts are
    indexed in pairs, and from ``triple_frequency`` upwards in triples. A block holds about ``block_tokens`` tokens.
    """

    shingle_words: int = 5
    percent: int = 75
    pair_frequency: int = 128
    triple_frequency: int = 4_096
    block_tokens: int = 32_768

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def _join_on_node(df: DataFrame, node_attributes: DataFrame) -> DataFrame:
    """Shuffle hash join a narrow node table. It grows with the corpus, so is never broadcast; ``df`` needs no sort."""
    return df.join(node_attributes.hint("shuffle_hash"), "node")


def _build_postings(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build one posting per ``node`` and ``signature``, with the bounds from ``shingles`` and the ``rare`` token count."""
    stride = max(settings.pair_frequency // _SAMPLES_AT_FREQUENCY_THRESHOLD, 1)

    def sample_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            yield sample_key_occurrences(
                shingle_sets(chunk["text"], settings.shingle_words)[0], stride
            )

    counts = count_sampled_keys(
        nodes.select("text").mapInArrow(sample_tokens, "key BIGINT"),
        settings.pair_frequency // stride,
    )
    pair_filter = build_frequent_key_filter(counts, settings.pair_frequency // stride)
    triple_filter = build_frequent_key_filter(
        counts, settings.triple_frequency // stride
    )

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            tokens, sizes = shingle_sets(chunk["text"], settings.shingle_words)
            classes = np.ones(len(tokens), np.int8)
            frequent = np.flatnonzero(pair_filter.holds(tokens))
            classes[frequent] = np.where(triple_filter.holds(tokens[frequent]), 3, 2)
            signature_groups = prefix_signatures(
                tokens, sizes, classes, settings.percent
            )
            signatures, set_indices, size_limits = map(
                np.concatenate, zip(*signature_groups)
            )
            node_stats = {
                "node": chunk["node"],
                "size": sizes,
                "rare": sizes
                - np.bincount(parent_indices(sizes)[frequent], minlength=len(sizes)),
                "signatures": np.bincount(set_indices, minlength=len(sizes)),
                "needed": min_shared_signatures(sizes, settings.percent),
                "extra_room": partner_size_slack(sizes, settings.percent),
            }
            yield pa.record_batch(node_stats).take(set_indices).append_column(
                "signature", signatures
            ).append_column("room", size_limits)

    columns = (
        "node",
        "size",
        "rare",
        "signatures",
        "needed",
        "extra_room",
        "signature",
        "room",
    )
    return checkpoint_to_parquet(
        nodes.select("node", "text").mapInArrow(
            generate_postings, ", ".join(f"{name} BIGINT" for name in columns)
        )
    )


def _passes_length_filter(limit_col: str) -> Column:
    """Check that neither side of a pair exceeds the other's size limit (``room`` or ``reach``)."""
    return (col("other_size") <= col(limit_col)) & (
        col("size") <= col(f"other_{limit_col}")
    )


def _filter_shared_postings(postings: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Keep postings that may count towards a pair, adding the signature's ``pivot`` if it may be the pair's first match.

    A pivot is a node id with an outlier score in the high bits, so the minimum is a node with few rare tokens and
    few unshared signatures.
    """
    shared_signatures = checkpoint_to_parquet(
        postings.groupBy("signature")
        .count()
        .filter(col("count") > 1)
        .select("signature")
    )
    matched = checkpoint_to_parquet(
        skew_aware_join(
            postings.select("signature", "node", "room"),
            shared_signatures,
            ["signature"],
            "left_semi",
        )
    )
    outlier_score = ceil(
        63 * (col("rare") / col("size") + 1 - col("count") / col("signatures"))
    )
    candidates = node_stats.join(matched.groupBy("node").count(), "node").filter(
        col("count") >= col("needed")
    )
    ranked = checkpoint_to_parquet(
        candidates.withColumn(
            "rank", shiftleft(outlier_score, _NODE_BITS) + col("node")
        )
    )
    postings = _join_on_node(matched, ranked).withColumn(
        "reach", col("room") + col("extra_room")
    )
    postings = checkpoint_to_parquet(
        postings.select("signature", "node", "rank", "needed", "size", "room", "reach")
    )
    signature_stats = postings.groupBy("signature").agg(
        count("*").alias("length"),
        F.min("rank").alias("pivot"),
        F.min("size").alias("other_size"),
        F.max("room").alias("other_room"),
        F.max("reach").alias("other_reach"),
    )
    shared_postings = skew_aware_join(
        postings, signature_stats.filter(col("length") > 1), ["signature"]
    ).filter(_passes_length_filter("reach"))
    pivot = when(_passes_length_filter("room"), col("pivot")).alias("pivot")
    return shared_postings.select(
        "signature", "node", "needed", "size", "room", "reach", pivot
    )


def _build_candidate_sets(
    nodes: DataFrame, shared_postings: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each candidate ``node`` with its ``tokens``, its pivot (``home``) and whether it is a pivot (``is_home``)."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            tokens, sizes = shingle_sets(chunk["text"], settings.shingle_words)
            yield chunk.drop_columns("text").append_column(
                "tokens", to_list_array(tokens.view(np.int64), sizes)
            )

    pivot_counts = (
        shared_postings.filter(col("pivot").isNotNull())
        .groupBy("node", "pivot")
        .count()
    )
    top_pivots = first_per_key(pivot_counts, ["node"], [desc("count"), "pivot"])
    assignments = top_pivots.select(
        "node", col("pivot").bitwiseAND((1 << _NODE_BITS) - 1).alias("home")
    )
    pivot_nodes = assignments.select(
        col("home").alias("node"), lit(True).alias("is_home")
    ).distinct()
    texts = _join_on_node(nodes, assignments.join(pivot_nodes, "node", "left")).select(
        "node", "home", "is_home", "text"
    )
    return texts.mapInArrow(
        tokenize, "node BIGINT, home BIGINT, is_home BOOLEAN, tokens ARRAY<BIGINT>"
    )


def _compare_with_pivots(
    candidate_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each ``node`` with its ``size``, its pivot (``home``) and whether the two are similar (``linked``)."""
    pivots = (
        candidate_sets.filter("is_home")
        .select("node", "tokens")
        .toDF("home", "home_tokens")
    )
    paired = skew_aware_join(candidate_sets, pivots, ["home"], "left").withColumn(
        "size", size("tokens").cast("long")
    )
    overlap = array_size(array_intersect("tokens", "home_tokens")).cast("long")
    is_similar = (100 + settings.percent) * overlap >= settings.percent * (
        col("size") + array_size("home_tokens")
    )
    return paired.select(
        "node", "size", "home", coalesce(is_similar, lit(False)).alias("linked")
    )


def _assign_blocks(members: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each ``node`` to a block, identified by ``cell`` and ``part``. Cells sort by ascending weight."""
    cells = members.groupBy("home", "linked").agg(
        F.sum(col("size") + _TOKENS_PER_MEMBER).alias("weight")
    )
    return skew_aware_join(members, cells, ["home", "linked"]).select(
        "node",
        struct("weight", "home", "linked").alias("cell"),
        pmod(xxhash64("node"), ceil(col("weight") / block_tokens)).alias("part"),
    )


def _find_candidate_block_pairs(
    shared_postings: DataFrame, block_assignments: DataFrame
) -> DataFrame:
    """Find the pairs of blocks that share enough signatures and are not already known to be connected."""
    loosest_bounds = [F.min("needed"), F.min("size"), F.max("room"), F.max("reach")]
    columns = ["cell", "part", "needed", "size", "room", "reach"]
    per_block = _join_on_node(shared_postings, block_assignments).groupBy(
        "signature", "cell", "part"
    )
    blocks = checkpoint_to_parquet(
        per_block.agg(*loosest_bounds).toDF("signature", *columns)
    )
    other_blocks = blocks.toDF("signature", *(f"other_{name}" for name in columns))
    cells = other_blocks.groupBy("signature", "other_cell").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    same_cell = col("cell") == col("other_cell")
    # Join against cells first to prune an entire connected cell without enumerating its block pairs.
    needs_comparison = (col("cell") < col("other_cell")) | (
        same_cell & ~col("cell.linked")
    )
    block_cell_pairs = skew_aware_join(blocks, cells, ["signature"]).filter(
        needs_comparison & _passes_length_filter("reach")
    )
    is_candidate = (
        count("*") >= greatest(F.min("needed"), F.min("other_needed"))
    ) & bool_or(_passes_length_filter("room"))
    return (
        skew_aware_join(
            block_cell_pairs.drop("other_size", "other_reach"),
            other_blocks,
            ["signature", "other_cell"],
        )
        .filter(
            (~same_cell | (col("part") <= col("other_part")))
            & _passes_length_filter("reach")
        )
        .groupBy("cell", "part", "other_cell", "other_part")
        .agg(is_candidate.alias("enough"))
        .filter("enough")
    )


def _compare_blocks(
    candidate_sets: DataFrame,
    members: DataFrame,
    shared_postings: DataFrame,
    settings: JoinSettings,
    find_edges: Callable[[pa.Array, pa.Array, int], Iterator[Links]],
) -> DataFrame:
    """Run ``find_edges`` on each candidate block pair and return the edges (``a``, ``b``, ``overlap``).

    Comparing a block with itself can yield reversed edges and self-loops, which are flagged as ``mirrored``.
    """

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, other_block in (
            pair
            for batch in batches
            for pair in zip(batch["sets"], batch["other_sets"])
        ):
            (nodes, tokens), (other_nodes, other_tokens) = (
                block.values.flatten(),
                other_block.values.flatten(),
            )
            if matches := list(find_edges(tokens, other_tokens, settings.percent)):
                indices, other_indices, overlaps = zip(*matches)
                a = nodes.to_numpy()[np.repeat(indices, list(map(len, other_indices)))]
                b = other_nodes.to_numpy()[np.concatenate(other_indices)]
                mirrored = (a >= b) & nodes.equals(other_nodes)
                yield pa.record_batch(
                    {
                        "a": a,
                        "b": b,
                        "overlap": np.concatenate(overlaps),
                        "mirrored": mirrored,
                    }
                )

    block_assignments = checkpoint_to_parquet(
        _assign_blocks(members, settings.block_tokens)
    )
    candidate_pairs = checkpoint_to_parquet(
        _find_candidate_block_pairs(shared_postings, block_assignments)
    )
    nodes_to_compare = semi_join(
        block_assignments,
        candidate_pairs.select("cell", "part").union(
            candidate_pairs.select("other_cell", "other_part")
        ),
    )
    sets_agg = collect_list(struct("node", "tokens")).alias("sets")
    blocks = checkpoint_to_parquet(
        _join_on_node(candidate_sets, nodes_to_compare)
        .groupBy("cell", "part")
        .agg(sets_agg)
    )
    with_left_sets = skew_aware_join(candidate_pairs, blocks, ["cell", "part"])
    pairs = skew_aware_join(
        with_left_sets,
        blocks.toDF("other_cell", "other_part", "other_sets"),
        ["other_cell", "other_part"],
    )
    return pairs.select("sets", "other_sets").mapInArrow(compare_pairs, _EDGE_SCHEMA)


def _build_index(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the nodes, their shared postings and the candidate shingle sets.

    Only nodes with words are included, each with its ``digest``, ``n_shingles`` and the key of its first document.
    """
    spark = docs.sparkSession
    distinct_texts = first_per_key(
        select_keyed_texts(docs).select("*", _text_digest()), ["digest"], DOC_KEY
    )
    with scratch_space(spark) as persist:
        nodes = checkpoint_to_parquet(
            distinct_texts.withColumn("node", monotonically_increasing_id())
        )
        with scratch_space(spark):
            postings = _build_postings(nodes, settings)
            node_stats = checkpoint_to_parquet(
                postings.drop("signature", "room").distinct()
            )
            shared_postings = persist(_filter_shared_postings(postings, node_stats))
            nodes_with_sizes = persist(
                nodes.drop("text").join(
                    node_stats.select("node", col("size").alias("n_shingles")), "node"
                )
            )
        candidate_sets = persist(
            _build_candidate_sets(nodes, shared_postings, settings)
        )
    return nodes_with_sizes, shared_postings, candidate_sets


def _build_spanning_graph(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and enough edges (``a``, ``b``) to connect all similar nodes."""
    spark, (nodes, shared_postings, candidate_sets) = docs.sparkSession, _build_index(
        docs, settings
    )
    members = checkpoint_result(
        spark, lambda: _compare_with_pivots(candidate_sets, settings)
    )
    block_edges = checkpoint_result(
        spark,
        lambda: _compare_blocks(
            candidate_sets, members, shared_postings, settings, spanning_links
        ),
    )
    pivot_edges = members.filter("linked").select("node", "home")
    return nodes, block_edges.select("a", "b").union(pivot_edges).filter(
        col("a") != col("b")
    )


def _build_full_graph(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and exactly one edge (``a``, ``b``, ``overlap``) per similar pair."""
    nodes, shared_postings, candidate_sets = _build_index(docs, settings)
    members = candidate_sets.select(
        "node", size("tokens").alias("size"), "home", lit(False).alias("linked")
    )
    return nodes, _compare_blocks(
        candidate_sets,
        checkpoint_to_parquet(members),
        shared_postings,
        settings,
        all_links,
    ).filter(~col("mirrored"))


def _cluster_texts(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the ``digest``, ``n_shingles`` and the cluster's smallest document key (``first``) per text with words."""
    nodes, edges = _build_spanning_graph(docs, settings)
    clustered = nodes.join(connected_components(edges), "node", "left")
    clustered = checkpoint_to_parquet(
        clustered.withColumn("leader", coalesce("leader", "node"))
    )
    representatives = clustered.groupBy("leader").agg(
        F.min(struct(*DOC_KEY)).alias("first")
    )
    return skew_aware_join(clustered, representatives, ["leader"]).select(
        "digest", "n_shingles", "first"
    )


def _cluster_rows(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    clusters = checkpoint_result(
        docs.sparkSession, lambda: _cluster_texts(docs, settings)
    )
    clustered = skew_aware_join(
        docs.select("doc_id", *key_columns(), _text_digest()),
        clusters,
        ["digest"],
        "left",
    )
    return clustered.withColumn("first", coalesce("first", struct(*DOC_KEY))).fillna(
        0, ["n_shingles"]
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's set is its distinct shingles after ASCII lowercasing, without truncation; a text shorter than a
    shingle counts as one shingle. Two documents match if their intersection is at least ``percent`` of their union
    (inclusive). There are no false negatives. Null, empty and blank texts have no shingles and match nothing, not even
    each other. Duplicate rows get the same result, and ``component_id`` is null only if every member's id is null.
    """
    clustered = _cluster_rows(docs, settings)
    return clustered.select(
        "doc_id", "n_shingles", to_doc_id("first.id").alias("component_id")
    )


def find_near_duplicate_edges(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return verified pairs (``doc_id``, ``other_id``) that connect the distinct texts of each near-duplicate group.

    Groups are those of ``find_near_duplicate_groups``, and each text is identified by its smallest id. Redundant
    edges may be omitted, so even a large cluster yields relatively few pairs.
    """

    def build_doc_edges() -> DataFrame:
        nodes, edges = _build_spanning_graph(docs, settings)
        for side in "ab":
            edges = skew_aware_join(
                edges, nodes.select("node", "id").toDF(side, f"id_{side}"), [side]
            )
        endpoints = to_doc_id(least("id_a", "id_b")), to_doc_id(
            greatest("id_a", "id_b")
        )
        return edges.select(*endpoints).toDF("doc_id", "other_id").distinct()

    return checkpoint_result(docs.sparkSession, build_doc_edges)


def find_similar_text_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Run the full similarity join, returning every similar pair of distinct texts and a row-to-text mapping.

    Each text is identified by its smallest id. The pairs have ``doc_id``, a greater or equal ``other_id``, the shared
    shingle count ``n_shared`` and their ``similarity``; a cluster of n near duplicates yields up to n^2 / 2 pairs.
    The mapping has each row's ``doc_id`` and ``text_id``, which is null for a text without words.
    """
    with scratch_space(docs.sparkSession) as persist:
        nodes, edges = _build_full_graph(docs, settings)
        for side in "ab":
            node_attributes = nodes.select("node", "id", "n_shingles").toDF(
                side, f"id_{side}", f"size_{side}"
            )
            edges = skew_aware_join(edges, node_attributes, [side])
        pairs = edges.select(
            to_doc_id(least("id_a", "id_b")).alias("doc_id"),
            to_doc_id(greatest("id_a", "id_b")).alias("other_id"),
            col("overlap").alias("n_shared"),
            (col("overlap") / (col("size_a") + col("size_b") - col("overlap"))).alias(
                "similarity"
            ),
        )
        doc_nodes = skew_aware_join(
            docs.select("doc_id", _text_digest()), nodes, ["digest"], "left"
        )
        return persist(pairs), persist(
            doc_nodes.select("doc_id", to_doc_id().alias("text_id"))
        )


def count_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows similar to it.

    Exact duplicates and repeated rows each count, and a text without words has no matches. Identical texts are counted
    without being paired, but the cost grows with the edges between distinct texts, as in ``find_similar_text_pairs``.
    """

    def compute_counts() -> DataFrame:
        nodes, edges = _build_full_graph(docs, settings)
        doc_nodes = skew_aware_join(
            docs.select("doc_id", _text_digest()), nodes, ["digest"], "left"
        )
        doc_nodes = checkpoint_to_parquet(doc_nodes.select("doc_id", "node"))
        row_counts = checkpoint_to_parquet(
            doc_nodes.dropna(subset="node").groupBy("node").count()
        )
        both_directions = array(
            *(
                struct(col(a).alias("node"), col(b).alias("other"))
                for a, b in ("ab", "ba")
            )
        )
        neighbours = skew_aware_join(
            edges.select(inline(both_directions)),
            row_counts.toDF("other", "count"),
            ["other"],
        )
        match_counts = (
            neighbours.drop("other")
            .union(row_counts)
            .groupBy("node")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        return (
            skew_aware_join(doc_nodes, match_counts, ["node"], "left")
            .select("doc_id", "n_links")
            .fillna(0, ["n_links"])
        )

    return checkpoint_result(docs.sparkSession, compute_counts)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the full row with the smallest id in each ``find_near_duplicate_groups`` group, once even if it is repeated."""
    representatives = _cluster_rows(docs, settings).filter(
        col("first") == struct(*DOC_KEY)
    )
    return deduplicate_by_key(
        filter_documents_by_keys(docs, representatives),
        list(key_columns()),
        [col("doc_id")],
    )
