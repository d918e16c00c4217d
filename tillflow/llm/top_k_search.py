"""Exact top-k maximum inner product search (MIPS), with one ball tree per shard of the vectors.

Blocks of queries search the shards in rounds of increasing size. After each round, every query's k-th best score
becomes its pruning threshold (``floor``), so later shards skip candidates that cannot beat it and return only those
that do. Neither side is broadcast or collected: a task holds one tree and one block at a time.
"""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillflow.llm.arrays import flatten_lists, parent_indices, concat_ranges
from tillflow.llm.ball_tree import NO_SCORE, BallTree, TopKSearch, build_tree
from tillflow.llm.work import (
    checkpoint_to_parquet,
    checkpoint_result,
    get_shuffle_partitions,
)
from tillflow.operators.keyed import first_per_key, top_n_per_key

SHARD_ROWS = 16_384
BLOCK_ROWS = 2_048
LEAF_ROWS = 256
_ROUND_GROWTH_FACTOR = 8
_BLOCKS_PER_LANE = 32
_RESULT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or to null if ``x`` is null or not finite."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))

    return transform(embedding, quantize_component)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    vectors_df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    )
    return first_per_key(
        vectors_df.filter(col("vec_id").isNotNull() & (squared_norm < 9e18)),
        ["vec_id"],
        ["vector"],
    )


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``width`` (default: the longest vector's length)."""
    values, sizes = flatten_lists(vectors)
    matrix = np.zeros((len(sizes), max(sizes.max(), width or 1)), np.int64)
    matrix[parent_indices(sizes), concat_ranges(0, sizes)] = values
    return matrix[:, :width]


def _assign_buckets(
    df: DataFrame, bucket_size: int, bucket_col: str
) -> tuple[DataFrame, int]:
    """Hash checkpointed rows into buckets of about ``bucket_size`` rows.

    Returns the rows with their bucket id in ``bucket_col``, and the number of buckets.
    """
    num_buckets = df.count() // bucket_size + 1
    return (
        df.withColumn(bucket_col, pmod(xxhash64("vec_id"), lit(num_buckets))),
        num_buckets,
    )


def _search_in_rounds(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int,
    block_rows: int,
    leaf_rows: int,
) -> DataFrame:
    def build_shard_tree(shard: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            *build_tree(
                shard["vec_id"].to_numpy(),
                _to_matrix(shard["vector"].combine_chunks()),
                leaf_rows,
            ),
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [buffer.getvalue()]})

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for serialized_tree, block in (
            pair for batch in batches for pair in zip(batch["tree"], batch["queries"])
        ):
            tree = BallTree(*np.load(io.BytesIO(serialized_tree.as_py())).values())
            query_ids, vectors, thresholds = block.values.flatten()
            query_ids = query_ids.to_numpy()
            thresholds = thresholds.fill_null(NO_SCORE).to_numpy()
            top_k = TopKSearch(
                tree,
                query_ids,
                _to_matrix(vectors, tree.vectors.shape[1]),
                thresholds,
                k,
            )
            hits = np.nonzero(top_k.scores > NO_SCORE)
            yield pa.record_batch(
                {
                    "query_id": query_ids[hits[0]],
                    "vec_id": top_k.ids[hits],
                    "score": top_k.scores[hits],
                }
            )

    spark = candidates.sparkSession
    candidates, num_shards = _assign_buckets(
        checkpoint_to_parquet(_filter_valid_vectors(candidates)), shard_rows, "shard"
    )
    queries, num_blocks = _assign_buckets(
        checkpoint_to_parquet(_filter_valid_vectors(queries)), block_rows, "block"
    )
    trees_df = checkpoint_to_parquet(
        candidates.groupBy("shard").applyInArrow(
            build_shard_tree, "shard BIGINT, tree BINARY"
        )
    )
    # Salt the join key with ``lane`` to cap the blocks per tree in one task, so task size does not grow with the query count.
    num_lanes = num_blocks // _BLOCKS_PER_LANE + 1
    num_partitions = get_shuffle_partitions(spark)
    trees_df = trees_df.withColumn(
        "lane", explode(sequence(lit(0).cast("long"), lit(num_lanes - 1)))
    )

    top_k_df, shards_searched = None, 0
    while shards_searched < num_shards:
        shard_offsets = sequence(
            lit(shards_searched),
            lit(min(num_shards, max(1, shards_searched * _ROUND_GROWTH_FACTOR)) - 1),
        )
        if top_k_df is None:
            round_queries_df = queries.withColumn("floor", lit(None).cast("long"))
        else:
            thresholds_df = (
                top_k_df.filter(col("rank") == k)
                .select("query_id", "score")
                .toDF("vec_id", "floor")
            )
            round_queries_df = queries.join(thresholds_df, "vec_id", "left")
        blocks_df = round_queries_df.groupBy("block").agg(
            collect_list(struct("vec_id", "vector", "floor")).alias("queries")
        )
        probes_df = blocks_df.withColumn("step", explode(shard_offsets)).withColumns(
            {
                "shard": (col("block") + col("step")) % num_shards,
                "lane": col("block") % num_lanes,
            }
        )
        join_keys = ["shard", "lane"]
        joined_df = probes_df.repartition(num_partitions, *join_keys).join(
            trees_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        )
        hits_df = joined_df.select("tree", "queries").mapInArrow(
            search_trees, _RESULT_SCHEMA
        )
        merged_df = (
            hits_df if top_k_df is None else hits_df.unionByName(top_k_df.drop("rank"))
        )
        top_k_df = checkpoint_to_parquet(
            top_n_per_key(merged_df, ["query_id"], [desc("score"), "vec_id"], k, "rank")
        )
        shards_searched = max(1, shards_searched * _ROUND_GROWTH_FACTOR)
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return up to ``k`` candidates per query by highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector`` (see ``quantize``). A query never matches its own id, ranks
    start at 1, and ties go to the smaller id. Vectors of different lengths are zero-padded.

    Rows are dropped if their id, their vector or a component is null, or if their squared norm is too large for a
    64-bit score. Rows are deduplicated by id, keeping the vector that sorts first. If either input is empty, so is
    the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return checkpoint_result(
        candidates.sparkSession,
        lambda: _search_in_rounds(
            queries, candidates, k, shard_rows, block_rows, leaf_rows
        ),
    )
