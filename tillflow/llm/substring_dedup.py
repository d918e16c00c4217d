"""Remove substrings that occur earlier in the corpus, using prefix-partitioned suffix trees.

A first pass estimates prefix frequencies. Each suffix is then partitioned by its shortest prefix that is not a hot
key: one word if that word is rare, more if it is common like "the". Suffixes sharing a prefix form a subtree, and a
task builds as many subtrees as fit in memory (see ``suffix_trees``). If even the whole head is hot, as in boilerplate,
each window is partitioned by all of its words and deduplicated locally before the shuffle.

Leaves are shuffled in compressed batches. If there are so many groups that a task would have only a leaf or two for
each, a batch targets a bundle of groups instead, and later shuffle stages repartition it into the final groups.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    sort_array,
    struct,
)

from tillflow.llm.arrays import (
    to_string_array,
    sizes_to_offsets,
    chain,
    flatten_strings,
    parent_indices,
    find_run_offsets,
    hash_uint64,
)
from tillflow.llm.bloom import (
    BloomFilter,
    count_sampled_keys,
    build_frequent_key_filter,
    sample_key_occurrences,
)
from tillflow.llm.documents import DOC_KEY, apply_results, select_keyed_texts, to_doc_id
from tillflow.llm.parcels import PACKED_BATCH_SCHEMA, pack_rows, unpack_rows
from tillflow.llm.suffix_trees import WindowShape, anchored_windows, find_repeats
from tillflow.llm.words import Words, is_whitespace, iter_row_chunks, split_by_size
from tillflow.llm.work import (
    checkpoint_to_parquet,
    checkpoint_result,
    get_shuffle_partitions,
)

MIN_WORDS = 20
LEAVES_PER_GROUP = 150_000
# With up to this many shuffle keys, a packed batch holds two dozen or more leaves, which compress nearly as well as thousands.
FAN_OUT = 8_192
_SAMPLES_PER_GROUP = 512
_HOT_PREFIX_MIN_SAMPLES = 8
_LEAVES_PER_BATCH = 50_000
_LEAVES_PER_DISPATCH = 200_000

# A packed batch holds spans if ``settled`` is true. Otherwise it holds leaves, which keep ``route`` until the last shuffle.
_SHUFFLE_SCHEMA = f"{PACKED_BATCH_SCHEMA}, settled BOOLEAN"
_SPAN_SCHEMA = pa.schema(dict.fromkeys([*DOC_KEY, "start", "end"], pa.int64()))
_LEAF_SCHEMA = pa.schema(
    dict.fromkeys(DOC_KEY, pa.int64())
    | {"anchor": pa.int32()}
    | dict.fromkeys(["lead", "head", "rest"], pa.string())
)
_ROUTED_LEAF_SCHEMA = _LEAF_SCHEMA.append(pa.field("route", pa.uint64()))


def _prefix_hashes(
    hashes: np.ndarray, starts: np.ndarray, max_length: int
) -> Iterator[np.ndarray]:
    """Iterate over the hashes of the first 1 to ``max_length`` words of the suffixes at ``starts``."""
    return accumulate((hashes[starts + depth] for depth in range(max_length)), chain)


def _plan_groups(
    texts_df: DataFrame, shape: WindowShape, group_leaves: int
) -> tuple[BloomFilter, int]:
    """Return a Bloom filter of the hot prefixes that would skew a group, and the number of groups."""
    stride = max(group_leaves // _SAMPLES_PER_GROUP, 1)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            words = Words(chunk["text"])
            hashes = words.hashes()
            _, anchors = anchored_windows(words, hashes, shape)
            prefixes = _prefix_hashes(
                hashes, anchors[find_run_offsets(anchors)[:-1]], shape.head
            )
            yield sample_key_occurrences(np.concatenate(list(prefixes)), stride)

    samples_df = checkpoint_to_parquet(
        texts_df.select("text").mapInArrow(sample_prefixes, "key BIGINT")
    )
    num_groups = max(
        samples_df.count() * stride // shape.head // group_leaves + 1,
        get_shuffle_partitions(texts_df.sparkSession),
    )
    return (
        build_frequent_key_filter(
            count_sampled_keys(samples_df, _HOT_PREFIX_MIN_SAMPLES),
            _HOT_PREFIX_MIN_SAMPLES,
        ),
        num_groups,
    )


def _route_leaves(
    chunk: pa.RecordBatch, shape: WindowShape, hot_prefixes: BloomFilter
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's leaves with their prefix hash as ``route``, plus the duplicate spans already found locally."""
    words = Words(chunk["text"])
    hashes = words.hashes()
    starts, anchors = anchored_windows(words, hashes, shape)
    run_offsets = find_run_offsets(anchors)
    routing_keys = np.zeros(len(run_offsets) - 1, np.uint64)
    is_hot = np.ones(len(run_offsets) - 1, bool)
    for prefix in _prefix_hashes(hashes, anchors[run_offsets[:-1]], shape.head):
        routing_keys[is_hot] = prefix[is_hot]
        is_hot[is_hot] = hot_prefixes.holds(prefix[is_hot])

    def build_leaves(
        first_idx: np.ndarray, last_idx: np.ndarray, routing_keys: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for part in (
            slice(offset, offset + _LEAVES_PER_BATCH)
            for offset in range(0, len(first_idx), _LEAVES_PER_BATCH)
        ):
            anchor = anchors[first_idx[part]]
            row_idx = np.searchsorted(words.bounds, anchor, side="right") - 1
            yield pa.record_batch(
                {
                    "id": chunk["id"].take(row_idx),
                    "variant": chunk["variant"].take(row_idx),
                    "anchor": (anchor - words.bounds[row_idx]).astype(np.int32),
                    "lead": words.phrases(starts[first_idx[part]], anchor).cast(
                        pa.string()
                    ),
                    "head": words.phrases(anchor, anchor + shape.head).cast(
                        pa.string()
                    ),
                    "rest": words.phrases(
                        anchor + shape.head, starts[last_idx[part]] + shape.words
                    ).cast(pa.string()),
                    "route": routing_keys[part],
                }
            )

    yield from build_leaves(
        run_offsets[:-1][~is_hot], run_offsets[1:][~is_hot] - 1, routing_keys[~is_hot]
    )
    hot_windows = np.flatnonzero(np.repeat(is_hot, np.diff(run_offsets)))
    window_hashes = reduce(
        chain, (hashes[starts[hot_windows] + depth] for depth in range(shape.words))
    )
    for hot_leaves in build_leaves(hot_windows, hot_windows, window_hashes):
        yield from find_repeats(hot_leaves, shape)


def _is_span_batch(batch: pa.RecordBatch) -> bool:
    return "end" in batch.column_names


def _pack_for_shuffle(
    batch: pa.RecordBatch, shuffle_keys: np.ndarray
) -> pa.RecordBatch:
    packed = pack_rows(batch, shuffle_keys)
    return packed.append_column(
        "settled", pa.repeat(_is_span_batch(batch), len(packed))
    )


def _opened(
    batches: Iterable[pa.RecordBatch], leaf_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for mask, schema in (
            (batch["settled"], _SPAN_SCHEMA),
            (pc.invert(batch["settled"]), leaf_schema),
        ):
            packed = batch.filter(mask)
            yield from (
                unpack_rows(packed[part], schema)
                for part in split_by_size(packed["rows"], _LEAVES_PER_BATCH)
            )


def bundle_sizes(num_groups: int, fan_out: int) -> list[int]:
    """Return the groups per bundle at each shuffle stage, so that no task writes to more than ``fan_out`` keys."""
    num_stages = next(n for n in count(1) if fan_out**n >= num_groups)
    branching_factor = next(n for n in count(1) if n**num_stages >= num_groups)
    return [branching_factor**remaining for remaining in reversed(range(num_stages))]


def _partition_leaves(
    batches: Iterable[pa.RecordBatch], num_groups: int, bundle_size: int, source_id: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition leaves by ``route`` into bundles of groups and pack them. Spans may pass through any group.

    A bundle has one shuffle key per group. ``source_id`` selects the key, so a retried task routes leaves identically.
    """

    def pack_leaves(leaves: pa.RecordBatch) -> pa.RecordBatch:
        shuffle_keys = (
            hash_uint64(leaves["route"].to_numpy())
            % num_groups
            // bundle_size
            * bundle_size
            + source_id % bundle_size
        )
        return _pack_for_shuffle(
            leaves if bundle_size > 1 else leaves.drop_columns("route"), shuffle_keys
        )

    buffer = []
    for batch in filter(len, batches):
        if _is_span_batch(batch):
            yield _pack_for_shuffle(
                batch,
                np.full(
                    len(batch),
                    (batch["id"][0].as_py() + batch["variant"][0].as_py()) % num_groups,
                ),
            )
            continue
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LEAVES_PER_DISPATCH:
            yield pack_leaves(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield pack_leaves(pa.concat_batches(buffer))


def _reshuffle_leaves(
    packed_df: DataFrame, num_groups: int, bundle_size: int
) -> DataFrame:
    """Unpack the batches for each shuffle key and repartition their leaves into smaller bundles."""

    def repack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _partition_leaves(
            _opened(batches, _ROUTED_LEAF_SCHEMA),
            num_groups,
            bundle_size,
            key[0].as_py(),
        )

    return packed_df.groupBy("group").applyInArrow(repack_group, _SHUFFLE_SCHEMA)


def _find_keyed_spans(
    docs: DataFrame, min_words: int, group_leaves: int, fan_out: int
) -> DataFrame:
    if min_words < 1 or fan_out < 2:
        raise ValueError("min_words must be at least 1, and fan_out at least 2")
    shape = WindowShape(min_words)
    texts_df = select_keyed_texts(docs)
    hot_prefixes, num_groups = _plan_groups(texts_df, shape, group_leaves)
    first_bundle_size, *later_bundle_sizes = bundle_sizes(num_groups, fan_out)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routed = (
            batch
            for chunk in iter_row_chunks(batches)
            for batch in _route_leaves(chunk, shape, hot_prefixes)
        )
        return _partition_leaves(
            routed, num_groups, first_bundle_size, TaskContext.get().partitionId()
        )

    def find_group_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        num_buffered = 0
        capacity = 2 * group_leaves
        for batch in _opened(batches, _LEAF_SCHEMA):
            if _is_span_batch(batch):
                yield batch
                continue
            buffer.append(batch)
            num_buffered += len(batch)
            if num_buffered > capacity:
                # Every chunk may emit its first occurrence of the same window. Deduplicate incrementally to limit memory.
                spans, leaves = find_repeats(pa.concat_batches(buffer), shape)
                buffer = [leaves]
                num_buffered = len(leaves)
                capacity = max(capacity, 2 * len(leaves))
                yield spans
        if buffer:
            yield find_repeats(pa.concat_batches(buffer), shape)[0]

    packed_df = texts_df.mapInArrow(route_partition, _SHUFFLE_SCHEMA)
    for bundle_size in later_bundle_sizes:
        packed_df = _reshuffle_leaves(packed_df, num_groups, bundle_size)
    spans_df = packed_df.groupBy("group").applyInArrow(
        find_group_spans, "id BIGINT, variant BIGINT, start BIGINT, end BIGINT"
    )
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    labeled_df = spans_df.withColumn("opens", col("start") > prev_max_end).withColumn(
        "span", count_if("opens").over(doc_window)
    )
    return (
        labeled_df.groupBy(*DOC_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    group_leaves: int = LEAVES_PER_GROUP,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the maximal word spans (``doc_id``, ``start``, ``end``) that ``remove_repeated_substrings`` removes.

    Word positions are zero-based and ``end`` is exclusive.
    """
    spans_df = checkpoint_result(
        docs.sparkSession,
        lambda: _find_keyed_spans(docs, min_words, group_leaves, fan_out),
    )
    return spans_df.select(to_doc_id().alias("doc_id"), "start", "end")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Remove the given word spans, including their trailing whitespace, from each text."""
    data, offsets = flatten_strings(texts)
    is_space = is_whitespace(data)
    can_start_word = np.append(True, is_space)
    can_start_word[offsets] = True
    word_starts = np.flatnonzero(np.append(can_start_word[:-1] & ~is_space, True))
    first_word = np.searchsorted(word_starts, offsets)

    row_idx = parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        first_word[row_idx] + spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    byte_starts = word_starts[starts]
    byte_ends = np.minimum(word_starts[ends], offsets[row_idx + 1])
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx, values, len(texts)).astype(np.int64)

    deduped = to_string_array(
        data[keep_mask],
        sizes_to_offsets(np.diff(offsets) - sum_per_text(byte_ends - byte_starts)),
    ).cast(pa.string())
    fields = [
        pc.if_else(texts.is_valid(), deduped, None),
        np.diff(first_word),
        sum_per_text(ends - starts),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed"])


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    group_leaves: int = LEAVES_PER_GROUP,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove from ``text`` every word in a window of ``min_words`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one. Windows are compared
    word by word on the original input. Adds ``n_words`` (before removal) and ``n_removed``; the remaining text keeps
    its formatting. ``group_leaves`` is the number of suffixes (about 200 bytes each) that a task holds in memory, and
    ``fan_out`` is the maximum number of shuffle keys it writes to; neither affects the result.

    Every row is returned. Null, empty and short texts are unchanged; long texts are processed in full. Duplicate rows
    count as one document and get the same result, different texts with the same id are ordered by hash, and null ids
    sort last.
    """

    @arrow_udf("text STRING, n_words BIGINT, n_removed BIGINT")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for chunk in iter_row_chunks(
            pa.record_batch(list(columns), ["text", "spans"]) for columns in batches
        ):
            yield _remove_spans(chunk["text"], chunk["spans"])

    def group_spans_by_document() -> DataFrame:
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        return (
            _find_keyed_spans(docs, min_words, group_leaves, fan_out)
            .groupBy(*DOC_KEY)
            .agg(sorted_spans)
        )

    def deduplicate_text(result: Column) -> Column:
        return remove_spans_udf("text", result["spans"])

    spans_df = checkpoint_result(docs.sparkSession, group_spans_by_document)
    return apply_results(
        docs, spans_df, deduplicate_text, "text", "n_words", "n_removed"
    )
