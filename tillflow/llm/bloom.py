"""Distributed construction of size-bounded Bloom filters over 64-bit hashes.

Each key sets four bits of one 64-bit word. Tasks build partial filters tracking the bits set at least once and at
least twice. These are merged by segment, so only the final filter is collected to the driver.

To detect duplicate keys, bits are counted across enough filter layers to make collisions between distinct keys
rare. The layers stay on the executors. Bits set at least twice are OR-ed into a single filter, so its fill ratio
depends on the number of duplicate keys rather than the total number of keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, shiftright

from tillflow.llm.arrays import find_run_offsets, hash_uint64
from tillflow.llm.work import checkpoint_to_parquet

MAX_FILTER_BYTES = 64 << 20
_BYTES_PER_KEY = 4
_LAYER_WORDS_PER_KEY = 2
_SEGMENT_BITS = 16
_PARTIAL_FILTER_SCHEMA = "word BIGINT, once BIGINT, twice BIGINT"


def _hash_to_word_masks(
    keys: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key."""
    hashes = hash_uint64(keys.view(np.uint64))
    masks = np.zeros(len(keys), np.uint64)
    for shift in (0, 6, 12, 18):
        masks |= np.uint64(1) << ((hashes >> shift) & 63)
    return (((hashes >> 32) * np.uint64(num_words)) >> 32).view(np.int64), masks


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter. Its false positive rate increases as it fills."""

    words: Broadcast

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter. For use inside executor tasks."""
        word_idx, masks = _hash_to_word_masks(keys, len(self.words.value))
        return self.words.value[word_idx] & masks == masks

    def may_contain(self, key: Column) -> Column:
        """Apply the membership test to a column of non-null keys."""

        @arrow_udf("boolean")
        def may_contain(keys: pa.Array) -> pa.Array:
            return pa.array(self.holds(keys.to_numpy()))

        return may_contain(key)


def _merge_partial_filters(
    word_idx: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> pa.RecordBatch:
    """Merge partial filters into one row per word. A bit set in two rows of the same word is marked in ``twice``."""
    order = np.argsort(word_idx, kind="stable")
    word_idx = word_idx[order]
    once = once[order]
    twice = twice[order]
    step = 1
    # Segmented prefix scan: the step doubles each round until the last row of each word covers all its rows.
    while (same_word := word_idx[step:] == word_idx[:-step]).any():
        twice[step:] |= same_word * (twice[:-step] | (once[:-step] & once[step:]))
        once[step:] |= same_word * once[:-step]
        step *= 2
    last_idx = find_run_offsets(word_idx)[1:] - 1
    return pa.record_batch(
        {"word": word_idx[last_idx], "once": once[last_idx], "twice": twice[last_idx]}
    )


def build_bloom_filter(
    keys: DataFrame,
    expected_keys: int,
    repeated_only: bool = False,
    max_bytes: int = MAX_FILTER_BYTES,
) -> BloomFilter:
    """Build a filter over ``key``, sized for ``expected_keys``. With ``repeated_only``, include only duplicate keys."""
    num_words = max(min(expected_keys * _BYTES_PER_KEY, max_bytes) // 8, 1)
    num_layers = (
        max(expected_keys * _LAYER_WORDS_PER_KEY // num_words, 1)
        if repeated_only
        else 1
    )

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes in (batch["key"].to_numpy() for batch in batches):
            word_idx, masks = _hash_to_word_masks(hashes, num_words)
            layer = (hash_uint64(~hashes.view(np.uint64)) % num_layers).view(np.int64)
            yield _merge_partial_filters(
                layer * num_words + word_idx,
                masks.view(np.int64),
                np.zeros_like(word_idx),
            )

    def merge_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = _merge_partial_filters(*np.zeros((3, 0), np.int64))
        for batch in batches:
            acc = _merge_partial_filters(
                *(np.concatenate([acc[name], batch[name]]) for name in acc.column_names)
            )
        yield acc

    bitset = np.zeros(num_words, np.int64)
    if expected_keys:
        by_segment = (
            keys.select("key")
            .mapInArrow(build_partial_filters, _PARTIAL_FILTER_SCHEMA)
            .groupBy(shiftright("word", _SEGMENT_BITS))
        )
        merged = by_segment.applyInArrow(merge_segment, _PARTIAL_FILTER_SCHEMA).select(
            "word", "twice" if repeated_only else "once"
        )
        nonzero_words = merged.toDF("word", "bits").filter(col("bits") != 0)
        word_idx, masks = (
            (
                nonzero_words.groupBy(col("word") % num_words).agg(bit_or("bits"))
                if num_layers > 1
                else nonzero_words
            )
            .toArrow()
            .columns
        )
        bitset[word_idx.to_numpy()] = masks.to_numpy()
    return BloomFilter(keys.sparkSession.sparkContext.broadcast(bitset.view(np.uint64)))


def sample_key_occurrences(keys: np.ndarray, stride: int) -> pa.RecordBatch:
    """Take a systematic sample of the sorted keys, emitting one ``key`` row per ``stride`` occurrences.

    Remainders are sampled with proportional probability, so sample counts summed over all chunks give an unbiased
    frequency estimate in units of ``stride``, and the rare keys that make up most of a corpus cost almost nothing.
    """
    sorted_keys = np.sort(keys)
    return pa.record_batch(
        {
            "key": sorted_keys[int(sorted_keys.sum() >> 32) % stride :: stride].astype(
                np.int64
            )
        }
    )


def count_sampled_keys(samples: DataFrame, min_count: int) -> DataFrame:
    """Count samples per ``key`` and checkpoint the keys with a ``count`` of at least ``min_count``."""
    return checkpoint_to_parquet(
        samples.groupBy("key").count().filter(col("count") >= min_count)
    )


def build_frequent_key_filter(counts: DataFrame, min_count: int) -> BloomFilter:
    """Build a filter of keys with a ``count`` of at least ``min_count``, doubling the threshold until they fit."""
    while (
        num_keys := counts.filter(col("count") >= min_count).count()
    ) * _BYTES_PER_KEY > MAX_FILTER_BYTES:
        min_count *= 2
    return build_bloom_filter(counts.filter(col("count") >= min_count), num_keys)
