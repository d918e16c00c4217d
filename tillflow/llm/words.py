"""Tokenize texts into words within a task, a few megabytes at a time. Words are separated by ASCII whitespace."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import (
    to_string_array,
    sizes_to_offsets,
    chain,
    flatten_strings,
    concat_ranges,
    find_run_offsets,
    hash_uint64,
)

CHUNK_BYTES = 2 << 20
SPACE = 0x20


def split_by_size(sizes: pa.Array, target_size: int) -> list[slice]:
    """Split rows into contiguous slices with a total size of about ``target_size``. Oversized rows are not split."""
    chunk_ids = (
        np.cumsum(pc.fill_null(sizes, 0).to_numpy() + 1, dtype=np.int64) // target_size
    )
    return [slice(start, end) for start, end in pairwise(find_run_offsets(chunk_ids))]


def iter_text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in chunks of about ``chunk_bytes`` bytes."""
    for texts in batches:
        yield from (
            texts[part] for part in split_by_size(pc.binary_length(texts), chunk_bytes)
        )


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield rows in chunks with about ``chunk_bytes`` bytes of ``text``."""
    for batch in batches:
        yield from (
            batch[part]
            for part in split_by_size(pc.binary_length(batch["text"]), chunk_bytes)
        )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """A batch of texts as one flat word sequence. ``counts`` and ``bounds`` hold each text's word count and offsets."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten_strings(texts)
        data = np.insert(data, text_offsets[1:], SPACE)
        is_space = is_whitespace(data)
        is_word_end = np.zeros(len(data), bool)
        is_word_end[1:] = is_space[1:] & ~is_space[:-1]
        word_ends = np.flatnonzero(is_word_end)
        data[word_ends] = SPACE
        self.bounds = np.searchsorted(
            word_ends, text_offsets + np.arange(len(text_offsets))
        )
        self.counts = np.diff(self.bounds)
        self._data = data[is_word_end | ~is_space]
        self._offsets = np.concatenate([[0], np.flatnonzero(self._data == SPACE) + 1])

    def strings(self) -> pa.Array:
        """Return each word with a single trailing space."""
        return to_string_array(self._data, self._offsets)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Concatenate the words in each ``[start, end)`` range into one string."""
        data, _ = flatten_strings(
            self.strings().take(concat_ranges(starts, ends - starts))
        )
        return to_string_array(
            data, sizes_to_offsets(self._offsets[ends] - self._offsets[starts])
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over eight-byte blocks."""
        uint64_view = np.ndarray(
            len(self._data),
            "<u8",
            np.append(self._data, np.zeros(8, np.uint8)),
            strides=(1,),
        )

        def hash_blocks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return hash_uint64(
                uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
            )

        starts = self._offsets[:-1]
        lengths = np.diff(self._offsets) - 1
        hashes = chain(lengths.view(np.uint64), hash_blocks(starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        num_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, num_extra_blocks)
        offsets = 8 * concat_ranges(1, num_extra_blocks)
        block_hashes = hash_uint64(
            chain(
                offsets.view(np.uint64),
                hash_blocks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
            )
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, sizes_to_offsets(num_extra_blocks)[:-1]
        )
        return hash_uint64(hashes)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the word n-gram starting at each position."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:num_ngrams]
    for offset in range(1, n):
        ngrams = chain(ngrams, hashes[offset : offset + num_ngrams])
    return hash_uint64(ngrams)
