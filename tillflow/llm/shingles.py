"""Task-level kernels for the Jaccard similarity join: shingle sets, prefix signatures, and exact overlaps.

A token is the 64-bit hash of a shingle. Sets are stored as a flat array of tokens plus an array of set sizes.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import (
    sizes_to_offsets,
    chain,
    distinct,
    flatten_lists,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)
from tillflow.llm.words import Words, ngram_hashes

MAX_COMBINATION_SIZE = 3
_OVERLAP_PER_EXTENSION = 9

Links = tuple[int, np.ndarray, np.ndarray]


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct tokens in ascending order, along with the set sizes.

    A text shorter than one shingle produces a single token, and a text with no words produces none.
    """
    words = Words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    counts = words.counts + padding
    sizes = np.maximum(counts - shingle_words + 1, 0)
    tokens = ngram_hashes(hashes, shingle_words)[
        concat_ranges(sizes_to_offsets(counts)[:-1], sizes)
    ]
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets):
        tokens[start:end].sort()
    unique_idx = find_run_offsets(tokens, parent_indices(sizes))[:-1]
    return tokens[unique_idx], np.diff(np.searchsorted(unique_idx, offsets))


def _min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    return -(-percent * sizes // 100)


def _prefix_extension(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return how far the prefix extends beyond the number of tokens that a similar set may lack."""
    return 1 + _min_overlap(sizes, percent) // _OVERLAP_PER_EXTENSION


def min_shared_signatures(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum number of signatures that each set shares with any similar set.

    Texts with only a sentence or two in common share far fewer.
    """
    return _prefix_extension(_min_overlap(sizes, percent), percent)


def partner_size_slack(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return how far a similar set's size may exceed a signature's ``room`` while still requiring that signature."""
    return (_prefix_extension(sizes, percent) - 1) * (100 + percent) // percent + 1


def _hash_combinations(
    tokens: np.ndarray, positions: np.ndarray, last_idx: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and last token index of each ``k``-combination within a group that ends at one of ``last_idx``."""
    hashes, idx = tokens[last_idx], last_idx
    for remaining in range(k - 2, -1, -1):
        num_choices = positions[idx] - remaining
        idx = np.repeat(idx, num_choices) - concat_ranges(1, num_choices)
        last_idx = np.repeat(last_idx, num_choices)
        hashes = chain(np.repeat(hashes, num_choices), tokens[idx])
    return hashes, last_idx


def prefix_signatures(
    tokens: np.ndarray, sizes: np.ndarray, freq_classes: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Generate k-wise prefix signatures (Wang et al., 2016). Similar sets share at least ``min_shared_signatures``.

    Tokens are ordered by frequency class, then hash. A token of class 1 is a signature by itself. Tokens of class k
    are hash-partitioned into groups, and every k-combination within a group is a signature. A set that shares no
    signature has at most k - 1 tokens of each group, so each additional token counts as a *mismatch*. The prefix is
    extended until the mismatches clearly exceed what ``percent`` similarity allows.

    The number of groups grows with the set size, which limits the number of combinations. It is determined by the
    size band of the smaller set in a pair, so signatures are generated for every band a smaller similar set could be in.

    Yields signatures, their set indices, and their ``room``: the maximum size of a similar set for which this can be
    the first shared signature.
    """
    set_ids = parent_indices(sizes)
    order = np.argsort(
        set_ids * (MAX_COMBINATION_SIZE + 1) + freq_classes, kind="stable"
    )
    tokens = tokens[order]
    freq_classes = freq_classes[order]
    prefix_lengths = (
        sizes - _min_overlap(sizes, percent) + _prefix_extension(sizes, percent)
    )
    num_rare = np.bincount(set_ids[freq_classes == 1], minlength=len(sizes))

    def add_size_bounds(
        hashes: np.ndarray, ids: np.ndarray, mismatches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            hashes.view(np.int64),
            ids,
            (sizes[ids] - mismatches) * (100 + percent) // percent - sizes[ids],
        )

    starts = sizes_to_offsets(sizes)[:-1]
    num_singletons = np.minimum(num_rare, prefix_lengths)
    yield add_size_bounds(
        tokens[concat_ranges(starts, num_singletons)],
        parent_indices(num_singletons),
        concat_ranges(0, num_singletons),
    )

    uncounted_per_group = sum(range(MAX_COMBINATION_SIZE))
    for band_shift in count():
        band = (1 << np.frexp(sizes)[1].astype(np.int64)) >> (1 + band_shift)
        num_frequent = np.where(
            (num_rare < prefix_lengths) & (2 * band > _min_overlap(sizes, percent)),
            sizes - num_rare,
            0,
        )
        if not num_frequent.any():
            return
        token_idx = concat_ranges(starts + num_rare, num_frequent)
        set_ids = parent_indices(num_frequent)
        # Limit the group count so the prefix always ends within the set. Bands too small for a group use single tokens.
        num_groups = (
            (_min_overlap(band, percent) - _prefix_extension(band, percent))
            // uncounted_per_group
        )[set_ids]
        arity = np.where(num_groups > 0, freq_classes[token_idx], 1)
        group_ids = (tokens[token_idx] >> 32).view(np.int64) * num_groups >> 32
        positions = concat_ranges(
            0, np.diff(find_run_offsets(set_ids, freq_classes[token_idx], group_ids))
        )
        is_counted = positions >= arity - 1
        running_count = sizes_to_offsets(is_counted)
        mismatches = (
            running_count[:-1]
            - (running_count[sizes_to_offsets(num_frequent)[:-1]] - num_rare)[set_ids]
        )
        in_prefix = is_counted & (mismatches < prefix_lengths[set_ids])
        for k in range(1, MAX_COMBINATION_SIZE + 1):
            hashes, last_idx = _hash_combinations(
                tokens[token_idx],
                positions,
                np.flatnonzero(in_prefix & (arity == k)),
                k,
            )
            yield add_size_bounds(hashes, set_ids[last_idx], mismatches[last_idx])


def all_links(left: pa.Array, right: pa.Array, percent: int) -> Iterator[Links]:
    """Compare two blocks of sets by exact Jaccard similarity.

    For each left set with a match, yields its index, the indices of the matching right sets, and the overlap sizes.
    """
    (left_tokens, left_sizes), (right_tokens, right_sizes) = flatten_lists(
        left
    ), flatten_lists(right)
    vocabulary, codes = distinct(np.concatenate([left_tokens, right_tokens]))
    right_codes = codes[len(left_tokens) :]
    right_starts = sizes_to_offsets(right_sizes)[:-1]
    in_left_set = np.zeros(len(vocabulary), np.int64)
    for left_idx, (start, end) in enumerate(pairwise(sizes_to_offsets(left_sizes))):
        in_left_set[codes[start:end]] = 1
        overlaps = np.add.reduceat(in_left_set.take(right_codes), right_starts)
        in_left_set[codes[start:end]] = 0
        matches = np.flatnonzero(
            100 * overlaps >= percent * (end - start + right_sizes - overlaps)
        )
        if len(matches):
            yield left_idx, matches, overlaps[matches]


def spanning_links(left: pa.Array, right: pa.Array, percent: int) -> Iterator[Links]:
    """Yield a spanning forest of ``all_links``: only the edges needed to preserve its connected components."""
    component_ids = np.arange(len(right))
    for left_idx, matches, overlaps in all_links(left, right, percent):
        matched_components, first_idx = np.unique(
            component_ids[matches], return_index=True
        )
        yield left_idx, matches[first_idx], overlaps[first_idx]
        component_ids[np.isin(component_ids, matched_components)] = matched_components[
            0
        ]
