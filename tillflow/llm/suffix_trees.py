"""Build one task's partition of a word-level suffix tree and find the repeated windows in it.

The tree is sparse. Within every window of ``min_words`` words, the n-gram with the smallest hash (the minimizer) is
the window's *head*. Identical windows have the same head at the same offset, so only suffixes that start at a head are
inserted, about one in eight, without missing any repeated window. A leaf stores the actual words of its windows: the
``lead`` before the suffix, the ``head``, and the ``rest``. Hashes only select the leaves; duplicates are determined by
comparing words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import (
    distinct,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)
from tillflow.llm.words import Words, ngram_hashes


@dataclass(frozen=True)
class WindowShape:
    """The lengths, in words, of a window, its ``head``, and the remainder around the head (``slack``)."""

    words: int

    @property
    def head(self) -> int:
        return max(self.words // 3, 1)

    @property
    def slack(self) -> int:
        return self.words - self.head


def anchored_windows(
    words: Words, hashes: np.ndarray, shape: WindowShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position of each window and of its head (minimizer). Ties go to the leftmost n-gram."""
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - shape.words + 1, 0)
    )
    ngrams = ngram_hashes(hashes, shape.head)
    minimizers = (ngrams >> 32 << 32) | np.arange(len(ngrams), dtype=np.uint64)
    num_compared = 1
    while num_compared <= shape.slack:
        step = min(num_compared, shape.slack + 1 - num_compared)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_compared = num_compared + step
    return starts, (minimizers[starts] & 0xFFFFFFFF).view(np.int64)


class Subtree:
    """A compacted trie stored as two arrays: the sorted leaves and their longest common prefix (LCP) array."""

    def __init__(self, paths: np.ndarray):
        self._leaves = np.lexsort(paths.T[::-1])
        sorted_paths = paths[self._leaves]
        self._parting = np.logical_and.accumulate(
            sorted_paths[1:] == sorted_paths[:-1], axis=1
        ).sum(axis=1)

    def nodes(self, depth: int) -> np.ndarray:
        """Return, for each leaf, the id of its highest ancestor that is at least ``depth`` deep."""
        node_ids = np.zeros(len(self._leaves), np.int64)
        node_ids[self._leaves[1:]] = np.cumsum(self._parting < depth)
        return node_ids


def _encode_leaf_paths(
    head_codes: np.ndarray, words: Words, width: int, backwards: bool
) -> np.ndarray:
    """Encode each leaf's head and words as integer codes, padded with a terminator unique to that leaf."""
    paths = np.repeat(
        -1 - np.arange(len(head_codes), dtype=np.int32)[:, None], width + 1, axis=1
    )
    leaf_idx = parent_indices(words.counts)
    positions = concat_ranges(0, words.counts)
    paths[:, 0] = head_codes
    paths[
        leaf_idx, words.counts[leaf_idx] - positions if backwards else positions + 1
    ] = distinct(words.strings())[1]
    return paths


def find_repeats(
    leaves: pa.RecordBatch, shape: WindowShape
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the spans that duplicate an earlier leaf, and the leaves that may still contain a first occurrence.

    Leaves under the same internal node share their right context up to that node's depth. A second trie over the
    reversed leads gives the shared left context. Where the two depths add up to a full window, every occurrence except
    the earliest is a duplicate.
    """
    _, head_codes = distinct(leaves["head"])
    ids, variants, anchors = (
        leaves[name].to_numpy() for name in ("id", "variant", "anchor")
    )
    candidates = np.flatnonzero(np.bincount(head_codes)[head_codes] > 1)
    candidates = candidates[
        np.lexsort((anchors[candidates], variants[candidates], ids[candidates]))
    ]
    lead = Words(leaves["lead"].take(candidates))
    rest = Words(leaves["rest"].take(candidates))
    forward_trie = Subtree(
        _encode_leaf_paths(head_codes[candidates], rest, shape.slack, backwards=False)
    )
    backward_trie = Subtree(
        _encode_leaf_paths(head_codes[candidates], lead, shape.slack, backwards=True)
    )

    # Duplicate input rows emit the same suffix more than once; count it as a single occurrence.
    suffix_ids = parent_indices(
        np.diff(
            find_run_offsets(ids[candidates], variants[candidates], anchors[candidates])
        )
    )
    earliest_leaf = np.zeros((shape.slack + 1, len(candidates)), np.int64)
    for lead_length in range(shape.slack + 1):
        window_keys = forward_trie.nodes(1 + shape.slack - lead_length) * len(
            candidates
        ) + backward_trie.nodes(1 + lead_length)
        _, first_idx, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        earliest_leaf[lead_length] = first_idx[inverse]

    is_duplicate = suffix_ids[earliest_leaf] != suffix_ids
    has_duplicate = is_duplicate.any(axis=0)
    spans = {
        "id": ids[candidates],
        "variant": variants[candidates],
        "start": anchors[candidates] - shape.slack + is_duplicate[::-1].argmax(axis=0),
        "end": anchors[candidates] + shape.words - is_duplicate.argmax(axis=0),
    }
    keep_mask = np.ones(len(head_codes), bool)
    keep_mask[candidates] = (earliest_leaf != np.arange(len(candidates))).sum(
        axis=0
    ) <= lead.counts + rest.counts - shape.slack
    return pa.record_batch(spans).filter(has_duplicate), leaves.filter(keep_mask)
