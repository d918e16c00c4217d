"""Byte-level BPE encoding and decoding with a given vocabulary.

A short word is stored as a contiguous array of token ids alongside the merge ranks of adjacent pairs. Each step scans
for the lowest rank, merges that pair and recomputes the two neighbouring ranks. A task does this once per distinct
word in a chunk, vectorized over all words with the same token count. Scanning is quadratic, so the rare word longer
than ``SHORT_WORD_BYTES`` keeps its ranks in a heap instead.
"""

import heapq
import json
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Regex, normalizers

from tillflow.llm.arrays import (
    to_list_array,
    to_string_array,
    sizes_to_offsets,
    distinct,
    flatten_strings,
    concat_ranges,
    find_run_offsets,
)
from tillflow.llm.documents import with_struct_fields
from tillflow.llm.words import SPACE, split_by_size, iter_text_chunks

SHORT_WORD_BYTES = 64
_CHUNK_BYTES = 4 << 20
_CHUNK_IDS = 2 << 20
_NO_MERGE = np.iinfo(np.int32).max
# Bytes that a byte-level vocabulary maps to their own code point; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Pre-tokenization pattern of byte-level tokenizers; L and N are placeholders for the letter and number classes.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file loaded into arrays. ``pairs`` stores each merge as ``left << 32 | right``, in rank order."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    added: dict[str, int]
    word_pattern: str

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(indices < 0, _NO_MERGE, indices)
            .astype(np.int32)
            .reshape(left.shape)
        )


@cache
def _build_word_pattern() -> str:
    """Build the word pattern, excluding characters too new for the Unicode tables of the tokenizers library."""
    unassigned = "".join(
        filter(
            lambda char: unicodedata.category(char) == "Cn",
            map(chr, range(sys.maxunicode + 1)),
        )
    )
    classes = {}
    for name in "LN":
        members = "".join(regex.findall(rf"\p{{{name}}}", unassigned))
        unknown = normalizers.Replace(Regex(rf"\p{{{name}}}+"), "").normalize_str(
            members
        )
        run_offsets = find_run_offsets(
            np.fromiter(map(ord, unknown), np.int64) - np.arange(len(unknown))
        )
        excluded = "".join(
            f"{unknown[start]}-{unknown[end - 1]}"
            for start, end in pairwise(run_offsets)
        )
        classes[name] = (
            rf"[\p{{{name}}}--[[^\x00-\xff]&&[{excluded}]]]"
            if unknown
            else rf"\p{{{name}}}"
        )
    return "(?V1)" + _WORD_PATTERN.format(**classes)


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE ``tokenizers`` file, ignoring truncation and padding. Raise ValueError for other types."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model, pre_tokenizer, added = (
        config["model"],
        config["pre_tokenizer"] or {},
        config["added_tokens"],
    )
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or " " in token["content"]
        for token in added
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }
    ids, added = model["vocab"], {token["content"]: token["id"] for token in added}
    tokens = [b""] * (max((ids | added).values()) + 1)
    for token, token_id in (ids | added).items():
        tokens[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    pairs = pd.Index([ids[left] << 32 | ids[right] for left, right in merges], np.int64)
    is_last_occurrence = ~pairs.duplicated(keep="last")
    return Vocabulary(
        tokens=pa.array(tokens, pa.large_binary()),
        byte_ids=np.array(
            [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)], np.int32
        ),
        pairs=pairs[is_last_occurrence],
        merged_ids=np.array([ids[left + right] for left, right in merges], np.int32)[
            is_last_occurrence
        ],
        added=added,
        word_pattern=_build_word_pattern(),
    )


def _merge_short_words(
    ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary
) -> None:
    """Apply BPE merges to short words, each spanning ``counts`` ids from its start. Update both arrays in place.

    Words are batched by token count, longest first. Each merge moves a word into the next shorter batch.
    """
    lengths = counts.copy()
    max_width = lengths[lengths <= SHORT_WORD_BYTES].max(initial=0)
    words = np.zeros(0, np.int64)
    tokens = np.zeros((0, max_width), np.int32)
    ranks = np.zeros((0, max_width), np.int32)
    for width in range(max_width, 0, -1):
        columns = np.arange(width)
        new_words = np.flatnonzero(lengths == width)
        new_tokens = ids[starts[new_words, None] + columns]
        new_ranks = np.full(new_tokens.shape, _NO_MERGE, np.int32)
        new_ranks[:, :-1] = vocabulary.ranks(new_tokens[:, :-1], new_tokens[:, 1:])
        words = np.append(words, new_words)
        tokens = np.vstack([tokens, new_tokens])
        ranks = np.vstack([ranks, new_ranks])

        pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(pos)), pos]
        done = min_ranks == _NO_MERGE
        ids[starts[words[done], None] + columns], counts[words[done]] = (
            tokens[done],
            width,
        )

        keep_mask = ~done[:, None] & (columns != pos[:, None] + 1)
        words = words[~done]
        pos = pos[~done]
        min_ranks = min_ranks[~done]
        tokens = tokens[keep_mask].reshape(len(words), width - 1)
        ranks = ranks[keep_mask].reshape(len(words), width - 1)
        tokens[np.arange(len(pos)), pos], ranks[np.arange(len(pos)), pos] = (
            vocabulary.merged_ids[min_ranks],
            _NO_MERGE,
        )
        for left in (pos - 1, pos):
            rows = np.flatnonzero((left >= 0) & (left < width - 2))
            ranks[rows, left[rows]] = vocabulary.ranks(
                tokens[rows, left[rows]], tokens[rows, left[rows] + 1]
            )


def _merge_long_word(ids: np.ndarray, vocabulary: Vocabulary) -> list[int]:
    tokens, end = ids.tolist(), len(ids)
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 1))
    ranks = [*vocabulary.ranks(ids[:-1], ids[1:]).tolist(), _NO_MERGE]
    heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE)
    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] != rank:
            continue
        removed = next_pos[pos]
        tokens[pos], tokens[removed], ranks[removed] = (
            int(vocabulary.merged_ids[rank]),
            None,
            _NO_MERGE,
        )
        next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
        for left in (prev_pos[pos], pos) if pos else (pos,):
            pair = (
                tokens[left] << 32 | tokens[next_pos[left]]
                if next_pos[left] < end
                else -1
            )
            ranks[left] = (
                vocabulary.pairs.get_loc(pair)
                if pair in vocabulary.pairs
                else _NO_MERGE
            )
            if ranks[left] != _NO_MERGE:
                heapq.heappush(heap, (ranks[left], left))
    return [token for token in tokens if token is not None]


def _encode_words(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_strings(words)
    ids = vocabulary.byte_ids[data]
    starts = offsets[:-1]
    counts = np.diff(offsets)
    for i in np.flatnonzero(
        pc.is_in(words, pa.array(list(vocabulary.added), words.type))
    ):
        ids[starts[i]], counts[i] = vocabulary.added[words[i].as_py()], 1
    _merge_short_words(ids, starts, counts, vocabulary)
    for i in np.flatnonzero(counts > SHORT_WORD_BYTES):
        merged = _merge_long_word(ids[starts[i] : offsets[i + 1]], vocabulary)
        ids[starts[i] : starts[i] + len(merged)], counts[i] = merged, len(merged)
    return ids[concat_ranges(starts, counts)], counts


def _split_segments(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space guaranteed to start a word, so the regex runs only once per distinct segment."""
    is_word_start = np.arange(256) > SPACE
    is_word_start[
        _UNICODE_SPACE_LEAD_BYTES + [token.encode()[0] for token in vocabulary.added]
    ] = False
    data, offsets = flatten_strings(texts)
    spaces = np.flatnonzero(data[:-1] == SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[spaces[is_word_start[data[spaces + 1]]]] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return to_string_array(data, segment_offsets), np.searchsorted(
        segment_offsets, offsets
    )


def _split_words(segments: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    find_words = regex.compile(vocabulary.word_pattern).findall
    texts = segments.to_numpy(zero_copy_only=False)
    words = list(map(find_words, texts))
    if vocabulary.added:
        added_pattern = "|".join(
            map(regex.escape, sorted(vocabulary.added, key=len, reverse=True))
        )
        for i in np.flatnonzero(pc.match_substring_regex(segments, added_pattern)):
            pieces = enumerate(regex.split(f"({added_pattern})", texts[i]))
            words[i] = [
                word
                for j, piece in pieces
                for word in ([piece] if j % 2 else find_words(piece))
            ]
    return pa.array(words, pa.list_(pa.string()))


def _gather_and_concat(
    ids: np.ndarray, counts: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Gather the id lists at ``indices`` and concatenate them into the groups delimited by ``offsets``."""
    sizes = counts[indices]
    return ids[concat_ranges(sizes_to_offsets(counts)[indices], sizes)], np.diff(
        sizes_to_offsets(sizes)[offsets]
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    segments, text_offsets = _split_segments(texts, vocabulary)
    segments, segment_indices = distinct(segments)
    segment_words = _split_words(segments, vocabulary)
    words, word_indices = distinct(segment_words.flatten())
    encoded_segments = _gather_and_concat(
        *_encode_words(words, vocabulary),
        word_indices,
        segment_words.offsets.to_numpy(),
    )
    return to_list_array(
        *_gather_and_concat(*encoded_segments, segment_indices, text_offsets)
    )


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = flatten_strings(
        vocabulary.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
        )
    )
    raw = to_string_array(
        data,
        offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        pa.large_binary(),
    )
    return pa.array(
        [text.decode(errors="replace") for text in raw.to_pylist()], pa.string()
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, and_decode: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column. With ``and_decode``, also add the round-tripped ``decoded`` text in the same pass.

    Special tokens are never inserted, but those that appear literally in a text map to their ids. Null or empty text
    yields no tokens, and long texts and words are not truncated. Merges of equal rank apply left to right. Rows are
    encoded independently, so duplicate rows get the same result.
    """
    fields = ["token_ids", "decoded"] if and_decode else ["token_ids"]

    @arrow_udf("token_ids ARRAY<INT>" + (", decoded STRING" if and_decode else ""))
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, _CHUNK_BYTES):
            ids = _encode(texts, vocabulary)
            yield pa.StructArray.from_arrays(
                [ids, _decode(ids, vocabulary)] if and_decode else [ids], fields
            )

    return with_struct_fields(docs, encode_texts(make_valid_utf8("text")), *fields)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    A null list yields empty text. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from (
                _decode(id_lists[chunk], vocabulary)
                for chunk in split_by_size(id_lists.value_lengths(), _CHUNK_IDS)
            )

    return df.withColumn("decoded", decode_ids("token_ids"))
