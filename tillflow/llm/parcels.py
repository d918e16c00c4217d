"""Pack many small rows into compressed batches to reduce shuffle cost.

The more groups a corpus needs, the fewer rows each task has per group, so per-batch overhead is kept minimal. A packed
batch stores no schema and only two compressed blocks: one for all numbers and string lengths, and one for all strings.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import (
    to_string_array,
    sizes_to_offsets,
    flatten_strings,
    find_run_offsets,
)

PACKED_BATCH_SCHEMA = "group BIGINT, rows INT, numbers BINARY, strings BINARY"


def _codec() -> pa.Codec:
    return pa.Codec("zstd", compression_level=3)


def _numeric_dtype(schema: pa.Schema) -> np.dtype:
    """Return the structured dtype for a row, with each string column replaced by its length."""
    dtypes = (
        np.int32 if arrow_type == pa.string() else arrow_type.to_pandas_dtype()
        for arrow_type in schema.types
    )
    return np.dtype(list(zip(schema.names, dtypes)))


def _string_columns(schema: pa.Schema) -> list[str]:
    return [field.name for field in schema if field.type == pa.string()]


def pack_rows(rows: pa.RecordBatch, group_ids: np.ndarray) -> pa.RecordBatch:
    """Pack ``rows`` into one compressed batch per group id. Columns must be numeric or string, without nulls."""
    codec = _codec()
    string_cols = _string_columns(rows.schema)
    order = np.argsort(group_ids, kind="stable")
    numbers = np.empty(len(rows), _numeric_dtype(rows.schema))
    for name, column in zip(rows.column_names, rows.columns):
        numbers[name] = (
            np.diff(flatten_strings(column)[1])
            if name in string_cols
            else column.to_numpy()
        )
    numeric_bytes = numbers[order].view(np.uint8).reshape(len(rows), numbers.itemsize)

    strings = (
        pa.chunked_array([rows[name] for name in string_cols], pa.string())
        .cast(pa.large_string())
        .combine_chunks()
    )
    data, offsets = flatten_strings(
        strings.take((order[:, None] + len(rows) * np.arange(len(string_cols))).ravel())
    )

    group_offsets = find_run_offsets(group_ids[order])
    # Transpose so each column's high bytes are contiguous; they are mostly equal and compress well.
    blocks_by_field = {
        "numbers": (
            numeric_bytes[start:end].T.tobytes()
            for start, end in pairwise(group_offsets)
        ),
        "strings": (
            data[start:end]
            for start, end in pairwise(offsets[group_offsets * len(string_cols)])
        ),
    }
    compressed = {
        name: pa.array(
            [codec.compress(block, asbytes=True) for block in blocks], pa.binary()
        )
        for name, blocks in blocks_by_field.items()
    }
    metadata = {
        "group": group_ids[order[group_offsets[:-1]]].astype(np.int64),
        "rows": np.diff(group_offsets).astype(np.int32),
    }
    return pa.record_batch(metadata | compressed)


def unpack_rows(packed_batches: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Unpack one or more packed batches into rows. ``schema`` must be the schema of the original rows."""
    codec = _codec()
    dtype = _numeric_dtype(schema)
    string_cols = _string_columns(schema)

    def decompress_blocks(name: str, sizes: np.ndarray) -> list[np.ndarray]:
        sized_blocks = zip(packed_batches[name].to_pylist(), sizes.tolist())
        return [
            np.frombuffer(codec.decompress(block, size, asbytes=True), np.uint8)
            for block, size in sized_blocks
        ]

    row_counts = packed_batches["rows"].to_numpy()
    numeric_bytes = np.hstack(
        [
            block.reshape(dtype.itemsize, -1)
            for block in decompress_blocks("numbers", row_counts * dtype.itemsize)
        ]
    )
    numbers = np.frombuffer(numeric_bytes.T.tobytes(), dtype)
    columns = {name: numbers[name].copy() for name in schema.names}
    if string_cols:
        offsets = sizes_to_offsets(
            np.column_stack([columns[name] for name in string_cols]).ravel()
        )
        data = np.concatenate(
            decompress_blocks(
                "strings",
                np.diff(offsets[sizes_to_offsets(row_counts) * len(string_cols)]),
            )
        )
        strings = to_string_array(data, offsets)
        row_starts = np.arange(len(numbers)) * len(string_cols)
        columns |= {
            name: strings.take(row_starts + i).cast(pa.string())
            for i, name in enumerate(string_cols)
        }
    return pa.record_batch(columns, schema)
