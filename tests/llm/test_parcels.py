"""Tests for pack/unpack round trips and the size overhead of small packed batches."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import generate_words
from tillflow.llm.parcels import pack_rows, unpack_rows

ROWS = pa.record_batch(
    {
        "id": pa.array([0, -(2**63), 2**63 - 1, 7, 7, 8]),
        "lead": ["", "nul\x00byte ", "", "𠮷野家 é ", "y" * 300_000, ""],
        "anchor": pa.array([0, 2**31 - 1, 3, 4, 5, 6], pa.int32()),
        "rest": ["a ", "", "", "b c ", "d ", ""],
        "route": pa.array([2**64 - 1, 1, 2, 3, 4, 5], pa.uint64()),
    }
)


@pytest.mark.parametrize("columns", [ROWS.column_names, ["id", "anchor"], ["rest"]])
@pytest.mark.parametrize("skipped", [0, 2])
def test_round_trip_preserves_rows_and_order_per_group(columns, skipped):
    batch = ROWS.select(columns)[skipped:]
    group_ids = np.array([9, 2, 5, 9, 2, 9])[skipped:]
    packed = pack_rows(batch, group_ids)
    assert packed["group"].to_pylist() == [2, 5, 9]
    for i, group_id in enumerate([2, 5, 9]):
        assert unpack_rows(packed[i : i + 1], batch.schema).equals(
            batch.filter(group_ids == group_id)
        )
    assert unpack_rows(packed, batch.schema).equals(
        batch.take(np.argsort(group_ids, kind="stable"))
    )


def test_empty_input_returns_no_rows():
    assert len(pack_rows(ROWS[:0], np.zeros(0, np.int64))) == 0


def test_packing_small_groups_has_low_size_overhead():
    rng, ids = random.Random(1), np.arange(5_000)
    text_columns = {
        name: [" ".join(generate_words(rng, 9)) for _ in ids]
        for name in ("lead", "head", "rest")
    }
    batch = pa.record_batch(
        {"id": ids, "variant": [rng.getrandbits(63) for _ in ids]} | text_columns
    )
    assert pack_rows(batch, ids % 100).nbytes < 1.15 * pack_rows(batch, ids * 0).nbytes
