"""Tables used as streaming sources. A file is compacted or expired only after every consumer has read it."""

import json
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit
from pyspark.sql.types import StructType

from tillflow.functions.clock import DAY_MS
from tillflow.sources.files import build_rate_limited_reader
from tillflow.storage.folders import (
    make_dirs,
    list_dir,
    read_text,
    set_modification_time,
)
from tillflow.storage.parts import MERGE_WIDTH, Part
from tillflow.storage.tables import AppendOnlyTable

# A stream ignores files that are this much older than the newest one it has read.
_LOOKBACK_MS = DAY_MS


@dataclass(frozen=True)
class Topic(AppendOnlyTable):
    """A message log consumed by jobs that checkpoint under ``checkpoints``, with optional ``keep_days`` retention."""

    checkpoints: str = ""
    keep_days: int | None = None

    _merge_delay: ClassVar[int] = MERGE_WIDTH
    # Parquet's column encodings cannot shrink serialized messages, so file size depends on the compression codec.
    _file_options: ClassVar[dict[str, str]] = {"compression": "zstd"}

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of appended rows, without the partition column."""
        make_dirs(self.spark, self.path)
        read_schema = StructType(
            [
                field
                for field in StructType.fromDDL(self.schema)
                if field.name != self.day
            ]
        )
        return (
            build_rate_limited_reader(self.spark)
            .schema(read_schema)
            .option("maxFileAge", f"{_LOOKBACK_MS}ms")
            .parquet(self.path)
        )

    def expire_consumed(self, retention_days: int) -> list[str]:
        """Delete consumed partitions at least ``retention_days`` older than the latest. No-op without consumers."""
        if not any(True for _ in self._positions()):
            return []
        (latest_date,) = self.read().agg(F.max(self.day)).first()
        return self.expire(
            col(self.day) <= date_sub(lit(latest_date).cast("date"), retention_days)
        )

    def _merge(self, write_range: range) -> set[Part]:
        """Compact files and backdate the output, so that running jobs skip it and new jobs read it first."""
        if self.keep_days is not None and len(write_range) > MERGE_WIDTH:
            self.expire_consumed(self.keep_days)
        previous_parts = super()._merge(write_range)
        for new_part in self._parts().keys() - previous_parts:
            set_modification_time(
                self.spark,
                f"{self.path}/{new_part.place}",
                int(time.time() * 1000) - 2 * _LOOKBACK_MS,
            )
        return previous_parts

    def _free(self, parts: Iterable[Part]) -> set[Part]:
        eligible = set(parts)
        for last_write, consumed in self._positions() if eligible else ():
            eligible = {
                part
                for part in eligible
                if part in consumed
                or (part.first < last_write and part.last <= last_write)
            }
        return eligible

    def _positions(self) -> Iterator[tuple[int, set[Part]]]:
        """Yield each consumer's position: the latest write it has committed files from, and those files."""
        for checkpoint_dir in (
            f"{self.checkpoints}/{name}"
            for name in list_dir(self.spark, self.checkpoints)
        ):
            commits = [
                int(name)
                for name in list_dir(self.spark, f"{checkpoint_dir}/commits")
                if name.isdigit()
            ]
            offsets = (
                read_text(
                    self.spark, f"{checkpoint_dir}/offsets/{max(commits)}"
                ).splitlines()[2:]
                if commits
                else []
            )
            for source_id in list_dir(self.spark, f"{checkpoint_dir}/sources"):
                offset = offsets[int(source_id)] if offsets else "-"
                committed_offset = (
                    -1 if offset == "-" else json.loads(offset).get("logOffset", -1)
                )
                log_dir = f"{checkpoint_dir}/sources/{source_id}"
                if batch_parts := self._logged(log_dir, max(committed_offset, 0)):
                    yield (
                        self._position(log_dir, committed_offset, batch_parts)
                        if committed_offset >= 0
                        else (-1, set())
                    )

    def _position(
        self, log_dir: str, batch_id: int, batch_parts: set[Part]
    ) -> tuple[int, set[Part]]:
        """Resolve a consumer's position from its source log.

        Only uncompacted files are read in write order, and a large write can span several micro-batches.
        """
        last_write = max(
            (part.last for part in batch_parts if part.first == part.last), default=-1
        )
        consumed = set(batch_parts)
        while (
            batch_id > 0
            and batch_parts
            and all(part.last == last_write for part in batch_parts)
        ):
            batch_id -= 1
            consumed |= (batch_parts := self._logged(log_dir, batch_id))
        return last_write, consumed

    def _logged(self, log_dir: str, batch_id: int) -> set[Part]:
        """Return this topic's files from one entry of Spark's file source metadata log."""
        text = (
            read_text(self.spark, f"{log_dir}/{batch_id}")
            or read_text(self.spark, f"{log_dir}/{batch_id}.compact")
            or ""
        )
        topic_dir = "/".join(["", *self.path.split("/")[-2:], ""])
        return {
            self._part(json.loads(line)["path"])
            for line in text.splitlines()
            if topic_dir in line
        }
