"""Idempotent writes on plain Parquet.

Every write compares its rows with the stored data and appends only the difference. Data files are never
overwritten, so readers can run concurrently with a writer, a repeated write adds nothing, and an interrupted
write is completed by retrying it. Each table has one writer at a time.

The writer compacts small files incrementally (see ``parts``), so the number of files a batch opens scales with data
volume rather than batch count. A run deletes only files that it wrote itself. Superseded files from earlier runs
are no longer opened, and ``tidy`` returns their paths for external cleanup.
"""

import secrets
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from functools import cache
from typing import ClassVar, Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tillflow.operators.keyed import (
    skew_aware_join,
    first_per_key,
    semi_join,
    anti_join,
)
from tillflow.session import materialize, short_lived_work, with_isolated_conf
from tillflow.storage.folders import (
    exists,
    is_own_file,
    read_text,
    remove_own_file,
    write_text,
)
from tillflow.storage.parts import Part, mergeable, name_start, span_due, superseded
from tillflow.storage.scopes import (
    DayPartitions,
    KeyScope,
    TableScope,
    PartitionScope,
    collect_distinct_dates,
)

# Files replaced by compaction are retained for this many writes (five minutes of a streaming job), because
# readers may already have listed them.
GRACE_WRITES = 64

_ADDED, _RETIRED = "added", "retired"
_FILE_COLUMN = "_file"
_JOB_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
_OUTPUT_BASENAME_KEY = "mapreduce.output.basename"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_parse_schema = cache(StructType.fromDDL)


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table with a declared schema and one row per ``key``, optionally partitioned by the column ``day``.

    The partition column is usually a date, but any low-cardinality column works.
    Lookups skip data using a range filter on the first key column, so it should be the most selective one.
    Files are sorted by that column, or by ``sorted_by``, so range queries on the sort column need not read whole files.
    Spark sizes tasks by compressed bytes but sorts uncompressed rows. For rows that compress ``density`` times better
    than usual, the target size of a write task is divided by that factor.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    day: str | None = None
    sorted_by: Sequence[str] = ()
    density: int = field(default=1, kw_only=True)

    _merge_delay: ClassVar[int] = 0
    _file_options: ClassVar[dict[str, str]] = {}

    @property
    def columns(self) -> list[str]:
        return _parse_schema(self.schema).names

    @property
    def _day_columns(self) -> list[str]:
        return [self.day] if self.day else []

    @property
    def _folders(self) -> list[str]:
        return self._day_columns

    @property
    def _file_schema(self) -> str:
        return self.schema

    def exists(self) -> bool:
        """Return whether the table has been written to, even if only with an empty batch."""
        return exists(self.spark, self.path)

    def tidy(self) -> list[str]:
        """Compact each partition's small files and delete superseded files immediately. Call only between writes.

        Returns the paths of superseded files from earlier runs, which are not deleted.
        """
        self._merge(range(self._writes()))
        return self._remove(self._free(superseded(self._parts())))

    def _part(self, path: str) -> Part:
        return Part.at(path, len(self._folders))

    def _parts(self) -> dict[Part, int]:
        """List all part files with their sizes, without opening them."""
        if not self.exists():
            return {}
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return {
            self._part(path): size
            for path, size in files_df.select("path", "length").collect()
        }

    def _parts_holding(self, rows: DataFrame) -> set[Part]:
        return {
            self._part(relative_path)
            for (relative_path,) in rows.select(_FILE_COLUMN).distinct().collect()
        }

    def _open(self, base_path: str, schema: str, paths: Iterable[str]) -> DataFrame:
        """Read the files that are not superseded, tagging each row with its file's relative path."""
        df = (
            self.spark.read.schema(_parse_schema(schema))
            .option("basePath", base_path)
            .parquet(*paths)
        )
        relative_path = substring_index(
            "_metadata.file_path", "/", -1 - len(self._folders)
        )
        if superseded_parts := superseded(map(self._part, df.inputFiles())):
            df = df.filter(
                ~relative_path.isin([part.place for part in superseded_parts])
            )
        return df.select(
            *_parse_schema(schema).names, relative_path.alias(_FILE_COLUMN)
        )

    def _open_parts(self, parts: Iterable[Part]) -> DataFrame:
        return self._open(
            self.path,
            self._file_schema,
            (f"{self.path}/{part.place}" for part in parts),
        ).drop(_FILE_COLUMN)

    def _scan(self, base_path: str, schema: str, scope: TableScope) -> DataFrame:
        paths = []
        if exists(self.spark, base_path):
            candidates = (
                [base_path]
                if scope.days is None
                else [f"{base_path}/{self.day}={day}" for day in set(scope.days)]
            )
            paths = [path for path in sorted(candidates) if exists(self.spark, path)]
        if not paths:
            null_struct = lit(None).cast(
                _parse_schema(f"{schema}, {_FILE_COLUMN} STRING")
            )
            return (
                self.spark.range(1)
                .limit(0)
                .select(null_struct.alias("row"))
                .select("row.*")
            )
        return scope.narrow(self._open(base_path, schema, paths))

    def _writes(self) -> int:
        """Return the number of writes started, inferring it from file names if the counter is missing or corrupt."""
        with suppress(TypeError, ValueError, Py4JJavaError):
            return int(read_text(self.spark, f"{self.path}/_writes"))
        return max((part.last for part in self._parts()), default=-1) + 1

    def _append(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Append rows and compact when due. Rebalancing coalesces small partitions and splits large ones across tasks."""
        if self.density > 1:
            advisory_bytes = (
                self.spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
                    self.spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY)
                )
            )
            rows = with_isolated_conf(
                rows,
                {
                    _ADVISORY_PARTITION_SIZE_KEY: str(
                        max(advisory_bytes // self.density, 1)
                    )
                },
            )
        write_seq = self._writes()
        write_text(self.spark, f"{self.path}/_writes", str(write_seq + 1))
        self._write(
            rows.hint("rebalance", *self._folders) if rebalance else rows,
            range(write_seq, write_seq + 1),
        )
        if write_range := span_due(write_seq + 1 - self._merge_delay):
            parts_past_grace = [
                part
                for part in self._merge(write_range)
                if part.last <= write_seq - GRACE_WRITES
            ]
            self._remove(self._free(superseded(parts_past_grace)))

    def _write(self, rows: DataFrame, write_range: range) -> None:
        sorted_df = rows.sortWithinPartitions(
            *self._folders, *(self.sorted_by or self.key[:1])
        )
        # Hadoop commits everything in a write's staging directory. The default directory may still contain files
        # from a killed writer, so each write stages under its own attempt id.
        options = {
            _JOB_ATTEMPT_ID_KEY: secrets.randbits(31),
            _OUTPUT_BASENAME_KEY: name_start(write_range[0], write_range[-1]),
        }
        options |= self._file_options
        if len(write_range) > 1:
            options["maxRecordsPerFile"] = 0
        sorted_df.write.options(**options).mode("append").partitionBy(
            *self._folders
        ).parquet(self.path)

    def _merge(self, write_range: range) -> set[Part]:
        """Compact a range of writes into exactly one file per partition. Return the parts that existed beforehand."""
        sizes = self._parts()
        eligible = self._free(sizes)
        if selected := [
            part
            for parts in mergeable(sizes, write_range)
            if eligible.issuperset(parts)
            for part in parts
        ]:
            self._write(
                self._open_parts(selected).repartition(*self._folders or [1]),
                write_range,
            )
        return set(sizes)

    def _free(self, parts: Iterable[Part]) -> set[Part]:
        """Return the parts that no consumer still needs to read."""
        return set(parts)

    def _remove(self, parts: Iterable[Part]) -> list[str]:
        """Delete the given parts that this run wrote, and return the paths of the rest."""
        paths = sorted(f"{self.path}/{part.place}" for part in parts)
        for path in filter(is_own_file, paths):
            remove_own_file(self.spark, path)
        return [path for path in paths if not is_own_file(path)]

    def _discard(self, parts: set[Part]) -> list[str]:
        """Delete active parts along with the files they supersede, and return the paths that must be retained.

        A part is retained if an earlier run wrote it, or wrote a file that would become visible again without it.
        """
        if not parts:
            return []
        partition_dirs = {part.folder for part in parts}
        superseded_parts = [
            part for part in superseded(self._parts()) if part.folder in partition_dirs
        ]
        retained_paths = []
        for part in parts:
            blocking_paths = self._remove(filter(part.spans, superseded_parts))
            retained_paths += (
                [*blocking_paths, f"{self.path}/{part.place}"]
                if blocking_paths
                else self._remove([part])
            )
        return sorted(retained_paths)

    def _empty_copy(self, path: str) -> Self:
        if exists(self.spark, path):
            raise FileExistsError(path)
        return replace(self, path=path)


@dataclass(frozen=True)
class AppendOnlyTable(ParquetTable):
    """A table that keeps the first row written for each key. A key must always map to the same day partition."""

    def read(self, days: DayPartitions = None) -> DataFrame:
        """Read the given day partitions, or the whole table by default."""
        return self.within(PartitionScope(days))

    def within(self, scope: TableScope) -> DataFrame:
        """Read the rows in ``scope``."""
        return self._scan(self.path, self.schema, scope).drop(_FILE_COLUMN)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        if not self.exists():
            return rows
        return skew_aware_join(rows, self._stored_keys(rows), self.key, "left_anti")

    def _stored_keys(self, rows: DataFrame) -> DataFrame:
        keys_df = rows.select(*dict.fromkeys([*self.key, *self._day_columns]))
        return self.within(KeyScope(keys_df, self.day)).select(*self.key)

    def _without_copies(self, rows: DataFrame) -> DataFrame:
        key_counts_df = rows.groupBy(*self.key).agg(count("*").alias("_n"))
        duplicate_keys_df = materialize(key_counts_df.filter(col("_n") > 1).drop("_n"))
        deduplicated_df = skew_aware_join(
            rows, duplicate_keys_df, self.key, "left_semi"
        ).dropDuplicates(list(self.key))
        return skew_aware_join(
            rows, duplicate_keys_df, self.key, "left_anti"
        ).unionByName(deduplicated_df)

    def append(self, rows: DataFrame, merge_copies: bool = True) -> None:
        """Append the rows whose key is not yet in the table.

        Rows that share a key are treated as duplicates. If there are none, or they are harmless,
        pass ``merge_copies=False`` to skip deduplication within the batch.

        Existing and duplicate keys are found from the key columns alone. If they are few, full rows are shuffled only once.
        """
        new_df = rows.select(*self.columns)
        with short_lived_work(self.spark):
            if self.exists():
                new_df = skew_aware_join(
                    new_df,
                    materialize(self._stored_keys(new_df)),
                    self.key,
                    "left_anti",
                )
            self._append(self._without_copies(new_df) if merge_copies else new_df)

    def append_unseen(self, rows: DataFrame) -> None:
        """Append short-lived rows that are known to be new. Each task writes its own rows, without a shuffle."""
        self._append(rows.select(*self.columns), rebalance=False)

    def expire(self, is_expired: Column) -> list[str]:
        """Delete files whose rows all satisfy ``is_expired``. Those from earlier runs are retained and returned."""
        df = self._scan(self.path, self.schema, PartitionScope())
        all_parts = set(map(self._part, df.inputFiles()))
        unexpired_parts = self._parts_holding(
            df.filter(~coalesce(is_expired, lit(False)))
        )
        return self._discard(
            self._free(all_parts - superseded(all_parts) - unexpired_parts)
        )

    def compact(self, path: str) -> Self:
        """Copy the table to a new directory as a few large files."""
        target = self._empty_copy(path)
        target.append(self.read(), merge_copies=False)
        return target


@dataclass(frozen=True)
class UpsertTable(ParquetTable):
    """A merge-on-read table whose rows can be updated, deleted or moved to another day partition.

    Rows are stored under ``ledger=added``, tagged with their ``write_id``. An updated or deleted row gets a
    tombstone under ``ledger=retired`` and is filtered out on read. ``version`` lists the columns by which
    ``upsert`` ranks a key's rows: it keeps the highest version, or the lowest if ``earliest_wins``.
    """

    version: Sequence[str] = ()
    earliest_wins: bool = False

    @property
    def _folders(self) -> list[str]:
        return ["ledger", *self._day_columns]

    @property
    def _file_schema(self) -> str:
        return f"{self.schema}, write_id STRING, ledger STRING"

    def read(self, days: DayPartitions = None) -> DataFrame:
        """Read the current rows of the given day partitions, or of the whole table by default."""
        return self.within(PartitionScope(days))

    def within(self, scope: TableScope) -> DataFrame:
        """Read the current rows in ``scope``."""
        return self._stored(scope).drop("write_id", _FILE_COLUMN)

    def history(self, scope: TableScope) -> DataFrame:
        """Read all row versions in ``scope``. This lets a retried batch see the rows its first attempt replaced."""
        return self._ledger(_ADDED, scope).drop("write_id", _FILE_COLUMN)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the top-ranked row for each given key in a table maintained by ``upsert``. Safe during a commit."""
        return first_per_key(
            self.history(self._keys_of(keys_df)), self.key, self._precedence()
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows by key, replacing an existing row only if the incoming version takes precedence."""
        incoming_df = first_per_key(
            rows.select(*self.columns), self.key, self._precedence()
        )
        if not self.exists():
            self._commit(self._unwritten(incoming_df))
            return
        with short_lived_work(self.spark):
            incoming_df = materialize(incoming_df)
            comparison_cols = dict.fromkeys(
                [*self.key, *self.version, *self._day_columns, "write_id"]
            )
            existing_df = self._stored(self._keys_of(incoming_df)).select(
                *comparison_cols
            )
            candidates_df = self._unwritten(incoming_df).unionByName(
                existing_df, allowMissingColumns=True
            )
            precedence_window = Window.partitionBy(*self.key).orderBy(
                *self._precedence(), asc_nulls_last("write_id")
            )
            ranked_df = candidates_df.withColumn(
                "_wins", row_number().over(precedence_window) == 1
            )
            # Insert incoming rows that rank first and tombstone existing rows that do not.
            self._commit(
                ranked_df.filter(col("_wins") == col("write_id").isNull()).drop("_wins")
            )

    def replace(self, scope: TableScope, rows: DataFrame) -> None:
        """Overwrite ``scope`` with ``rows``, which must be in scope and unique by key. Unchanged rows are not rewritten."""
        changes_df = self._unwritten(rows)
        if self.exists():
            combined_df = changes_df.unionByName(self._stored(scope).drop(_FILE_COLUMN))
            counts_df = combined_df.groupBy(*self.columns).agg(
                F.max("write_id").alias("write_id"), count("*").alias("_n")
            )
            changes_df = counts_df.filter(col("_n") == 1).drop("_n")
        self._commit(changes_df)

    def replace_days(self, rows: DataFrame) -> None:
        """Replace the contents of the day partitions present in ``rows``, like a dynamic partition overwrite."""
        self.replace(
            PartitionScope(
                collect_distinct_dates(rows, self.day) if self.exists() else None
            ),
            rows,
        )

    def rebuild(self, rows: DataFrame) -> None:
        """Replace the contents of the whole table with ``rows``."""
        self.replace(PartitionScope(), rows)

    def erase(
        self, subjects_df: DataFrame, anonymize: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Apply ``anonymize`` to the current rows of the data subjects in ``subjects_df`` and purge old versions.

        Only files containing a matching row, or an outdated version of one, are affected: their current rows are
        rewritten before the files are deleted. An interrupted erasure is completed by retrying it. Files from
        earlier runs have their current rows tombstoned and their paths returned; the erasure is complete once
        those files are deleted too.
        """
        with short_lived_work(self.spark):
            row_id_cols = [*self.key, "write_id"]
            added_df = self._ledger(_ADDED, PartitionScope())
            current_df = self._stored(PartitionScope())
            matched_df = materialize(
                semi_join(added_df, subjects_df).select(*self.key, _FILE_COLUMN)
            )
            outdated_df = semi_join(
                added_df, self._ledger(_RETIRED, PartitionScope()).select(*row_id_cols)
            )
            matched_parts = self._parts_holding(matched_df)
            history_parts = (
                self._parts_holding(
                    semi_join(outdated_df, matched_df.drop(_FILE_COLUMN))
                )
                - matched_parts
            )
            retained_paths = []
            if matched_parts:
                in_affected_file = col(_FILE_COLUMN).isin(
                    [part.place for part in matched_parts | history_parts]
                )
                affected_df = materialize(current_df.filter(in_affected_file))
                rewrite_df = anti_join(
                    affected_df, current_df.filter(~in_affected_file).select(*self.key)
                )
                sanitized_df = anti_join(rewrite_df, subjects_df).unionByName(
                    anonymize(semi_join(rewrite_df, subjects_df))
                )
                self._commit(self._unwritten(sanitized_df))
                # Delete the files that identify a data subject last, since a retry needs them to find the others.
                retained_paths = self._discard(history_parts) + self._discard(
                    matched_parts
                )
                if retained_paths:
                    retained_df = affected_df.filter(
                        col(_FILE_COLUMN).isin(
                            [self._part(path).place for path in retained_paths]
                        )
                    )
                    self._commit(retained_df.drop(_FILE_COLUMN))
            return retained_paths + self._forget_removed_rows()

    def _forget_removed_rows(self) -> list[str]:
        """Purge tombstones whose rows are no longer stored, since a key may itself be personal data."""
        row_ids_df = self._ledger(_ADDED, PartitionScope()).select(
            *self.key, "write_id"
        )
        stale_parts = self._parts_holding(
            anti_join(self._ledger(_RETIRED, PartitionScope()), row_ids_df)
        )
        if stale_parts:
            self._append(semi_join(self._open_parts(stale_parts), row_ids_df))
        return self._discard(stale_parts)

    def compact(self, path: str) -> Self:
        """Copy the current rows to a new directory as a few large files, without their history."""
        target = self._empty_copy(path)
        target.rebuild(self.read())
        return target

    def _precedence(self) -> list[Column]:
        return [
            (asc if self.earliest_wins else desc)(column) for column in self.version
        ]

    def _keys_of(self, rows: DataFrame) -> TableScope:
        """Build a scope for the rows' keys. Unless the key includes the day, earlier versions may be in any partition."""
        return KeyScope(
            rows.select(*self.key), self.day if self.day in self.key else None
        )

    def _ledger(self, side: str, scope: TableScope) -> DataFrame:
        return self._scan(
            f"{self.path}/ledger={side}", f"{self.schema}, write_id STRING", scope
        )

    def _stored(self, scope: TableScope) -> DataFrame:
        added_df = self._ledger(_ADDED, scope)
        row_id_cols = [*self.key, "write_id"]
        if not exists(self.spark, f"{self.path}/ledger={_RETIRED}"):
            return added_df
        # Tombstones identify rows by key and omit their values, so a scope on non-key columns would miss them.
        is_key_scope = isinstance(scope, KeyScope) and set(scope.keys.columns) <= set(
            self.key
        )
        tombstones_df = self._ledger(
            _RETIRED, scope if is_key_scope else PartitionScope(scope.days)
        )
        return skew_aware_join(
            added_df, tombstones_df.select(*row_id_cols), row_id_cols, "left_anti"
        )

    def _unwritten(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.columns, lit(None).cast("string").alias("write_id"))

    def _commit(self, changes_df: DataFrame) -> None:
        """Insert the rows without a ``write_id`` and tombstone those with one, in a single Spark write."""
        is_new = col("write_id").isNull()
        tombstone_cols = {*self.key, *self._day_columns}
        self._append(
            changes_df.select(
                *(
                    (
                        name
                        if name in tombstone_cols
                        else when(is_new, col(name)).alias(name)
                    )
                    for name in self.columns
                ),
                coalesce("write_id", lit(uuid.uuid4().hex)).alias("write_id"),
                when(is_new, _ADDED).otherwise(_RETIRED).alias("ledger"),
            )
        )
