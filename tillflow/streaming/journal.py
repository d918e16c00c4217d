"""Journal tables that keep results exact for arbitrarily late data without holding history in memory.

A job appends its messages to a journal table. For each batch it reads back only the messages that share a
key with the batch and are close to it in time, and recomputes just that part of its output. Files are sorted
by time, so unrelated hours are skipped. Live jobs defer large volumes of late rows to a periodic backfill.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from tillflow.functions.clock import MINUTE_MS, epoch_ms_to_date
from tillflow.operators.keyed import anti_join
from tillflow.records.rejects import REJECT_COLUMN
from tillflow.session import materialize, short_lived_work, run_concurrently
from tillflow.storage.scopes import TableScope, TimeWindowScope
from tillflow.storage.tables import UpsertTable
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming.runner import Sink

# Rows more than this far behind their batch's median timestamp are late. If a batch has more than FEW_LATE_ROWS
# of them, they are deferred to a repair pass for at most five minutes.
LATE_THRESHOLD_MS = 15 * MINUTE_MS
FEW_LATE_ROWS = 20
BATCHES_PER_REPAIR = 60


class Journal:
    """A table of a stream's accepted messages, partitioned by the date of ``ts`` and keyed by ``identity``."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        stream: DataFrame,
        identity: Sequence[str],
    ):
        message_schema = stream.drop(REJECT_COLUMN).schema.toNullable()
        self.columns = message_schema.names
        schema = f"{message_schema.toDDL()}, journal_date DATE"
        self.table = warehouse.append_table(
            f"journals/{name}", schema, identity, "journal_date", sorted_by=["ts"]
        )

    def record(self, batch: DataFrame) -> None:
        """Append a batch to the journal."""
        self.table.append(
            batch.withColumn("journal_date", epoch_ms_to_date(col("ts"))),
            merge_copies=False,
        )

    def record_unseen(self, messages: DataFrame) -> None:
        """Append messages that are not yet in the journal. Intended for jobs with short retention."""
        self.table.append_unseen(
            messages.withColumn("journal_date", epoch_ms_to_date(col("ts")))
        )

    def recall(self, batch: DataFrame, scope: TableScope) -> DataFrame:
        """Union a batch with the journaled messages in ``scope``. Safe whether or not the batch is already recorded."""
        if not self.table.exists():
            return batch
        history = anti_join(
            self.table.within(scope).drop("journal_date"), batch.select(*self.table.key)
        )
        return materialize(history).unionByName(batch)


class DeferredLateDataSink:
    """A sink that journals each batch, passes on-time rows to ``update`` and defers late rows to a repair pass.

    Late rows span many journal partitions, so one repair reads those partitions for many batches at once. A repair
    also runs when the volume of late rows drops and at startup, so draining leaves no rows pending.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job_name: str,
        journal: Journal,
        update: Sink,
        drain: bool,
    ):
        schema = f"{journal.table.schema}, repair BIGINT"
        key_columns = journal.table.key
        self._waiting = warehouse.append_table(
            f"journals/{job_name}_late", schema, key_columns, "repair"
        )
        self._repaired = warehouse.append_table(
            f"journals/{job_name}_repairs", "repair BIGINT", ["repair"]
        )
        self._journal = journal
        self._update = update
        self._drain = drain
        self._batches_waited = 0
        self._next_repair = (
            self._repaired.read().count() if self._repaired.exists() else 0
        )
        if self._waiting.exists():
            self._repair()

    def __call__(self, batch: DataFrame) -> None:
        should_defer = False
        if not self._drain:
            # Most rows are on time, so the median estimates current event time even if some clocks are badly skewed.
            (median_ts,) = batch.agg(percentile_approx("ts", 0.5)).first()
            is_late = col("ts") < median_ts - LATE_THRESHOLD_MS
            should_defer = batch.filter(is_late).count() > FEW_LATE_ROWS
        if should_defer:
            metadata = {
                "journal_date": epoch_ms_to_date(col("ts")),
                "repair": lit(self._next_repair).cast("long"),
            }
            self._waiting.append(
                batch.filter(is_late).withColumns(metadata), merge_copies=False
            )
            self._batches_waited += 1
        ready_rows = batch.filter(~is_late) if should_defer else batch
        # A repair reads this batch from the journal, so it must not start until the batch is recorded.
        run_concurrently(
            batch.sparkSession,
            partial(self._update, ready_rows),
            partial(self._journal.record, batch),
        )
        if self._batches_waited >= (BATCHES_PER_REPAIR if should_defer else 1):
            self._repair()

    def _repair(self) -> None:
        spark = self._waiting.spark
        late_rows = self._waiting.read([self._next_repair])
        if not late_rows.isEmpty():
            with short_lived_work(spark):
                self._update(late_rows.drop("journal_date", "repair"))
            self._repaired.append(late_rows.limit(1))
            self._next_repair += 1
            self._waiting.expire(col("repair") < self._next_repair)
        self._batches_waited = 0


def overwrite_scope(
    table: UpsertTable, scope: TimeWindowScope, recomputed: DataFrame
) -> None:
    """Overwrite the table's rows within ``scope``, deleting any that are missing from ``recomputed``.

    Recomputed rows outside the scope are based on incomplete input and are ignored. A job's first batch has none.
    """
    table.replace(scope, scope.narrow(recomputed) if table.exists() else recomputed)
