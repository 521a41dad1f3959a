"""Shared helpers for starting and resuming streams and writing each micro-batch exactly once.

Spark may replay a batch after a failure. Every write is labelled with its batch, and is skipped
if the table already has that label. Batch IDs restart at 0 under a new checkpoint, so the label
also includes the checkpoint's query ID.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fixledger.sources.store import MergeFn, Store

# Compaction threshold: the maximum number of load folders in a table written by a stream.
MAX_LOADS = 32
PROGRESS_FOLDER = "streams"


def checkpoint_path(store: Store, name: str) -> str:
    """Return the checkpoint location of a stream."""
    return f"{store.root}/{PROGRESS_FOLDER}/{name}"


def start_stream(
    rows: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream, or resume it from its checkpoint, passing each batch and its label to ``process_batch``.

    ``every`` is the trigger interval, e.g. '5 minutes'. If omitted, the stream processes all available
    input and stops, which suits a scheduled job.
    """
    checkpoint_dir = checkpoint_path(store, name)

    def process_with_label(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(store.files.read_text(f"{checkpoint_dir}/metadata"))["id"]
        process_batch(batch, f"{name}_{query_id}_{batch_id}")

    return (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_with_label)
        .start()
    )


def append_idempotent(
    store: Store,
    table: str,
    rows: DataFrame,
    label: str,
    order: Sequence[str] = (),
    merge: MergeFn | None = None,
) -> None:
    """Append a batch unless it is already committed. See ``Store.compact`` for ``order`` and ``merge``."""
    if not store.holds(table, label):
        store.compact(table, rows.schema, MAX_LOADS, order, merge)
        store.append(table, rows, label)


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with the changes rather than the table size.

    Batches are appended, and ``merge`` reduces the rows to one per key on read. After ``max_loads``
    batches the table is compacted to keep reads cheap. ``merge`` can be omitted if keys are never
    duplicated.
    """

    store: Store
    name: str
    schema: str
    merge: MergeFn = lambda rows: rows
    max_loads: int = MAX_LOADS

    def holds(self, label: str) -> bool:
        """Return whether the current batch is already committed."""
        return self.store.holds(self.name, label)

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Merge a batch's changes into the table unless the batch is already committed."""
        if self.holds(label):
            return
        if (
            self.store.exists(self.name)
            and len(self.store.loads(self.name)) >= self.max_loads
        ):
            self.store.replace(
                self.name, self.merge(self._stored().unionByName(changes)), label
            )
        else:
            self.store.append(self.name, changes, label)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.merge(self._stored())

    def _stored(self) -> DataFrame:
        self.store.create(self.name)
        return self.store.read(self.name, self.schema)
