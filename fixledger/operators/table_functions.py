"""Register Python functions as Spark SQL user-defined table functions (UDTFs)."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched
from queue import Queue
from threading import Thread
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udtf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fixledger.operators.columns import ARROW_BATCH_ROWS

GroupFunction = Callable[[Iterator[dict[str, Any]]], Iterable[Mapping[str, Any]]]

_WANTS_ROWS = "wants rows"
_HAS_ENDED = "has ended"


def register_table_function(
    spark: SparkSession, name: str, function: GroupFunction, schema: StructType | str
) -> None:
    """Register ``function`` as a UDTF, called as ``FROM name(TABLE(findings) PARTITION BY host ORDER BY start_date)``.

    The function is called once per group with an iterator over the group's ordered rows, as dicts, and yields any
    number of dicts matching ``schema``. It may stop reading early. Input and output are streamed in batches, so neither
    has to fit in memory, but each group is processed by a single task: pre-aggregate or filter large ones in the query.
    Without ``PARTITION BY`` there is no shuffle and each task's rows form one group, which suits row-wise functions.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_tables(results: Iterable[Mapping[str, Any]]) -> Iterator[pa.Table]:
        return (
            pa.Table.from_pylist(list(batch), arrow_schema)
            for batch in batched(results, ARROW_BATCH_ROWS)
        )

    class Handler:
        def __init__(self):
            self._call = GroupFunctionRunner(function)

        def eval(self, rows: pa.RecordBatch) -> Iterator[pa.Table]:
            yield from to_arrow_tables(self._call.feed(rows.to_pylist()))

        def terminate(self) -> Iterator[pa.Table]:
            yield from to_arrow_tables(self._call.finish())

    spark.udtf.register(name, arrow_udtf(Handler, returnType=schema))


class GroupFunctionRunner:
    """Adapt one call of a pull-based group function to Spark's push-based UDTF interface.

    A group smaller than one batch is buffered and passed to the function at the end. For larger groups, the function
    runs in a worker thread that alternates with the task, blocking when it runs out of input or fills an output batch.
    """

    def __init__(self, function: GroupFunction, batch_rows: int = ARROW_BATCH_ROWS):
        self._function = function
        self._batch_rows = batch_rows
        self._held: list[dict] = []
        self._state: str | None = None

    def feed(self, rows: list[dict]) -> Iterator[Mapping[str, Any]]:
        """Buffer the group's next rows and yield any results that are ready."""
        self._held += rows
        if len(self._held) >= self._batch_rows:
            rows, self._held = self._held, []
            yield from self._hand_over(rows)

    def finish(self) -> Iterator[Mapping[str, Any]]:
        """Flush the buffer and yield the remaining results. The function is not called for an empty group."""
        if self._state:
            yield from self._hand_over(self._held)
            yield from self._hand_over(None)
        elif self._held:
            yield from self._function(iter(self._held))

    def _hand_over(self, rows: list[dict] | None) -> Iterator[Mapping[str, Any]]:
        if not self._state:
            self._inbox, self._outbox, self._state = (
                Queue(),
                Queue(maxsize=1),
                _WANTS_ROWS,
            )
            Thread(target=self._run, daemon=True).start()
        if self._state == _HAS_ENDED:
            return
        self._inbox.put(rows)
        while isinstance(message := self._outbox.get(), tuple):
            yield from message
        if isinstance(message, BaseException):
            raise message
        self._state = message

    def _run(self) -> None:
        def iter_rows() -> Iterator[dict]:
            while (batch := self._inbox.get()) is not None:
                yield from batch
                self._outbox.put(_WANTS_ROWS)

        try:
            for results in batched(self._function(iter_rows()), self._batch_rows):
                self._outbox.put(results)
            self._outbox.put(_HAS_ENDED)
        except BaseException as error:
            self._outbox.put(error)
