"""Tests for user-defined table functions (UDTFs) called from SQL on groups of rows."""

from itertools import batched, islice

import pytest

from fixledger.operators.table_functions import (
    GroupFunctionRunner,
    register_table_function,
)
from tests.support import collect_rows


def test_group_yields_zero_one_or_many_rows(spark):
    def compute_deltas(rows):
        previous_row = next(rows)
        for row in rows:
            yield {"kind": row["kind"], "step": previous_row["id"] - row["id"]}
            previous_row = row

    register_table_function(spark, "steps", compute_deltas, "kind string, step long")
    input_sql = "SELECT id * id AS id, CASE WHEN id = 0 THEN 'none' WHEN id < 3 THEN 'one' END AS kind FROM range(6)"
    result = spark.sql(
        f"SELECT * FROM steps(TABLE({input_sql}) PARTITION BY kind ORDER BY id DESC)"
    )
    assert collect_rows(result) == [("one", 3), (None, 7), (None, 9)]
    assert (
        spark.sql(
            f"SELECT * FROM steps(TABLE({input_sql} WHERE id < 0) PARTITION BY kind)"
        ).collect()
        == []
    )


def test_multi_batch_group_is_processed_in_order_by_one_call(spark):
    def count_out_of_order(rows):
        yield {"wrong": sum(row["id"] != index for index, row in enumerate(rows))}

    register_table_function(spark, "misplaced", count_out_of_order, "wrong long")
    result = spark.sql(
        "SELECT * FROM misplaced(TABLE(SELECT id FROM range(45000)) PARTITION BY id < 0 ORDER BY id)"
    )
    assert collect_rows(result) == [(0,)]


def test_each_row_is_processed_once_without_partition_by(spark):
    register_table_function(
        spark,
        "repeated",
        lambda rows: (row for row in rows for _ in range(row["id"])),
        "id long",
    )
    assert collect_rows(
        spark.sql("SELECT * FROM repeated(TABLE(SELECT id FROM range(3)))")
    ) == [(1,), (2,), (2,)]


def collect_results(
    runner: GroupFunctionRunner, row_count: int
) -> list[tuple[int, dict]]:
    """Feed ``row_count`` rows to the runner and return a (rows fed so far, result) pair for each result."""
    chunks = batched(({"id": row_id} for row_id in range(row_count)), 3)
    streamed_results = [
        (chunk[-1]["id"] + 1, result)
        for chunk in chunks
        for result in runner.feed(list(chunk))
    ]
    return streamed_results + [(row_count, result) for result in runner.finish()]


def test_runner_streams_results_with_bounded_buffering():
    results = collect_results(GroupFunctionRunner(lambda rows: rows, batch_rows=4), 100)
    assert [row["id"] for _, row in results] == list(range(100))
    assert max(rows_fed - row["id"] for rows_fed, row in results) <= 12


def test_runner_allows_early_exit_and_propagates_errors():
    assert [
        row
        for _, row in collect_results(
            GroupFunctionRunner(lambda rows: islice(rows, 1), batch_rows=4), 50
        )
    ] == [{"id": 0}]
    with pytest.raises(ZeroDivisionError):
        collect_results(
            GroupFunctionRunner(
                lambda rows: ({"id": 1 / (20 - row["id"])} for row in rows),
                batch_rows=4,
            ),
            50,
        )
